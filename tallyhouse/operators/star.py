"""Star schema joins from transactions to their dimensions, and per-account statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tallyhouse.functions.money import money_sum, safe_divide, signed_amount
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.operators.ordered import OrderedGroups


def with_branch_and_date(
    df: DataFrame, branches: DataFrame, dates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the branch and date dimensions. The latter is always small enough to broadcast."""
    return lookup_join(df, branches, "branch_id", how).join(
        broadcast(dates), "date_id", how
    )


def join_accounts_to_customers(
    accounts: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the owning customer's columns to each account, for joining to account-level data."""
    return lookup_join(accounts, customers, "customer_id", how)


def with_owner(
    df: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    how: str = "inner",
    like: DataFrame | OrderedGroups | None = None,
) -> DataFrame:
    """Join each row to its account and to the customer who owns that account.

    If either dimension is too large to broadcast, the two are joined to each other first, so that
    ``df`` is shuffled once and not again by customer. ``like`` is either a DataFrame, as in
    ``lookup_join``, or the ``OrderedGroups`` used to scan ``df``, whose shuffle the join reuses.
    """
    if fits_broadcast(accounts) and fits_broadcast(customers):
        return df.join(accounts, "account_id", how).join(customers, "customer_id", how)
    account_owners = join_accounts_to_customers(accounts, customers, how)
    if isinstance(like, OrderedGroups):
        return like.attach(df, account_owners, how)
    return lookup_join(df, account_owners, "account_id", how, like)


def compute_account_statistics(transactions: DataFrame) -> DataFrame:
    """Compute each account's ``row_count``, total, minimum and maximum amount, and ``balance``.

    All of these support partial aggregation before the shuffle, and Spark prunes the unused ones.
    """
    return transactions.groupBy("account_id").agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("amount_sum"),
        F.min("amount").alias("lowest_amount"),
        F.max("amount").alias("highest_amount"),
        money_sum(signed_amount()).alias("balance"),
    )


def mean_amount() -> Column:
    """Return the mean amount for a row produced by ``compute_account_statistics``."""
    return safe_divide(col("amount_sum"), col("row_count"))


def compute_account_averages(transactions: DataFrame) -> DataFrame:
    """Compute per-account statistics and add the mean amount as ``avg_transaction_size``."""
    return compute_account_statistics(transactions).withColumn(
        "avg_transaction_size", mean_amount()
    )
