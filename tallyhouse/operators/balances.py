"""Account balances.

A ledger has two running balances. The *posted* balance is updated row by row in arrival order.
The *rolling* balance is ordered by execution time, so rows with the same timestamp share a balance
and null timestamps sort last. Both end at the same total.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from tallyhouse.functions.money import money_sum, signed_amount
from tallyhouse.operators.measures import running_sum
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.schema import MONEY_SUM

ARRIVAL_ORDER = ("seq", "transaction_id")


def group_by_arrival(transactions: DataFrame) -> OrderedGroups:
    """Group rows by account in arrival order. Rows with a null account form one group."""
    return OrderedGroups(transactions, ["account_id"], ARRIVAL_ORDER)


def group_by_execution(transactions: DataFrame) -> OrderedGroups:
    """Group rows by account in execution order, treating equal timestamps as ties."""
    order = [isnull("execution_timestamp"), "execution_timestamp"]
    return OrderedGroups(
        transactions, ["account_id"], order, spread_ties_by="transaction_id"
    )


def group_by_timestamp(transactions: DataFrame) -> OrderedGroups:
    """Group rows by account in timestamp order. Expects one row per account and timestamp."""
    return OrderedGroups(transactions, ["account_id"], ["execution_timestamp"])


def filter_timeline_rows(transactions: DataFrame) -> DataFrame:
    """Keep rows with a non-null account and execution timestamp."""
    return transactions.filter(
        "account_id IS NOT NULL AND execution_timestamp IS NOT NULL"
    )


def compute_account_balances(transactions: DataFrame) -> DataFrame:
    """Sum each account's signed amounts as ``balance``."""
    return transactions.groupBy("account_id").agg(
        money_sum(signed_amount()).alias("balance")
    )


def filter_to_transaction_accounts(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Keep rows whose account occurs in ``transactions``, using a null-safe semi join."""
    account_ids = transactions.select(col("account_id").alias("_touched")).distinct()
    return accounts.join(account_ids, expr("account_id <=> _touched"), "left_semi")


def with_running_balances(
    transactions: DataFrame, opening: DataFrame | None = None
) -> DataFrame:
    """Add ``post_transaction_balance``: the account's balance after each row, in arrival order.

    Accounts start at 0, or at their ``balance`` in ``opening``. Each opening balance is unioned in
    as an extra row that sorts first, which avoids a join on the skewed account key.
    """
    entries = transactions.withColumn("_change", signed_amount())
    if opening is not None:
        opening_entries = filter_to_transaction_accounts(opening, transactions).select(
            "account_id", col("balance").alias("_change"), lit(True).alias("_opening")
        )
        entries = entries.unionByName(opening_entries, allowMissingColumns=True)
    posted = group_by_arrival(transactions).scan(
        entries, _balance=running_sum("_change")
    )
    if opening is not None:
        posted = posted.filter("_opening IS NULL")
    balance = col("_balance").cast(MONEY_SUM).alias("post_transaction_balance")
    return posted.select(*transactions.columns, balance)
