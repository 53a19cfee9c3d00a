"""Running balances per transaction and overdraft periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallyhouse.functions.money import signed_amount
from tallyhouse.operators.balances import (
    group_by_execution,
    group_by_timestamp,
    with_running_balances,
    filter_timeline_rows,
)
from tallyhouse.operators.measures import latest, running_sum, sum_through_ties
from tallyhouse.operators.star import with_owner
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, MONEY, MONEY_SUM, TRANSACTIONS, Table
from tallyhouse.sources.snapshots import MaterializedReport
from tallyhouse.sources.tables import conform_to_schema, read_table

ROLLING_BALANCES = Table.plain(
    "mvw_rolling_balances",
    account_id="bigint",
    full_name="string",
    execution_timestamp="timestamp_ntz",
    transaction_type="string",
    amount=MONEY,
    calculated_rolling_balance=MONEY_SUM,
)


def balances_by_execution(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the running balance at each transaction for accounts with a known owner.

    Rows with the same timestamp all show the balance after the last of them. Null timestamps sort
    last, so those rows show the account's final balance.
    """
    account_transactions = transactions.filter("account_id IS NOT NULL")
    ordered_groups = group_by_execution(account_transactions)
    balances = ordered_groups.scan(
        account_transactions,
        calculated_rolling_balance=sum_through_ties(signed_amount()),
    )
    enriched = with_owner(
        balances,
        accounts.select("account_id", "customer_id"),
        customers.select("customer_id", "full_name"),
        like=ordered_groups,
    )
    return conform_to_schema(enriched, ROLLING_BALANCES)


BALANCE_REPORT = MaterializedReport(
    ROLLING_BALANCES, (ACCOUNTS, CUSTOMERS), balances_by_execution
)


def rolling_balances(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish each account's running balance in execution order, with the owner's name."""
    return BALANCE_REPORT.publish(spark, data_dir, location)


def post_transaction_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's balance after every transaction, in arrival order."""
    columns = ["transaction_id", "account_id", "seq", "transaction_type", "amount"]
    return with_running_balances(
        read_table(spark, data_dir, TRANSACTIONS).select(columns)
    )


def find_negative_balance_periods(transactions: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which an account's balance is negative.

    Rows with the same timestamp are applied together. ``ended_at`` is when the overdraft was
    cleared, or null if it is ongoing.
    """
    timeline_rows = filter_timeline_rows(transactions)
    ordered_groups = group_by_timestamp(timeline_rows)
    timestamp_totals = ordered_groups.merge_ties(
        timeline_rows,
        F.sum(signed_amount()).alias("change"),
        count("*").alias("row_count"),
    )
    timestamp = col("execution_timestamp")
    is_overdrawn = expr("balance < 0")
    was_overdrawn = expr("balance < change")
    balances = ordered_groups.scan(timestamp_totals, balance=running_sum("change"))
    overdraft_rows = balances.filter(is_overdrawn | was_overdrawn)
    return (
        ordered_groups.scan(
            overdraft_rows, started_at=latest(when(~was_overdrawn, timestamp))
        )
        .groupBy("account_id", "started_at")
        .agg(
            F.max(when(~is_overdrawn, timestamp)).alias("ended_at"),
            F.min("balance").cast(MONEY_SUM).alias("lowest_balance"),
            F.sum(when(is_overdrawn, col("row_count"))).alias("total_transactions"),
        )
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's overdraft periods with the lowest running balance in each."""
    return find_negative_balance_periods(read_table(spark, data_dir, TRANSACTIONS))
