"""Detect amounts that are unusually large for their account or branch."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod

from tallyhouse.functions.dates import CALENDAR, Calendar
from tallyhouse.functions.money import exceeds_mean, is_outflow
from tallyhouse.operators.balances import group_by_execution, filter_timeline_rows
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.operators.measures import sum_before_ties
from tallyhouse.operators.medians import with_median_and_deviation
from tallyhouse.operators.skew import group_hash
from tallyhouse.operators.star import (
    compute_account_statistics,
    mean_amount,
    join_accounts_to_customers,
)
from tallyhouse.plans.reports.branches import build_dense_daily_flows
from tallyhouse.schema import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    MONEY,
    MONEY_SUM,
    TRANSACTIONS,
    Table,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshots import MaterializedReport
from tallyhouse.sources.tables import conform_to_schema, read_table, read_tables

# An amount is an anomaly if it is strictly above this multiple of the mean.
ANOMALY_FACTOR = 3

# Maximum number of thresholds to broadcast. As more accounts share a bucket, more rows pass the
# prefilter and need the exact check.
LIMIT_BUCKETS = 1 << 21
# Broadcast thresholds are doubles, lowered by this fraction so rounding cannot hide an anomaly.
ROUNDING_MARGIN = 1e-9

ANOMALIES = Table.plain(
    "mvw_transaction_anomalies",
    transaction_id="string",
    full_name="string",
    account_type="string",
    transaction_type="string",
    amount=MONEY,
    avg_transaction_size="double",
    execution_timestamp="timestamp_ntz",
)


def is_anomaly(
    factor: int | Decimal = ANOMALY_FACTOR, amount: str = "amount"
) -> Column:
    """Return whether ``amount`` exceeds ``factor`` times the mean, ``amount_sum / row_count``."""
    return exceeds_mean(col(amount), col("amount_sum"), col("row_count"), factor)


def find_anomalous_rows(
    transactions: DataFrame,
    account_stats: DataFrame,
    factor: int | Decimal = ANOMALY_FACTOR,
) -> DataFrame:
    """Return anomalous transactions joined to ``account_stats``, which holds sums and counts.

    If ``account_stats`` is too large to broadcast, the minimum threshold in each hash bucket of
    accounts is broadcast as a prefilter. Rows below it cannot be anomalies, so only the remaining
    rows are shuffled and checked.
    """
    candidates = transactions
    if not fits_broadcast(account_stats):
        bucket = pmod(group_hash(transactions, ["account_id"]), lit(LIMIT_BUCKETS))
        threshold = mean_amount() * float(factor)
        bucket_thresholds = account_stats.groupBy(bucket.alias("_bucket")).agg(
            F.min(threshold - F.abs(threshold) * ROUNDING_MARGIN).alias("_limit")
        )
        meets_threshold = (bucket == col("_bucket")) & (col("amount") >= col("_limit"))
        candidates = transactions.join(
            broadcast(bucket_thresholds), meets_threshold, "left_semi"
        )
    return lookup_join(
        candidates, account_stats, "account_id", like=transactions
    ).filter(is_anomaly(factor))


def above_account_mean(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    factor: int | Decimal = ANOMALY_FACTOR,
) -> DataFrame:
    """Build the report of transactions above ``factor`` times their account's mean amount.

    The mean covers all of the account's transactions, regardless of type or time, including the one
    being checked. Only accounts whose maximum amount is an anomaly are joined back to the ledger,
    along with their customer details.
    """
    flagged_accounts = (
        compute_account_statistics(transactions)
        .filter(is_anomaly(factor, "highest_amount"))
        .join(join_accounts_to_customers(accounts, customers), "account_id")
        .select("account_id", "full_name", "account_type", "row_count", "amount_sum")
    )
    df = transactions.select(
        "transaction_id",
        "account_id",
        "transaction_type",
        "amount",
        "execution_timestamp",
    )
    anomalies = find_anomalous_rows(df, materialize(flagged_accounts), factor)
    return conform_to_schema(
        anomalies.withColumn("avg_transaction_size", mean_amount()), ANOMALIES
    )


ANOMALY_REPORT = MaterializedReport(
    ANOMALIES, (ACCOUNTS, CUSTOMERS), above_account_mean
)


def transaction_anomalies(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the transactions above three times their account's mean, with owner and type."""
    return ANOMALY_REPORT.publish(spark, data_dir, location)


def find_prior_mean_anomalies(
    transactions: DataFrame,
    factor: int | Decimal = ANOMALY_FACTOR,
    min_prior_count: int = 3,
) -> DataFrame:
    """Flag anomalies against the mean of strictly earlier rows, so later rows never change a flag."""
    df = filter_timeline_rows(transactions).select(
        "transaction_id", "account_id", "execution_timestamp", "amount"
    )
    with_prior_stats = group_by_execution(df).scan(
        df, row_count=sum_before_ties(lit(1)), amount_sum=sum_before_ties("amount")
    )
    return with_prior_stats.filter(
        (col("row_count") >= min_prior_count) & is_anomaly(factor)
    ).select(
        *df.columns,
        col("row_count").alias("prior_transactions"),
        mean_amount().alias("prior_mean"),
    )


def prior_mean_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions above three times the mean of their account's prior transactions."""
    return find_prior_mean_anomalies(read_table(spark, data_dir, TRANSACTIONS))


def find_median_outliers(transactions: DataFrame, mad_factor: int = 10) -> DataFrame:
    """Find amounts over ``mad_factor`` median absolute deviations above their account's median."""
    df = transactions.filter("account_id IS NOT NULL").select(
        "transaction_id", "account_id", "amount"
    )
    return (
        with_median_and_deviation(df, "account_id", "amount")
        .filter(col("amount") - col("median") > col("median_deviation") * mad_factor)
        .select(
            *df.columns,
            col("median").alias("median_amount"),
            col("median_deviation").cast(MONEY_SUM),
        )
    )


def median_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually large transactions by median absolute deviation, which is robust to outliers."""
    return find_median_outliers(read_table(spark, data_dir, TRANSACTIONS))


def find_outflow_spikes(
    transactions: DataFrame,
    branches: DataFrame,
    factor: int | Decimal = ANOMALY_FACTOR,
    lookback_days: int = 28,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Find days when a branch's outflows exceed ``factor`` times its trailing daily mean.

    The mean includes days with no outflows. A day is checked only if the calendar covers its full
    lookback window and the mean over that window is positive.
    """
    lookback_window = (
        Window.partitionBy("branch_id")
        .orderBy("full_date")
        .rowsBetween(-lookback_days, -1)
    )
    daily_flows = build_dense_daily_flows(
        transactions.filter(is_outflow()), branches, calendar
    ).withColumns(
        {
            "amount_sum": F.sum("total_outflows").over(lookback_window),
            "row_count": count("*").over(lookback_window),
        }
    )
    return (
        daily_flows.filter(f"row_count = {lookback_days} AND amount_sum > 0")
        .filter(is_anomaly(factor, "total_outflows"))
        .select(
            "branch_id",
            "full_date",
            "total_outflows",
            mean_amount().alias("usual_outflows"),
        )
    )


def branch_outflow_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a branch's outflows exceed three times its trailing daily mean."""
    return find_outflow_spikes(*read_tables(spark, data_dir, TRANSACTIONS, BRANCHES))
