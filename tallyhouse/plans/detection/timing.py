"""Detect suspicious transaction timing. Rows without an account or a timestamp are ignored."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import interval, microseconds
from tallyhouse.functions.money import is_outflow, money_sum, outflow_amount
from tallyhouse.operators.balances import (
    ARRIVAL_ORDER,
    group_by_timestamp,
    filter_timeline_rows,
)
from tallyhouse.operators.measures import (
    lead_value,
    latest,
    lag_value,
    sum_through_ties,
)
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.schema import MONEY_SUM, TRANSACTIONS
from tallyhouse.sources.tables import read_table


def find_evenly_spaced_runs(
    transactions: DataFrame, count_threshold: int = 3
) -> DataFrame:
    """Find each account's maximal runs of at least three evenly spaced, distinct timestamps.

    A timestamp is interior to a run if the gaps to the previous and next timestamps are exactly
    equal. Any other timestamp can both end one run and start the next.
    """
    timeline_rows = filter_timeline_rows(transactions)
    by_timestamp = group_by_timestamp(timeline_rows)
    executed_at = col("execution_timestamp")
    timestamps = by_timestamp.scan(
        by_timestamp.merge_ties(timeline_rows, count("*").alias("row_count")),
        before=lag_value(executed_at),
        after=lead_value(executed_at),
    )
    gap = col("after") - executed_at
    is_interior = coalesce(executed_at - col("before") == gap, lit(False))
    return (
        by_timestamp.scan(
            timestamps, started_at=latest(when(~is_interior, executed_at))
        )
        .filter(is_interior)
        .groupBy("account_id", "started_at")
        .agg(
            F.max("after").alias("ended_at"),
            (count("*") + 2).alias("beats"),
            microseconds(F.max(gap)).alias("gap_microseconds"),
        )
        .filter(col("beats") > count_threshold)
    )


def clockwork_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect automated activity: runs of transactions at exactly equal intervals."""
    return find_evenly_spaced_runs(read_table(spark, data_dir, TRANSACTIONS))


def find_peak_outflow_bursts(
    transactions: DataFrame,
    window_duration: timedelta = timedelta(minutes=10),
    count_threshold: int = 3,
) -> DataFrame:
    """Find each account's window with the most outflows, if it has more than ``count_threshold``.

    Ties resolve to the earliest window. A window ends at an outflow and includes both bounds.
    Each outflow is added at its timestamp and subtracted just after ``window_duration`` elapses,
    so one running sum covers every window. A sliding frame would re-aggregate each window, which
    is quadratic for a large burst.
    """
    executed_at = col("execution_timestamp")
    amount = col("amount")
    expires_at = executed_at + interval(window_duration + timedelta(microseconds=1))
    window_deltas = array(
        struct(executed_at.alias("at"), lit(1).alias("step"), amount.alias("change")),
        struct(
            expires_at.alias("at"), lit(-1).alias("step"), (-amount).alias("change")
        ),
    )
    outflows = filter_timeline_rows(transactions).filter(is_outflow())
    events = outflows.select("account_id", "transaction_id", inline(window_deltas))
    by_timestamp = OrderedGroups(
        events, ["account_id"], ["at"], spread_ties_by="transaction_id"
    )
    return (
        by_timestamp.scan(
            events, size=sum_through_ties("step"), total=sum_through_ties("change")
        )
        .filter((col("step") == 1) & (col("size") > count_threshold))
        .groupBy("account_id")
        .agg(F.min(struct(-col("size"), "at", "size", "total")).alias("peak"))
        .selectExpr(
            "account_id",
            "peak.at AS peak_end",
            "peak.size AS peak_transactions",
            f"CAST(peak.total AS {MONEY_SUM}) AS peak_amount",
        )
    )


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak burst of each account with more than three outflows within ten minutes."""
    return find_peak_outflow_bursts(read_table(spark, data_dir, TRANSACTIONS))


def find_dormant_reactivations(
    transactions: DataFrame,
    min_inactivity: timedelta = timedelta(days=180),
) -> DataFrame:
    """Find reactivations and aggregate the first 24 hours of activity from each.

    A reactivation follows a gap of at least ``min_inactivity``, which must be a day or more.
    """
    timeline_rows = filter_timeline_rows(transactions)
    by_timestamp = group_by_timestamp(timeline_rows)
    executed_at = col("execution_timestamp")
    timestamps = by_timestamp.scan(
        by_timestamp.merge_ties(
            timeline_rows,
            count("*").alias("row_count"),
            F.sum(outflow_amount()).alias("outflows"),
        ),
        last_active_at=lag_value(executed_at),
    )
    is_reactivation = executed_at - col("last_active_at") >= interval(min_inactivity)
    reactivation = when(
        is_reactivation, struct(executed_at.alias("woke_at"), "last_active_at")
    )
    return (
        by_timestamp.scan(timestamps, wake=latest(reactivation))
        .filter(executed_at - col("wake.woke_at") < interval(timedelta(hours=24)))
        .select("account_id", "wake.*", "row_count", "outflows")
        .withColumn("idle_days", expr("extract(DAY FROM woke_at - last_active_at)"))
        .groupBy("account_id", "woke_at", "last_active_at", "idle_days")
        .agg(
            F.sum("row_count").alias("transactions_24h"),
            money_sum("outflows").alias("outflows_24h"),
        )
    )


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after at least 180 inactive days, with their 24-hour outflows."""
    return find_dormant_reactivations(read_table(spark, data_dir, TRANSACTIONS))


def find_repeated_transactions(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find rows at most ``max_gap`` after one with the same account, branch, type and amount."""
    match_keys = ["account_id", "branch_id", "transaction_type", "amount"]
    order_cols = ["execution_timestamp", *ARRIVAL_ORDER]
    timeline_rows = filter_timeline_rows(transactions).select(*match_keys, *order_cols)
    gap = expr("execution_timestamp - before.execution_timestamp")
    return (
        OrderedGroups(timeline_rows, match_keys, order_cols)
        .scan(
            timeline_rows,
            before=lag_value(struct("transaction_id", "execution_timestamp")),
        )
        .filter(gap <= interval(max_gap))
        .select(
            "transaction_id",
            col("before.transaction_id").alias("previous_transaction_id"),
            "account_id",
            "amount",
            microseconds(gap).alias("gap_microseconds"),
        )
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate transactions posted under different ids."""
    return find_repeated_transactions(read_table(spark, data_dir, TRANSACTIONS))
