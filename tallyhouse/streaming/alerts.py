"""Streaming alerts on incoming transactions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by

from tallyhouse.functions.dates import time_bucket
from tallyhouse.functions.money import is_deposit, is_outflow, money_sum, outflow_amount
from tallyhouse.operators.balances import (
    group_by_arrival,
    filter_to_transaction_accounts,
    filter_timeline_rows,
)
from tallyhouse.operators.bands import band_join
from tallyhouse.operators.joins import lookup_join, deduplicate_batch
from tallyhouse.operators.measures import lag_value, running_sum
from tallyhouse.operators.star import (
    compute_account_statistics,
    mean_amount,
    join_accounts_to_customers,
)
from tallyhouse.plans.detection.anomalies import is_anomaly
from tallyhouse.plans.detection.salami import MAX_ALLOWED_REPEATS
from tallyhouse.schema import (
    ACCOUNTS,
    CUSTOMERS,
    FEED,
    MONEY,
    MONEY_SUM,
    TRANSACTIONS,
    Table,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_tables, union_all
from tallyhouse.sources.warehouse import Commit, Warehouse
from tallyhouse.streaming.id_index import find_candidate_history_ids, index_table
from tallyhouse.streaming.runner import replay
from tallyhouse.streaming.state import MergeOnReadTable, append_batch

VELOCITY_WINDOW = "24 hours"
VELOCITY_SLIDE = "6 hours"
VELOCITY_THRESHOLD = 3
MAX_PASS_THROUGH_DELAY = timedelta(minutes=60)

SALAMI_ALERTS = MergeOnReadTable(
    Table.plain(
        "salami_alerts",
        account_id="bigint",
        amount=MONEY,
        raised_seq="bigint",
        withdrawn_seq="bigint",
        total_transactions="bigint",
    ),
    ("account_id",),
)
# Streak state for every account, alerted or not: its first amount, the row that would trigger the
# alert, and the first row with a different amount, whose per-account position is ``change_place``.
AMOUNT_STREAKS = MergeOnReadTable(
    SALAMI_ALERTS.table.extended("amount_streaks", change_place="bigint"),
    ("account_id",),
)

ACCOUNT_MEANS = Table.plain(
    "account_means",
    account_id="bigint",
    full_name="string",
    row_count="bigint",
    amount_sum=MONEY_SUM,
)
BASELINE_ID_INDEX = index_table("averaged_id_index")
ANOMALY_ALERTS = Table.plain(
    "anomaly_alerts",
    transaction_id="string",
    account_id="bigint",
    full_name="string",
    amount=MONEY,
    avg_transaction_size="double",
    execution_timestamp="timestamp_ntz",
)

WINDOW_TOTALS = MergeOnReadTable(
    Table.plain(
        "window_totals",
        account_id="bigint",
        window_start="timestamp_ntz",
        window_end="timestamp_ntz",
        total_transactions="bigint",
        total_outflows=MONEY_SUM,
    ),
    ("account_id", "window_start", "window_end"),
)
VELOCITY_ALERTS = MergeOnReadTable(
    WINDOW_TOTALS.table.extended("velocity_alerts"), WINDOW_TOTALS.keys
)

MOVEMENTS = Table.plain(
    "movements",
    id="string",
    account_id="bigint",
    amount=MONEY,
    is_deposit="boolean",
    at="timestamp_ntz",
    period="bigint",
)
PASS_THROUGHS = Table.plain(
    "pass_throughs",
    deposit_id="string",
    outflow_id="string",
    account_id="bigint",
    amount=MONEY,
    deposited_at="timestamp_ntz",
    left_at="timestamp_ntz",
)


def track_streaks(
    commit: Commit, batch: DataFrame, more_than: int = MAX_ALLOWED_REPEATS
) -> None:
    """Update each account's initial streak of equal amounts and its alert.

    Batches must be processed in arrival order. An account's history is represented by one state
    row that sorts first and is weighted by its transaction count.
    """
    new_rows = batch.filter("account_id IS NOT NULL").selectExpr(
        "account_id", "amount", "seq", "transaction_id", "1L AS total_transactions"
    )
    state = AMOUNT_STREAKS.read(
        commit, among=lambda log: filter_to_transaction_accounts(log, new_rows)
    )
    combined = union_all([state, new_rows])
    numbered = group_by_arrival(new_rows).scan(
        combined, place=running_sum("total_transactions"), before=lag_value("amount")
    )

    def get_stored_or_first_match(column: str, condition: str, value: str) -> Column:
        first_match = expr(f"min({value}) FILTER (WHERE {condition})")
        return coalesce(F.max(column), first_match).alias(column)

    streaks = AMOUNT_STREAKS.update(
        commit,
        numbered.groupBy("account_id").agg(
            min_by("amount", "place").alias("amount"),
            F.max("place").alias("total_transactions"),
            get_stored_or_first_match("raised_seq", f"place = {more_than + 1}", "seq"),
            get_stored_or_first_match("withdrawn_seq", "amount <> before", "seq"),
            get_stored_or_first_match("change_place", "amount <> before", "place"),
        ),
    )
    initial_streak_length = expr("coalesce(change_place - 1, total_transactions)")
    SALAMI_ALERTS.update(commit, streaks.filter(initial_streak_length > more_than))


def stream_salami_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Alert when an account's first four amounts match; withdraw the alert when one differs."""
    warehouse = Warehouse(spark, location)
    replay(warehouse, data_dir, TRANSACTIONS, "salami", track_streaks)
    return SALAMI_ALERTS.read(warehouse)


def flag_anomalies(
    history: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    commit: Commit,
    batch: DataFrame,
) -> None:
    """Alert on new transactions that are anomalous relative to the account means in ``history``.

    The first batch stores the means and indexes the historical ids, so later batches do not scan
    ``history``. Only flagged rows are checked for duplicates.
    """
    if not commit.warehouse.is_filled(ACCOUNT_MEANS):
        means = compute_account_statistics(history).join(
            join_accounts_to_customers(accounts, customers), "account_id"
        )
        commit.append(ACCOUNT_MEANS, means)
    scored = lookup_join(batch, commit.read(ACCOUNT_MEANS), "account_id")
    flagged = materialize(scored.filter(is_anomaly()))
    alerts = deduplicate_batch(
        flagged,
        find_candidate_history_ids(commit, BASELINE_ID_INDEX, history, flagged),
        FEED.key,
    )
    append_batch(
        commit, ANOMALY_ALERTS, alerts.withColumn("avg_transaction_size", mean_amount())
    )


def stream_anomaly_scoring(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Flag transactions above three times their account's stored mean, adding the owner's name."""
    warehouse = Warehouse(spark, location)
    handler = partial(
        flag_anomalies, *read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS, CUSTOMERS)
    )
    replay(warehouse, data_dir, FEED, "anomalies", handler, unique=FEED.key)
    return warehouse.read(ANOMALY_ALERTS)


def count_windows(
    commit: Commit, batch: DataFrame, more_than: int = VELOCITY_THRESHOLD
) -> None:
    """Update sliding-window totals and alert on transaction counts above ``more_than``."""
    keys = list(WINDOW_TOTALS.keys)
    window = F.window("execution_timestamp", VELOCITY_WINDOW, VELOCITY_SLIDE)
    windowed = filter_timeline_rows(batch).withColumn("window", window)
    increments = windowed.select(
        "account_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        lit(1).alias("total_transactions"),
        outflow_amount().alias("total_outflows"),
    )
    affected_keys = increments.select(keys).distinct()
    state = WINDOW_TOTALS.read(
        commit, among=lambda log: log.join(affected_keys, keys, "left_semi")
    )
    totals = WINDOW_TOTALS.update(
        commit,
        union_all([state, increments])
        .groupBy(keys)
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            money_sum("total_outflows").alias("total_outflows"),
        ),
    )
    VELOCITY_ALERTS.update(commit, totals.filter(col("total_transactions") > more_than))


def stream_velocity_windows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Flag accounts with more than three feed transactions in a sliding 24-hour window."""
    warehouse = Warehouse(spark, location)
    replay(warehouse, data_dir, FEED, "velocity", count_windows, unique=FEED.key)
    return VELOCITY_ALERTS.read(warehouse)


def pair_pass_throughs(
    commit: Commit, batch: DataFrame, delay: timedelta = MAX_PASS_THROUGH_DELAY
) -> None:
    """Append the deposit-outflow pairs completed by this batch, regardless of arrival order.

    Matching rows are at most one time bucket of length ``delay`` apart, so stored files outside
    the batch's bucket range are skipped.
    """
    eligible = filter_timeline_rows(batch).filter(
        (col("amount") > 0) & (is_deposit() | is_outflow())
    )
    movements = eligible.withColumns(
        {
            "is_deposit": is_deposit(),
            "period": time_bucket("execution_timestamp", delay),
        }
    ).withColumnsRenamed({"transaction_id": "id", "execution_timestamp": "at"})
    stored = commit.read(MOVEMENTS)
    new = append_batch(commit, MOVEMENTS, movements)
    min_period, max_period = new.agg(F.min("period") - 1, F.max("period") + 1).first()
    old = stored.filter(col("period").between(min_period, max_period))

    # Join new outflows to all deposits and old outflows only to new ones, to avoid duplicate pairs.
    deposits = union_all(
        [
            old.selectExpr("*", "true AS new_outflow"),
            new.selectExpr("*", "explode(array(true, false)) AS new_outflow"),
        ]
    ).filter("is_deposit")
    outflows = union_all(
        [
            old.selectExpr("*", "false AS new_outflow"),
            new.selectExpr("*", "true AS new_outflow"),
        ]
    ).filter("NOT is_deposit")
    pairs = band_join(
        deposits, outflows, ["account_id", "amount", "new_outflow"], delay
    )
    column_mapping = {
        "earlier_id": "deposit_id",
        "later_id": "outflow_id",
        "earlier_at": "deposited_at",
        "later_at": "left_at",
    }
    append_batch(commit, PASS_THROUGHS, pairs.withColumnsRenamed(column_mapping))


def stream_pass_through(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Detect deposits followed within an hour by an equal outflow from the same account."""
    warehouse = Warehouse(spark, location)
    replay(warehouse, data_dir, TRANSACTIONS, "pass_through", pair_pass_throughs)
    return warehouse.read(PASS_THROUGHS)
