"""Streaming ledger jobs: ingestion, account balances, branch totals and sessionization."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallyhouse.functions.dates import CALENDAR, interval, time_bucket
from tallyhouse.functions.money import signed_amount
from tallyhouse.operators.balances import (
    compute_account_balances,
    filter_to_transaction_accounts,
    with_running_balances,
    filter_timeline_rows,
)
from tallyhouse.operators.constraints import cast_for_storage
from tallyhouse.operators.joins import deduplicate_batch
from tallyhouse.plans.loads.steps import (
    LEDGER_AND_PARENTS,
    validate_lines,
    open_warehouse,
    store_lines,
    with_lineage_columns,
)
from tallyhouse.plans.reports.branches import (
    ACTIVITY_KEY,
    BRANCH_ACTIVITY,
    branch_activity,
    flow_aggregations,
)
from tallyhouse.schema import (
    BRANCHES,
    FEED,
    LEDGER,
    MONEY,
    MONEY_SUM,
    STAGED_TRANSACTIONS,
    TRANSACTIONS,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, union_all
from tallyhouse.sources.warehouse import Commit, Warehouse
from tallyhouse.streaming.id_index import (
    find_candidate_history_ids,
    index_table,
    find_candidate_ledger_ids,
)
from tallyhouse.streaming.runner import read_rows_appended_by_stream, replay
from tallyhouse.streaming.state import MergeOnReadTable, append_batch

SESSION_GAP = timedelta(minutes=30)

FEED_ACTIVITY = BRANCH_ACTIVITY.extended("feed_branch_activity")
POSTED_FEED = Table.plain(
    "posted_feed",
    transaction_id="string",
    account_id="bigint",
    seq="bigint",
    signed_amount=MONEY,
    post_transaction_balance=MONEY_SUM,
)
OPENING_ID_INDEX = index_table("opening_id_index")
CURRENT_BALANCES = MergeOnReadTable(
    Table.plain("current_balances", account_id="bigint", balance=MONEY_SUM),
    ("account_id",),
)
SESSIONS = MergeOnReadTable(
    Table.plain(
        "account_sessions",
        account_id="bigint",
        started_at="timestamp_ntz",
        ended_at="timestamp_ntz",
        total_transactions="bigint",
        net_flow=MONEY_SUM,
    ),
    ("account_id", "started_at"),
)


def load_arrivals(commit: Commit, lines: DataFrame) -> None:
    """Load a micro-batch of staged transactions, looking up existing ids in the ledger index."""
    batch_ids = lines.select(cast_for_storage(LEDGER[LEDGER.key]).alias(LEDGER.key))
    validated = validate_lines(
        commit, lines, LEDGER, stored_keys=find_candidate_ledger_ids(commit, batch_ids)
    )
    store_lines(commit, STAGED_TRANSACTIONS, validated)


def stream_load_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate staged transactions as they arrive, and append each to the ledger exactly once.

    Every micro-batch goes through the same checks and quarantine as a batch load.
    """
    warehouse = open_warehouse(spark, data_dir, location, LEDGER_AND_PARENTS)
    replay(
        warehouse, data_dir, STAGED_TRANSACTIONS, "load", load_arrivals, order="line_id"
    )
    return read_rows_appended_by_stream(
        warehouse, "load", with_lineage_columns(LEDGER)
    ).select(
        "transaction_id",
        "line_id",
        "account_id",
        "branch_id",
        "date_id",
        "transaction_type",
        "amount",
        "execution_timestamp",
    )


def count_branch_activity(
    branches: DataFrame, commit: Commit, batch: DataFrame
) -> None:
    """Merge the batch into the daily branch report, which is small enough to rewrite in full."""
    increments = branch_activity(batch, branches, CALENDAR.table(commit.spark))
    combined = union_all([commit.read(FEED_ACTIVITY), increments])
    commit.replace(
        FEED_ACTIVITY, combined.groupBy(*ACTIVITY_KEY).agg(*flow_aggregations())
    )


def stream_branch_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain daily branch totals from a feed with duplicate and late-arriving rows."""
    warehouse = Warehouse(spark, location)
    handler = partial(count_branch_activity, read_table(spark, data_dir, BRANCHES))
    replay(warehouse, data_dir, FEED, "branch_activity", handler, unique=FEED.key)
    return warehouse.read(FEED_ACTIVITY)


def post_arrivals(history: DataFrame, commit: Commit, batch: DataFrame) -> None:
    """Post new transactions and update balances. Batches must be processed in arrival order.

    The first batch computes opening balances from ``history`` and indexes its ids, so later
    batches do not scan it.
    """
    if not commit.warehouse.is_filled(CURRENT_BALANCES.log):
        CURRENT_BALANCES.update(commit, compute_account_balances(history))
    candidate_ids = find_candidate_history_ids(commit, OPENING_ID_INDEX, history, batch)
    new_rows = materialize(deduplicate_batch(batch, candidate_ids, FEED.key))
    opening_balances = CURRENT_BALANCES.read(
        commit, among=lambda log: filter_to_transaction_accounts(log, new_rows)
    )
    posted = with_running_balances(new_rows, opening_balances).withColumn(
        "signed_amount", signed_amount()
    )
    balance_deltas = new_rows.select("account_id", signed_amount().alias("balance"))
    combined = union_all([opening_balances, balance_deltas])
    closing_balances = combined.groupBy("account_id").agg(
        F.sum("balance").alias("balance")
    )
    run_concurrently(
        commit.spark,
        [
            lambda: append_batch(commit, POSTED_FEED, posted),
            lambda: CURRENT_BALANCES.update(commit, closing_balances),
        ],
    )


def stream_account_balances(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute running balances for incoming transactions, starting from the ledger balances."""
    warehouse = Warehouse(spark, location)
    handler = partial(post_arrivals, read_table(spark, data_dir, TRANSACTIONS))
    replay(warehouse, data_dir, FEED, "balances", handler, unique=FEED.key)
    return warehouse.read(POSTED_FEED)


def merge_sessions(
    commit: Commit, batch: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Merge the batch into stored sessions within ``gap`` of it. Late rows can merge two sessions.

    Rows in one time bucket of length ``gap`` always share a session, so they are pre-aggregated
    before the shuffle. An account then has at most two intervals per bucket, whatever its volume.
    """
    events = filter_timeline_rows(batch)
    event_time = col("execution_timestamp")
    gap_interval = interval(gap)
    new_intervals = events.groupBy("account_id", time_bucket(event_time, gap)).agg(
        F.min(event_time).alias("started_at"),
        F.max(event_time).alias("ended_at"),
        count("*").alias("total_transactions"),
        F.sum(signed_amount()).alias("net_flow"),
    )
    account_bounds = events.groupBy(col("account_id").alias("touched")).agg(
        (F.min(event_time) - gap_interval).alias("earliest"),
        (F.max(event_time) + gap_interval).alias("latest"),
    )
    # Sessions only grow, so if an old version overlaps the batch's bounds, the latest one does too.
    overlaps = expr(
        "account_id = touched AND ended_at >= earliest AND started_at <= latest"
    )
    is_recent = (
        col("ended_at") >= events.select(F.min(event_time) - gap_interval).scalar()
    )
    stored = SESSIONS.read(
        commit,
        among=lambda log: log.filter(is_recent).join(
            account_bounds, overlaps, "left_semi"
        ),
    )

    account_window = Window.partitionBy("account_id").orderBy("started_at")
    prior_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("started_at") <= prior_end + gap_interval
    sessionized = (
        union_all(
            [
                new_intervals.select(stored.columns),
                stored.withColumn("is_stored", lit(True)),
            ]
        )
        .withColumn("opens", when(continues_session, None).otherwise(col("started_at")))
        .withColumn("session", F.max("opens").over(account_window))
    )
    # A stored session that now starts earlier also needs a tombstone for its old key.
    is_superseded = "is_stored AND started_at <> session"
    is_deleted = f"explode(if({is_superseded}, array(false, true), array(false)))"
    changes = (
        sessionized.withColumn("is_deleted", expr(is_deleted))
        .withColumn("started_at", expr("if(is_deleted, started_at, session)"))
        .groupBy("account_id", "started_at", "is_deleted")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("net_flow").alias("net_flow"),
        )
    )
    SESSIONS.update(commit, changes)


def stream_account_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each account's incoming transactions, splitting on gaps over 30 minutes."""
    warehouse = Warehouse(spark, location)
    replay(warehouse, data_dir, TRANSACTIONS, "sessions", merge_sessions)
    return SESSIONS.read(warehouse)
