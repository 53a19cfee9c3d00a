"""Load large transaction histories: resumable loads, surrogate keys and monthly partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tallyhouse.functions.dates import CALENDAR, Calendar, month_key
from tallyhouse.functions.money import money_sum, signed_amount
from tallyhouse.operators.balances import ARRIVAL_ORDER, with_running_balances
from tallyhouse.operators.joins import deduplicate_batch
from tallyhouse.operators.keys import assign_surrogate_keys
from tallyhouse.operators.ordered import get_rows_at_positions
from tallyhouse.operators.skew import json_literal
from tallyhouse.plans.loads.steps import ledger_totals
from tallyhouse.schema import CONTROL_TOTAL, FEED, LEDGER, TRANSACTIONS
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import empty_table, read_table, read_tables, union_all
from tallyhouse.sources.versions import Version
from tallyhouse.sources.warehouse import Commit, Warehouse

KEYED_TRANSACTIONS = TRANSACTIONS.extended(
    "keyed_transactions", insert_no="int", row_key="bigint"
)
MONTHLY_LEDGER = TRANSACTIONS.extended("ledger_by_month", month_id="int")
UNKNOWN_MONTH_ID = 0


@dataclass(frozen=True)
class ResumableLoad:
    """Backfills an empty ledger in equal-sized parts, in arrival order, with one commit per part.

    Part boundaries and progress are checkpointed in the warehouse, so a new process can resume
    without any other state. ``source`` must not change between runs.
    """

    warehouse: Warehouse
    source: DataFrame
    parts: int = 4

    def completed(self) -> dict[int, Version]:
        """Return the published version of each completed part, keyed by part number."""
        versions = self.warehouse.labelled("history part")
        return {version.notes["part"]: version for version in versions}

    def remaining(self) -> list[int]:
        return sorted(self.plan().keys() - self.completed().keys())

    def start_run(self) -> int:
        """Record the start of a run and return its run number."""
        label = "start history run"
        previous_run_count = sum(1 for _ in self.warehouse.labelled(label))
        self.warehouse.begin(label).publish()
        return previous_run_count + 1

    def write(self, part: int, run: int) -> Commit:
        """Write a part, continuing the ledger's running balances. Return the unpublished commit."""
        boundaries = self.plan()
        part_df = self.source.filter(_arrives_at_or_before(*boundaries[part]))
        if previous_parts := [part_no for part_no in boundaries if part_no < part]:
            part_df = part_df.filter(
                ~_arrives_at_or_before(*boundaries[max(previous_parts)])
            )
        commit = self.warehouse.begin("history part")
        commit.version.notes.update(part=part, run=run)
        commit.append(
            LEDGER, with_running_balances(part_df, opening=ledger_totals(commit))
        )
        return commit

    def finish(self) -> None:
        """Write and publish all remaining parts."""
        if remaining := self.remaining():
            run = self.start_run()
            for part in remaining:
                self.write(part, run).publish()

    def part_of_row(self) -> Column:
        """Return an expression for the part number of a source or ledger row."""
        cases = (
            when(_arrives_at_or_before(*end), part)
            for part, end in sorted(self.plan().items())
        )
        return coalesce(*cases, lit(self.parts))

    def plan(self) -> dict[int, tuple[int, str]]:
        """Return each non-empty part's inclusive upper bound, computed and saved on the first call.

        Row k of n is in part ceil(k * parts / n).
        """
        label = "plan history parts"
        plan = self.warehouse.find(label)
        if not plan:
            if self.warehouse.is_filled(LEDGER):
                raise ValueError(f"{self.warehouse.location} already holds a ledger")
            row_count = self.source.count()
            positions = [
                part * row_count // self.parts for part in range(1, self.parts + 1)
            ]
            boundary_rows = get_rows_at_positions(
                self.source.select(*ARRIVAL_ORDER), ARRIVAL_ORDER, positions
            ).collect()
            commit = self.warehouse.begin(label)
            commit.version.notes["ends"] = [
                [positions.index(position) + 1, seq, key]
                for seq, key, position in boundary_rows
            ]
            plan = commit.publish()
        return {part: (seq, key) for part, seq, key in plan.notes["ends"]}


def _arrives_at_or_before(seq: int, transaction_id: str) -> Column:
    """Match rows up to and including the given one in arrival order, allowing predicate pushdown."""
    seq_col = col("seq")
    return (seq_col < seq) | (
        (seq_col == seq) & (col("transaction_id") <= transaction_id)
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    stop_in_part: int = 3,
) -> DataFrame:
    """Simulate a restart: interrupt a load with one part written but uncommitted, then resume it.

    For each part, report the rows visible between the two runs and the final stored totals.
    """
    source = read_table(spark, data_dir, TRANSACTIONS)
    initial_load = ResumableLoad(Warehouse(spark, location), source)
    run = initial_load.start_run()
    for part in initial_load.remaining():
        commit = initial_load.write(part, run)
        if part >= stop_in_part:
            break
        commit.publish()

    warehouse = Warehouse(spark, initial_load.warehouse.location)
    resumed_load = ResumableLoad(warehouse, source)
    interrupted_df = warehouse.read(LEDGER)
    resumed_load.finish()

    run_by_part = {
        part: version.notes["run"] for part, version in resumed_load.completed().items()
    }
    final_df = warehouse.read(LEDGER).withColumn("final", lit(True))
    snapshots_df = union_all([interrupted_df.select(*ARRIVAL_ORDER), final_df])
    run_no = json_literal(run_by_part, "map<string, int>")[
        col("commit_no").cast("string")
    ]
    return (
        snapshots_df.withColumn("commit_no", resumed_load.part_of_row())
        .groupBy("commit_no")
        .agg(
            run_no.alias("run_no"),
            count_if(isnull("final")).alias("rows_visible_after_stop"),
            count("final").alias("rows_stored"),
            F.sum("post_transaction_balance")
            .cast(CONTROL_TOTAL)
            .alias("balance_total"),
        )
    )


def insert_with_row_keys(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Insert rows with gapless surrogate keys in arrival order, after the highest existing key."""
    label = "insert with row keys"
    insert_no = 1 + sum(1 for _ in warehouse.labelled(label))
    with warehouse.begin(label) as commit:
        keyed_df = assign_surrogate_keys(
            transactions, "row_key", ARRIVAL_ORDER, commit.read(KEYED_TRANSACTIONS)
        )
        commit.append(
            KEYED_TRANSACTIONS, keyed_df.withColumn("insert_no", lit(insert_no))
        )


def surrogate_keys(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Assign gapless surrogate keys across two inserts: the ledger, then the feed's new rows."""
    history, feed = read_tables(spark, data_dir, TRANSACTIONS, FEED)
    warehouse = Warehouse(spark, location)
    if not warehouse.is_filled(KEYED_TRANSACTIONS):
        insert_with_row_keys(warehouse, history)
    new_df = materialize(
        deduplicate_batch(feed, warehouse.read(KEYED_TRANSACTIONS), FEED.key)
    )
    if not new_df.isEmpty():
        insert_with_row_keys(warehouse, new_df)
    return warehouse.read(KEYED_TRANSACTIONS).select(
        "transaction_id", "insert_no", "row_key"
    )


@dataclass(frozen=True)
class MonthlyLedger:
    """A plain Parquet ledger partitioned by business month, so any tool can read a single month.

    Rows without a valid business date go to the ``UNKNOWN_MONTH_ID`` partition. Merges are
    append-only and touch only partitions with new rows. Rerun an interrupted merge to complete it.
    """

    spark: SparkSession
    path: str
    calendar: Calendar = CALENDAR

    def with_month(self, transactions: DataFrame) -> DataFrame:
        month = coalesce(month_key(self.calendar.day_of()), lit(UNKNOWN_MONTH_ID))
        return transactions.withColumn("month_id", month)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, MONTHLY_LEDGER)
        return self.spark.read.schema(MONTHLY_LEDGER.ddl).parquet(self.path)

    def create(self, history: DataFrame) -> None:
        """Create the ledger if it does not exist. It becomes visible only once fully written."""
        if not files.exists(self.spark, self.path):
            staging_path = files.unique_name(f"{self.path}.draft")
            partitioned_df = self.with_month(history).hint("rebalance", "month_id")
            partitioned_df.write.parquet(staging_path, partitionBy="month_id")
            files.move(self.spark, staging_path, self.path)

    def merge(self, feed: DataFrame) -> DataFrame:
        """Append and return the deduplicated feed rows whose id is not yet in any partition."""
        new_df = materialize(
            self.with_month(deduplicate_batch(feed, self.read(), FEED.key))
        )
        # Range partitioning keeps a small month in one file and splits a large one across tasks.
        partitioned_df = new_df.repartitionByRange("month_id", FEED.key)
        partitioned_df.write.parquet(self.path, mode="append", partitionBy="month_id")
        return new_df


def merge_ledger_months(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the feed into a ledger partitioned by business month and reconcile monthly counts."""
    history, feed = read_tables(spark, data_dir, TRANSACTIONS, FEED)
    location = location or new_scratch_path(spark, "ledger")
    ledger = MonthlyLedger(spark, f"{location}/{MONTHLY_LEDGER.name}")
    ledger.create(history)
    before_df = ledger.read()
    inserted_df = ledger.merge(feed)
    dfs_by_stage = {
        "before": before_df.select("month_id"),
        "offered": ledger.with_month(feed).select("month_id"),
        "inserted": inserted_df.select("month_id"),
        "after": ledger.read().select("month_id", signed_amount().alias("change")),
    }
    return (
        union_all(df.withColumn(stage, lit(True)) for stage, df in dfs_by_stage.items())
        .groupBy("month_id")
        .agg(
            count("before").alias("rows_before"),
            count("inserted").alias("rows_inserted"),
            (count("offered") - count("inserted")).alias("rows_skipped"),
            count("after").alias("rows_after"),
            money_sum("change").alias("net_flow"),
        )
    )
