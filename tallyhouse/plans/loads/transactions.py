"""Load staged transactions line by line, in atomic batches, or together with the dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.constraints import DUPLICATE, LOADED
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.loads.steps import (
    LEDGER_AND_PARENTS,
    append_accounts,
    append_lines,
    append_transactions,
    validate_lines,
    load_once,
    open_warehouse,
    build_quarantine_table,
    store_lines,
    with_lineage_columns,
)
from tallyhouse.schema import (
    DEFAULT_LOAD_TIME,
    LEDGER,
    STAGED_BRANCHES,
    STAGED_CUSTOMERS,
    STAGED_TRANSACTIONS,
    TARGETS,
    WAREHOUSE_TABLES,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, read_tables, union_all
from tallyhouse.sources.versions import Version
from tallyhouse.sources.warehouse import Commit, Warehouse

QUARANTINED_TRANSACTIONS = build_quarantine_table(STAGED_TRANSACTIONS)

# Status of a valid line that is rejected because another line in its batch is invalid.
BATCH_REJECTED = "batch_rejected"


def get_line_outcomes(warehouse: Warehouse, version: Version) -> DataFrame:
    """Read the outcome of each transaction line in a load from the ledger and quarantine tables."""
    loaded_df = warehouse.written_by(version, with_lineage_columns(LEDGER)).select(
        "line_id",
        "batch_id",
        lit(LOADED).alias("status"),
        "transaction_id",
        "account_id",
        "amount",
        "post_transaction_balance",
    )
    rejected_df = warehouse.written_by(version, QUARANTINED_TRANSACTIONS).select(
        "line_id", "batch_id", "status", "transaction_id", "account_id"
    )
    return union_all([loaded_df, rejected_df])


def load_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append valid staged transactions with running balances and return each line's outcome."""
    warehouse = open_warehouse(spark, data_dir, location, LEDGER_AND_PARENTS)
    lines = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    version = load_once(
        warehouse,
        "load transactions",
        [lines],
        lambda commit: append_transactions(commit, lines),
    )
    return get_line_outcomes(warehouse, version).drop("batch_id")


def append_valid_batches(commit: Commit, lines: DataFrame) -> DataFrame:
    """Load fully valid batches and quarantine every line of the remaining batches.

    A repeated id counts as a duplicate even if the earlier line was rejected. No batch therefore
    depends on another's outcome, and all can be validated in a single pass.
    """
    validated_df = validate_lines(commit, lines, LEDGER, refused_lines_count=True)
    is_valid = col("status") == LOADED
    rejected_batches = (
        validated_df.filter(~is_valid)
        .selectExpr("batch_id", "true AS is_rejected")
        .distinct()
    )
    status = when(is_valid & col("is_rejected"), BATCH_REJECTED).otherwise(
        col("status")
    )
    outcomes_df = lookup_join(
        validated_df, rejected_batches, "batch_id", "left"
    ).withColumn("status", status)
    return store_lines(commit, STAGED_TRANSACTIONS, materialize(outcomes_df))


def validated_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each transaction batch atomically and return a summary per batch."""
    warehouse = open_warehouse(spark, data_dir, location, LEDGER_AND_PARENTS)
    lines = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    version = load_once(
        warehouse,
        "load whole batches",
        [lines],
        lambda commit: append_valid_batches(commit, lines),
    )
    invalid_count = count_if(~col("status").isin(LOADED, BATCH_REJECTED))
    return (
        get_line_outcomes(warehouse, version)
        .groupBy("batch_id")
        .agg(
            count("*").alias("total_lines"),
            invalid_count.alias("bad_lines"),
            (invalid_count == 0).alias("published"),
            count("amount").alias("rows_stored"),
            money_sum("amount").alias("amount_stored"),
        )
    )


def load_staged_tables(
    commit: Commit,
    branches: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> None:
    """Load all four staging tables in a single commit, parent tables first.

    Transactions are validated against the published dimensions. Upstream systems cannot know the
    surrogate keys this load will generate, so an accidental match would reference the wrong account.
    """

    def load_customers_and_accounts() -> None:
        append_lines(commit, STAGED_CUSTOMERS, customers, load_time)
        append_accounts(commit, accounts, load_time)

    validated_df, *_ = run_concurrently(
        commit.spark,
        [
            lambda: validate_lines(commit.warehouse, transactions, LEDGER),
            lambda: append_lines(commit, STAGED_BRANCHES, branches, load_time),
            load_customers_and_accounts,
        ],
    )
    store_lines(commit, STAGED_TRANSACTIONS, validated_df)


def _count_rows_by_outcome(
    warehouse: Warehouse, version: Version, staging_table: Table
) -> DataFrame:
    table = TARGETS[staging_table]
    rejection_kind = when(col("status") == DUPLICATE, "duplicate").otherwise("invalid")
    tagged_dfs = [
        (warehouse.read(table, warehouse.before(version)), lit("before")),
        (warehouse.written_by(version, table), lit("loaded")),
        (
            warehouse.written_by(version, build_quarantine_table(staging_table)),
            rejection_kind,
        ),
        (warehouse.read(table, version), lit("after")),
    ]
    return union_all(
        df.select(kind.alias("kind")) for df, kind in tagged_dfs
    ).selectExpr(
        f"'{table.name}' AS table_name",
        *(
            f"count_if(kind = '{kind}') AS rows_{kind}"
            for kind in ("before", "loaded", "invalid", "duplicate", "after")
        ),
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load staged branches, customers, accounts and transactions together; return row counts."""
    warehouse = open_warehouse(
        spark, data_dir, location, WAREHOUSE_TABLES, post_history=True
    )
    inputs = read_tables(spark, data_dir, *TARGETS)
    version = load_once(
        warehouse,
        "load all tables",
        inputs,
        lambda commit: load_staged_tables(commit, *inputs, load_time),
    )
    return union_all(
        _count_rows_by_outcome(warehouse, version, staging_table)
        for staging_table in TARGETS
    )
