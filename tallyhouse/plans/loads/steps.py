"""Shared load steps: open a warehouse, validate staged lines and write the valid ones.

Each staged line goes to its target table, or to a quarantine table with the rejection reason. Data
files retain ``line_id`` as a lineage column outside the table's declared schema, so a load can
report each line's outcome by reading back its output.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.functions.money import money_sum, signed_amount
from tallyhouse.operators.balances import with_running_balances
from tallyhouse.operators.constraints import (
    LOADED,
    ORPHAN,
    ConstraintViolation,
    apply_defaults,
    conform_to_schema,
    mark_duplicates,
    validate_rows,
    get_provided_fields,
)
from tallyhouse.operators.joins import lookup_join, deduplicate_batch
from tallyhouse.operators.keys import assign_surrogate_keys, assign_uuids
from tallyhouse.schema import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DATES,
    DEFAULT_LOAD_TIME,
    LEDGER,
    MONEY_SUM,
    STAGED_ACCOUNTS,
    STAGED_TRANSACTIONS,
    TARGETS,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import empty_table, read_table, table_path, union_all
from tallyhouse.sources.versions import Version, is_linked
from tallyhouse.sources.warehouse import Commit, Warehouse

# Commit labels for the initial load of existing tables and for feed appends.
INITIAL_LOAD = "take on existing tables"
APPEND_FEED = "append feed"

LINEAGE_COLUMNS = ("line_id", "batch_id")
LEDGER_AND_PARENTS = (BRANCHES, ACCOUNTS, DATES, LEDGER)

LEDGER_TOTALS = Table.plain(
    "ledger_totals", account_id="bigint", balance=MONEY_SUM, seq="bigint"
)
LOADS_BETWEEN_TOTALS = 8


def with_lineage_columns(table: Table) -> Table:
    """Extend the table schema with each row's source line and batch ids, which may be null."""
    return table.extended(table.name, **dict.fromkeys(LINEAGE_COLUMNS, "bigint"))


def build_quarantine_table(staging_table: Table) -> Table:
    """Define the table for rejected lines: original values plus the reason in ``status``."""
    return staging_table.extended(f"quarantine_{staging_table.name}", status="string")


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    tables: Sequence[Table],
    post_history: bool = False,
) -> Warehouse:
    """Open a warehouse and initialize any unpopulated ``tables`` from ``data_dir``.

    Input files are linked in place, without being copied or modified. They have no posted balances,
    so those are null for linked rows. With ``post_history``, those rows are written once with their
    balances, even if another job linked them. The date dimension is generated.
    """
    warehouse = Warehouse(spark, location)

    def initialize_table(commit: Commit, table: Table) -> None:
        if table == DATES:
            commit.append(DATES, CALENDAR.table(spark))
        elif table == LEDGER and post_history:
            commit.append(
                LEDGER, with_running_balances(read_table(spark, data_dir, TRANSACTIONS))
            )
        else:
            commit.link(table, table_path(data_dir, table))

    if missing_tables := [table for table in tables if not warehouse.is_filled(table)]:
        with warehouse.begin(INITIAL_LOAD) as commit:
            run_concurrently(
                spark,
                (partial(initialize_table, commit, table) for table in missing_tables),
            )
    linked_folders = list(
        filter(is_linked, warehouse.current().folders.get(LEDGER.name, []))
    )
    if post_history and linked_folders:
        with warehouse.begin(INITIAL_LOAD) as commit:
            history = warehouse.read_folders(TRANSACTIONS, linked_folders)
            commit.rewrite(LEDGER, linked_folders, with_running_balances(history))
    return warehouse


def load_once(
    warehouse: Warehouse,
    job: str,
    inputs: Sequence[DataFrame],
    load_fn: Callable[[Commit], object],
) -> Version:
    """Run ``load_fn`` in a single commit, unless this job has already published these inputs.

    Inputs are identified by a content fingerprint, independent of row order and path. This makes
    reruns idempotent, even for quarantined rows and rows without a natural key.
    """
    fingerprints = run_concurrently(
        warehouse.spark, (partial(_content_fingerprint, df) for df in inputs)
    )
    label = f"{job}: {'; '.join(fingerprints)}"
    if published_version := warehouse.find(label):
        return published_version
    with short_lived_scratch(), warehouse.begin(label) as commit:
        load_fn(commit)
    return commit.version


def _content_fingerprint(rows: DataFrame) -> str:
    """Return the row count and checksum. Null flags are hashed too, since xxhash64 skips nulls."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast(
        "decimal(28, 0)"
    )
    count, checksum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count} lines, checksum {checksum or 0}"


def validate_lines(
    source: Warehouse | Commit,
    lines: DataFrame,
    table: Table,
    refused_lines_count: bool = False,
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate lines, check the table's constraints against ``source``, and add ``status``.

    If provided, ``stored_keys`` is read instead of the table's key column. It must include every
    existing key that also appears in ``lines``.
    """
    tables_by_name = {t.name: t for t in WAREHOUSE_TABLES}
    parent_dfs = {
        f.name: source.read(tables_by_name[f.parent]) for f in table.fields if f.parent
    }
    validated_df = validate_rows(
        lines.dropDuplicates(["line_id"]), table, parent_dfs, like=lines
    )
    for field in get_provided_fields(lines, table):
        if field.unique:
            existing_df = source.read(table).select(field.name)
            if field.name != table.key:
                # Tables imported without validation may contain duplicates in a unique column.
                existing_df = existing_df.distinct()
            elif stored_keys is not None:
                existing_df = stored_keys
            validated_df = mark_duplicates(
                materialize(validated_df), field, existing_df, refused_lines_count
            )
    return materialize(validated_df)


def ledger_totals(commit: Commit) -> DataFrame:
    """Return each account's ``balance`` and max ``seq``, including this commit's appends so far.

    Totals for the published ledger are checkpointed every few loads, so each load aggregates only
    the rows added since the checkpoint instead of the full history.
    """
    warehouse = commit.warehouse

    def update_totals(totals: DataFrame, transactions: DataFrame) -> DataFrame:
        entries = union_all(
            [totals, transactions.withColumn("balance", signed_amount())]
        )
        return entries.groupBy("account_id").agg(
            money_sum("balance").alias("balance"), F.max("seq").alias("seq")
        )

    backlog = warehouse.backlog(LEDGER_TOTALS, LEDGER)
    if backlog is None:
        totals = update_totals(
            empty_table(commit.spark, LEDGER_TOTALS), warehouse.read(LEDGER)
        )
    else:
        totals = update_totals(
            warehouse.read(LEDGER_TOTALS), warehouse.read_folders(LEDGER, backlog)
        )
    if backlog is None or len(backlog) > LOADS_BETWEEN_TOTALS:
        totals = commit.replace(LEDGER_TOTALS, totals)
        commit.record_inputs(
            LEDGER_TOTALS, [LEDGER], as_of=warehouse.before(commit.version)
        )
    if commit.version.written.get(LEDGER.name):
        totals = update_totals(totals, warehouse.written_by(commit.version, LEDGER))
    return totals


def append_accepted(
    commit: Commit,
    table: Table,
    lines: DataFrame,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append lines that passed validation and return the written rows with their ``line_id``.

    Dimension rows get surrogate keys in ``line_id`` order unless keys are provided. Transactions
    continue the ledger's running balances and use ``line_id`` as ``seq``, offset if necessary so
    that they sort after all existing rows.
    """
    commit.ensure(table)
    df = apply_defaults(conform_to_schema(lines, table), table, load_time)
    if table == LEDGER:
        totals = ledger_totals(commit)
        seq_overlap = (
            totals.select(F.max("seq")).scalar()
            - lines.select(F.min("line_id")).scalar()
        )
        posted_df = with_running_balances(
            df.withColumn("seq", col("line_id")), opening=totals
        )
        df = posted_df.withColumn("seq", col("seq") + greatest(seq_overlap + 1, lit(0)))
    elif table.key not in lines.columns:
        df = assign_surrogate_keys(df, table.key, ["line_id"], commit.read(table))
    lineage_columns = {
        name: "bigint" for name in LINEAGE_COLUMNS if name in lines.columns
    }
    return commit.append(table.extended(table.name, **lineage_columns), df)


def store_lines(
    commit: Commit,
    staging_table: Table,
    validated_df: DataFrame,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append accepted lines, quarantine rejected ones, and return the appended rows."""
    is_accepted = col("status") == LOADED
    appended_df, _ = run_concurrently(
        commit.spark,
        [
            lambda: append_accepted(
                commit,
                TARGETS[staging_table],
                validated_df.filter(is_accepted),
                load_time,
            ),
            lambda: commit.append(
                build_quarantine_table(staging_table), validated_df.filter(~is_accepted)
            ),
        ],
    )
    return appended_df


def append_lines(
    commit: Commit,
    staging_table: Table,
    lines: DataFrame,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load staged branches, customers or transactions, accepting or rejecting line by line."""
    return store_lines(
        commit,
        staging_table,
        validate_lines(commit, lines, TARGETS[staging_table]),
        load_time,
    )


def append_transactions(commit: Commit, lines: DataFrame) -> DataFrame:
    return append_lines(commit, STAGED_TRANSACTIONS, lines)


def append_accounts(
    commit: Commit, lines: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load staged accounts, matching ``owner_email`` to customers published or in this commit."""
    owners = (
        commit.read(CUSTOMERS)
        .groupBy(col("email").alias("owner_email"))
        .agg(F.min("customer_id").alias("customer_id"))
    )
    joined_df = lookup_join(
        lines.dropDuplicates(["line_id"]), owners, "owner_email", "left", like=lines
    )
    is_orphan = expr(
        f"status = '{LOADED}' AND owner_email IS NOT NULL AND customer_id IS NULL"
    )
    status = when(is_orphan, ORPHAN).otherwise(col("status"))
    validated_df = materialize(
        validate_rows(joined_df, ACCOUNTS).withColumn("status", status)
    )
    return store_lines(commit, STAGED_ACCOUNTS, validated_df, load_time)


def insert(
    commit: Commit,
    table: Table,
    rows: DataFrame,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Insert rows with SQL INSERT semantics and return the written rows with their generated keys.

    ``rows`` has a subset of the table's columns. Keys, defaults, ``seq`` and balances are populated
    in the DataFrame's current row order. Any invalid row raises ``ConstraintViolation``, so a
    commit used as a context manager publishes nothing.
    """
    computed_columns = {"seq", "post_transaction_balance"}
    if unexpected_columns := set(rows.columns) - (
        set(table.columns) - computed_columns
    ):
        raise ValueError(f"{table.name} takes no {sorted(unexpected_columns)}")
    lines = materialize(rows.withColumn("line_id", monotonically_increasing_id() + 1))
    if table == LEDGER and table.key not in rows.columns:
        lines = assign_uuids(lines, "line_id", seed=files.unique_name("insert"))
    lines = apply_defaults(lines, table, load_time)
    missing_columns = set(table.columns) - {
        *lines.columns,
        *computed_columns,
        table.key,
    }
    lines = lines.withColumns(
        {name: lit(None).cast(table[name].type) for name in missing_columns}
    )

    validated_df = validate_lines(commit, lines, table)
    if (
        violations := validated_df.filter(col("status") != LOADED)
        .groupBy("status")
        .count()
        .collect()
    ):
        raise ConstraintViolation(
            f"{table.name} refuses rows: {dict(sorted(violations))}"
        )
    return append_accepted(commit, table, validated_df, load_time).select(table.columns)


def append_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Deduplicate and append the feed's new transactions, which are already validated upstream."""
    commit = warehouse.begin(APPEND_FEED)
    with short_lived_scratch():
        new_df, totals = run_concurrently(
            commit.spark,
            [
                lambda: materialize(
                    deduplicate_batch(feed, commit.read(LEDGER), LEDGER.key)
                ),
                lambda: ledger_totals(commit),
            ],
        )
        if not new_df.isEmpty():
            commit.append(LEDGER, with_running_balances(new_df, opening=totals))
            commit.publish()
