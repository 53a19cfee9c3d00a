"""Export the ledger as a denormalized table for dashboards or as CSV dump files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.functions.money import signed_amount
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import (
    compute_account_averages,
    join_accounts_to_customers,
    with_branch_and_date,
)
from tallyhouse.schema import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    MONEY,
    SOURCE_TABLES,
    TRANSACTIONS,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.dumps import read_dump, write_dump
from tallyhouse.sources.scratch import materialize, get_scratch_dir
from tallyhouse.sources.tables import (
    conform_to_schema,
    read_table,
    read_tables,
    union_all,
)
from tallyhouse.sources.warehouse import Commit, Warehouse, store_snapshot

WIDE_LEDGER = Table.plain(
    "wide_ledger",
    transaction_id="string",
    account_id="bigint",
    transaction_type="string",
    amount=MONEY,
    signed_amount=MONEY,
    full_date="date",
    year="int",
    month="int",
    is_weekend="boolean",
    branch_code="string",
    region="string",
    account_type="string",
    is_active="boolean",
    customer_id="bigint",
    full_name="string",
    risk_tier="string",
    avg_transaction_size="double",
)


def wide_ledger(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Left-join transactions to their dimensions, leaving nulls for null or unmatched join keys.

    Account-level attributes are combined into one table first, so the ledger is shuffled at
    most once.
    """
    account_attributes = materialize(
        compute_account_averages(transactions)
        .select("account_id", "avg_transaction_size")
        .join(
            join_accounts_to_customers(accounts, customers, "left"),
            "account_id",
            "left",
        )
        .drop("opened_date", "email", "created_at")
    )
    facts = transactions.drop("execution_timestamp", "seq")
    enriched = with_branch_and_date(
        facts,
        branches.drop("city"),
        dates.drop("quarter", "month_name", "day_of_week"),
        "left",
    )
    wide = lookup_join(
        enriched, account_attributes, "account_id", "left", like=transactions
    )
    return conform_to_schema(
        wide.withColumn("signed_amount", signed_amount()), WIDE_LEDGER
    )


def export_wide_ledger(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the wide ledger partitioned by year and month, replacing the previous export."""
    tables = read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS, CUSTOMERS, BRANCHES)
    wide = wide_ledger(*tables, CALENDAR.table(spark))
    # Rebalance so that small partitions get one file and large ones are split by size.
    rebalanced = wide.hint("rebalance", "year", "month")
    return store_snapshot(
        rebalanced, WIDE_LEDGER, location, partition_by=("year", "month")
    )


def compare_with_copy(table: Table, original: DataFrame, copy: DataFrame) -> DataFrame:
    """Reconcile a copy against the original, matching rows by primary key.

    For each column, return the copy's row, null and distinct counts, and the number of original
    values that are changed or missing.
    """
    joined = original.select(table.key, struct("*").alias("was")).join(
        copy.select(table.key, struct("*").alias("now")), table.key, "full"
    )

    def build_column_stats(column: str) -> Column:
        is_changed = f"was IS NOT NULL AND (now IS NULL OR was.{column} IS DISTINCT FROM now.{column})"
        return struct(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            expr("count_if(now IS NOT NULL) AS total_rows"),
            expr(f"count_if(now IS NOT NULL AND now.{column} IS NULL) AS null_rows"),
            expr(f"count_if({is_changed}) AS changed_rows"),
        )

    counts = joined.agg(array(*map(build_column_stats, table.columns)).alias("columns"))
    as_strings = copy.selectExpr(
        *(f"string({column}) AS {column}" for column in table.columns)
    )
    unpivoted = as_strings.unpivot([], table.columns, "column_name", "value").dropna()
    distinct_counts = unpivoted.distinct().groupBy("column_name").count()
    return (
        counts.select(inline("columns"))
        .join(distinct_counts, "column_name", "left")
        .selectExpr(
            "table_name",
            "column_name",
            "total_rows",
            "null_rows",
            "coalesce(count, 0) AS distinct_values",
            "changed_rows",
        )
    )


def dump_and_restore(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Dump the source tables to CSV, restore them, and reconcile them against the originals.

    The dump and the restored tables are written to a new directory under ``location``.
    """
    dump_dir = f"{location or get_scratch_dir(spark)}/{files.unique_name('dump')}"

    def round_trip_table(commit: Commit, table: Table) -> DataFrame:
        original = read_table(spark, data_dir, table)
        write_dump(original, table, dump_dir)
        restored = commit.replace(table, read_dump(spark, table, dump_dir))
        return compare_with_copy(table, original, restored)

    with Warehouse(spark, f"{dump_dir}/restored").begin("restore dump") as commit:
        steps = [partial(round_trip_table, commit, table) for table in SOURCE_TABLES]
        return union_all(run_concurrently(spark, steps))
