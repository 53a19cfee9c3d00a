"""Constraint audits, domain and duplicate checks, and column profiling for stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.text import email_key
from tallyhouse.operators.constraints import to_violation_report, audit_tables
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import sketch_merge_salt
from tallyhouse.plans.reports.estimates import SKETCH_BITS
from tallyhouse.schema import (
    ACCOUNTS,
    CUSTOMERS,
    DATES,
    FEED,
    SOURCE_TABLES,
    TRANSACTIONS,
    Table,
)
from tallyhouse.sources.tables import read_table, read_tables, union_all


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all constraints on the stored tables, since Parquet does not enforce them.

    Loads use these tables as is, so run this check before the first load.
    """
    tables = {table: read_table(spark, data_dir, table) for table in SOURCE_TABLES}
    return audit_tables({**tables, DATES: CALENDAR.table(spark)})


def find_unknown_values(table: Table, df: DataFrame) -> DataFrame:
    """Find non-null strings outside a column's known values (case- and whitespace-sensitive)."""
    return union_all(
        to_violation_report(
            df.filter(~col(field.name).isin(*field.known_values))
            .groupBy(field.name)
            .count(),
            table.name,
            "known_value",
            field.name,
        )
        for field in table.fields
        if field.known_values
    )


def find_non_positive_amounts(transactions: DataFrame) -> DataFrame:
    """Find zero and negative amounts. The type sets the sign, so amounts should be positive."""
    sign = when(col("amount") == 0, "zero").otherwise("negative")
    violations = transactions.filter("amount <= 0").select(sign.alias("amount"))
    return to_violation_report(
        violations.groupBy("amount").count(), TRANSACTIONS.name, "positive", "amount"
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that distort reports: unknown types or tiers and non-positive amounts."""
    tables_to_check = (TRANSACTIONS, ACCOUNTS, CUSTOMERS)
    tables = {table: read_table(spark, data_dir, table) for table in tables_to_check}
    reports = [find_unknown_values(table, df) for table, df in tables.items()]
    return union_all([*reports, find_non_positive_amounts(tables[TRANSACTIONS])])


def find_customers_with_duplicate_email(
    customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find customers who share an ``email_key``, treating each group's lowest id as canonical."""
    normalized = customers.select("customer_id", email_key("email").alias("email_key"))
    email_groups = normalized.groupBy("email_key").agg(
        F.min("customer_id").alias("kept_customer_id"), count("*").alias("group_size")
    )
    return (
        lookup_join(normalized, email_groups.filter("group_size > 1"), "email_key")
        .join(accounts.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            *normalized.columns,
            "kept_customer_id",
            "group_size",
            coalesce_zero("count", "bigint").alias("accounts"),
        )
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails that pass the unique constraint due to case or surrounding spaces."""
    return find_customers_with_duplicate_email(
        *read_tables(spark, data_dir, CUSTOMERS, ACCOUNTS)
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one pass."""

    def build_partial_agg(column: str) -> Column:
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return expr(
            f"struct(count({column}) AS filled, {sketch} AS sketch) AS {column}"
        )

    def build_final_agg(column: str) -> Column:
        return struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            expr("coalesce(sum(_rows), 0) AS total_rows"),
            expr(f"coalesce(sum(_rows - {column}.filled), 0) AS null_rows"),
            hll_sketch_estimate(hll_union_agg(f"{column}.sketch")).alias(
                "distinct_values"
            ),
        )

    salted_groups = df.select("*", sketch_merge_salt(df.sparkSession)).groupBy("lane")
    partial_stats = salted_groups.agg(
        count("*").alias("_rows"), *map(build_partial_agg, df.columns)
    )
    profiles = partial_stats.agg(
        array(*map(build_final_agg, df.columns)).alias("columns")
    )
    return profiles.select(inline("columns"))


def approx_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the ledger and its feed before a load."""
    return union_all(
        profile_columns(table.name, read_table(spark, data_dir, table))
        for table in (TRANSACTIONS, FEED)
    )
