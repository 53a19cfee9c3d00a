"""Pre-load constraint checks for staged data. Each rule is evaluated independently.

Redelivered lines count once in the checks. Valid input produces no violations.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.operators.constraints import (
    MISSING,
    OVERFLOW,
    apply_defaults,
    default_value,
    foreign_key_violations,
    length_violations,
    null_counts,
    primary_key_violations,
    get_provided_fields,
    cast_for_storage,
    unique_violations,
)
from tallyhouse.schema import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DEFAULT_LOAD_TIME,
    LEDGER,
    STAGED_ACCOUNTS,
    STAGED_BRANCHES,
    STAGED_CUSTOMERS,
    STAGED_TRANSACTIONS,
    TARGETS,
    TRANSACTIONS,
    Table,
)
from tallyhouse.sources.tables import read_table, read_tables, union_all


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``line_id`` and ``columns``, dropping duplicates caused by redelivery."""
    return lines.select("line_id", *columns).distinct()


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids that are null or duplicated across staged and stored rows."""
    staged, stored = read_tables(spark, data_dir, STAGED_TRANSACTIONS, TRANSACTIONS)
    lines = deduplicate_lines(staged, LEDGER.key)
    return primary_key_violations(STAGED_TRANSACTIONS.name, LEDGER.key, lines, stored)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and branch codes that are duplicated across staged and stored rows."""
    reports = []
    for staging_table, column in (
        (STAGED_CUSTOMERS, "email"),
        (STAGED_BRANCHES, "branch_code"),
    ):
        lines, stored = read_tables(
            spark, data_dir, staging_table, TARGETS[staging_table]
        )
        reports.append(unique_violations(staging_table.name, column, lines, stored))
    return union_all(reports)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every required non-key column of the staging tables."""
    reports = []
    for staging_table, target in TARGETS.items():
        lines = read_table(spark, data_dir, staging_table)
        fields = get_provided_fields(lines, target)
        required_cols = [
            field.name
            for field in fields
            if field.required and field.name != target.key
        ]
        reports.append(
            null_counts(
                staging_table.name,
                required_cols,
                deduplicate_lines(lines, *required_cols),
            )
        )
    return union_all(reports)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing accounts, branches, dates or customers."""
    lines, staged_accounts, staged_customers = read_tables(
        spark, data_dir, STAGED_TRANSACTIONS, STAGED_ACCOUNTS, STAGED_CUSTOMERS
    )
    accounts, branches, customers = read_tables(
        spark, data_dir, ACCOUNTS, BRANCHES, CUSTOMERS
    )
    lines = deduplicate_lines(lines, "account_id", "branch_id", "date_id")
    emails = union_all([customers, staged_customers]).selectExpr("email AS owner_email")
    checks = [
        (STAGED_TRANSACTIONS, "account_id", lines, accounts),
        (STAGED_TRANSACTIONS, "branch_id", lines, branches),
        (STAGED_TRANSACTIONS, "date_id", lines, CALENDAR.table(spark)),
        (ACCOUNTS, "customer_id", accounts, customers),
        (STAGED_ACCOUNTS, "owner_email", staged_accounts, emails),
    ]
    return union_all(
        foreign_key_violations(table.name, *check) for table, *check in checks
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings that exceed their column's maximum length."""
    reports = []
    for staging_table, target in TARGETS.items():
        lines = read_table(spark, data_dir, staging_table)
        bounded_fields = [
            field for field in get_provided_fields(lines, target) if field.max_length
        ]
        reports.append(
            length_violations(
                staging_table.name, bounded_fields, lines, row_id="line_id"
            )
        )
    return union_all(reports)


def coerce_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged amounts to the storage type, flagging nulls, overflows and rounding to cents."""
    raw_amount = col("amount")
    cast_amount = cast_for_storage(LEDGER["amount"])
    status = (
        when(raw_amount.isNull(), MISSING)
        .when(cast_amount.isNull(), OVERFLOW)
        .when(cast_amount != raw_amount, "rounded")
        .otherwise("exact")
    )
    lines = deduplicate_lines(
        read_table(spark, data_dir, STAGED_TRANSACTIONS), "amount"
    )
    return lines.select("line_id", cast_amount.alias("amount"), status.alias("status"))


def count_default_usage(df: DataFrame, target: Table, load_time: datetime) -> DataFrame:
    """Count the default and null values an insert would produce in each column with a default."""
    counts = (
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(col(field.name) == default_value(field, load_time)).alias(
                "default_rows"
            ),
            count_if(isnull(field.name)).alias("null_rows"),
        )
        for field in target.fields
        if field.default is not None
    )
    with_defaults = apply_defaults(df, target, load_time)
    return with_defaults.agg(array(*counts).alias("counts")).select(inline("counts"))


def column_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Report default usage per staging table, with the defaulted columns provided and omitted.

    Defaults apply only to columns omitted from an insert. Explicit nulls are preserved.
    """
    reports = []
    for staging_table in (STAGED_CUSTOMERS, STAGED_ACCOUNTS, STAGED_TRANSACTIONS):
        lines, target = (
            read_table(spark, data_dir, staging_table),
            TARGETS[staging_table],
        )
        default_cols = [
            field.name for field in target.fields if field.default is not None
        ]
        for variant, df in {
            "as_sent": lines,
            "omitted": lines.drop(*default_cols),
        }.items():
            labels = {"table_name": lit(staging_table.name), "variant": lit(variant)}
            reports.append(
                count_default_usage(df, target, load_time).withColumns(labels)
            )
    return union_all(reports).select(
        "table_name",
        "column_name",
        "variant",
        "total_rows",
        "default_rows",
        "null_rows",
    )
