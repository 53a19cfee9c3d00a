"""Apply a table's defaults and constraints to whole batches.

``validate_rows`` assigns a status to each row of a load. The ``*_violations`` functions instead
return aggregated reports with columns ``(table_name, rule, column_name, value, violations)``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    rtrim,
    struct,
    substring,
    when,
)

from tallyhouse.operators.joins import lookup_join, get_candidate_stored_keys
from tallyhouse.schema import LOAD_TIME, Field, Table
from tallyhouse.sources.tables import union_all

LOADED = "loaded"
MISSING = "missing"
TOO_LONG = "too_long"
OVERFLOW = "overflow"
ORPHAN = "orphan"
DUPLICATE = "duplicate"


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a constraint."""


def default_value(field: Field, load_time: datetime) -> Column:
    value = load_time.isoformat() if field.default is LOAD_TIME else field.default
    return lit(value).cast(field.type)


def apply_defaults(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Add missing columns that have a default. Explicit nulls are preserved."""
    defaults = {
        field.name: default_value(field, load_time)
        for field in table.fields
        if field.default is not None and field.name not in df.columns
    }
    return df.withColumns(defaults)


def is_too_long(text: Column | str, limit: int) -> Column:
    """Check if text exceeds ``limit`` code points, ignoring trailing spaces, which can be trimmed."""
    return length(rtrim(text)) > limit


def cast_for_storage(field: Field) -> Column:
    """Convert a column to its stored representation.

    Trailing spaces beyond the length limit are truncated. Decimals are rounded half away from zero
    and become null if the rounded value overflows.
    """
    if field.max_length:
        return substring(field.name, 1, field.max_length)
    return col(field.name).try_cast(field.type)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Convert rows that passed ``validate_rows`` to their stored representation."""
    return df.withColumns(
        {
            field.name: cast_for_storage(field)
            for field in get_provided_fields(df, table)
        }
    )


def get_provided_fields(df: DataFrame, table: Table) -> list[Field]:
    """Return the table's fields present in ``df``. The load generates or defaults the others."""
    input_columns = set(df.columns)
    return [field for field in table.fields if field.name in input_columns]


def validate_rows(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``status``: the first check that the row fails, or ``LOADED`` if it is valid.

    The checks are ``MISSING``, ``TOO_LONG``, ``OVERFLOW`` and ``ORPHAN``, in that order.
    ``parents`` maps each foreign key column to a DataFrame of its distinct allowed values under
    the same column name. ``like`` is passed to ``lookup_join``. Input values are left unchanged.
    """
    fields = get_provided_fields(df, table)
    joined = df
    for column, parent in (parents or {}).items():
        parent_keys = parent.select(column, lit(True).alias(f"_known_{column}"))
        joined = lookup_join(
            joined, parent_keys, column, "left", df if like is None else like
        )
    checks = {
        MISSING: [isnull(field.name) for field in fields if field.required],
        TOO_LONG: [
            is_too_long(field.name, field.max_length)
            for field in fields
            if field.max_length
        ],
        OVERFLOW: [
            isnotnull(field.name) & cast_for_storage(field).isNull()
            for field in fields
            if field.type.startswith("decimal")
        ],
        ORPHAN: [
            expr(f"{name} IS NOT NULL AND _known_{name} IS NULL")
            for name in parents or {}
        ],
    }
    failures = [
        when(reduce(or_, conditions), status)
        for status, conditions in checks.items()
        if conditions
    ]
    return joined.select(*df.columns, coalesce(*failures, lit(LOADED)).alias("status"))


def mark_duplicates(
    df: DataFrame, field: Field, existing_df: DataFrame, include_rejected: bool = False
) -> DataFrame:
    """Mark ``LOADED`` rows as ``DUPLICATE`` if their value for the unique ``field`` already exists.

    A value exists if it is in ``existing_df`` or in a valid row with a lower ``line_id``. With
    ``include_rejected``, earlier rejected rows count too. Only duplicated values are joined back.
    """
    keyed = df.withColumn("_value", cast_for_storage(field))
    candidates = keyed.filter("_value IS NOT NULL")
    if not include_rejected:
        candidates = candidates.filter(col("status") == LOADED)
    existing_keys = get_candidate_stored_keys(
        existing_df.select(col(field.name).alias("_value")), candidates, "_value"
    )
    duplicate_keys = (
        union_all([candidates.select("_value", "line_id"), existing_keys])
        .groupBy("_value")
        .agg(
            F.count("*").alias("_claims"),
            bool_or(isnull("line_id")).alias("_is_stored"),
            F.min("line_id").alias("_first_line"),
        )
        .filter("_claims > 1")
    )
    is_duplicate = (col("status") == LOADED) & expr(
        "_is_stored OR line_id > _first_line"
    )
    return (
        lookup_join(keyed, duplicate_keys, "_value", "left")
        .withColumn("status", when(is_duplicate, DUPLICATE).otherwise(col("status")))
        .select(*df.columns)
    )


def to_violation_report(
    counts: DataFrame, table_name: str, rule: str, column: str
) -> DataFrame:
    """Format rows of ``(column, count)`` as a violation report."""
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"'{rule}' AS rule",
        f"'{column}' AS column_name",
        f"string({column}) AS value",
        "count AS violations",
    )


def primary_key_violations(table_name: str, key: str, *dfs: DataFrame) -> DataFrame:
    """Report keys that are null or duplicated in the union of ``dfs``."""
    counts = union_all(df.select(key) for df in dfs).groupBy(key).count()
    violations = counts.filter(f"count > 1 OR {key} IS NULL")
    return to_violation_report(violations, table_name, "primary_key", key)


def unique_violations(table_name: str, column: str, *dfs: DataFrame) -> DataFrame:
    """Report non-null values that are duplicated in the union of ``dfs``."""
    counts = union_all(df.select(column) for df in dfs).dropna().groupBy(column).count()
    return to_violation_report(counts.filter("count > 1"), table_name, "unique", column)


def foreign_key_violations(
    table_name: str, column: str, df: DataFrame, parent: DataFrame
) -> DataFrame:
    """Report non-null values missing from ``parent``. Aggregating first avoids a skewed join."""
    counts = df.select(column).dropna().groupBy(column).count()
    unmatched = counts.join(parent.select(column).distinct(), column, "left_anti")
    return to_violation_report(unmatched, table_name, "foreign_key", column)


def length_violations(
    table_name: str, fields: Sequence[Field], df: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Report values over their length limit in one pass. Rows sharing a ``row_id`` count once."""
    too_long_values = {
        field.name: when(is_too_long(field.name, field.max_length), col(field.name))
        for field in fields
    }
    id_columns, count = (
        ([row_id], count_distinct(row_id)) if row_id else ([], F.count("*"))
    )
    return (
        df.withColumns(too_long_values)
        .unpivot(id_columns, list(too_long_values), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count.alias("violations"))
        .select(lit(table_name).alias("table_name"), lit("length").alias("rule"), "*")
    )


def null_counts(table_name: str, columns: Sequence[str], df: DataFrame) -> DataFrame:
    """Report ``rows_checked`` and the null count (``violations``) per column, even when it is 0."""
    counts = df.agg(
        F.count("*").alias("rows_checked"),
        *(count_if(isnull(column)).alias(column) for column in columns),
    )
    return counts.unpivot(
        "rows_checked", list(columns), "column_name", "violations"
    ).select(
        lit(table_name).alias("table_name"),
        lit("not_null").alias("rule"),
        "column_name",
        "rows_checked",
        "violations",
    )


def _combined_foreign_key_violations(
    table_name: str, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Report violations of several integer foreign keys in a single pass over ``df``."""

    def unpivot_keys(source_df: DataFrame, columns: list[str]) -> DataFrame:
        return source_df.unpivot([], columns, "column_name", "key").dropna()

    parent_keys = union_all(
        unpivot_keys(parent, [column]) for column, parent in parents.items()
    )
    counts = unpivot_keys(df, list(parents)).groupBy("column_name", "key").count()
    return counts.join(parent_keys, ["column_name", "key"], "left_anti").selectExpr(
        f"'{table_name}' AS table_name",
        "'foreign_key' AS rule",
        "column_name",
        "count AS violations",
    )


def audit_table(table: Table, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows that violate each constraint of a table, reporting 0 where it holds.

    ``tables`` must include the table and its parents. Row-level constraints are counted in one
    pass, which also emits a 0 for each cross-row constraint so that it appears in the result even
    without violations.
    """
    df = tables[table]
    dfs_by_name = {schema.name: table_df for schema, table_df in tables.items()}
    counts, reports, parents = {}, [], {}
    for field in table.fields:
        name = field.name
        if name == table.key:
            counts["primary_key", name] = lit(0)
            reports.append(primary_key_violations(table.name, name, df))
            continue
        if field.required:
            counts["not_null", name] = count_if(isnull(name))
        if field.max_length:
            counts["length", name] = count_if(is_too_long(name, field.max_length))
        if field.unique:
            counts["unique", name] = lit(0)
            reports.append(unique_violations(table.name, name, df))
        if field.parent:
            counts["foreign_key", name] = lit(0)
            parents[name] = dfs_by_name[field.parent]
    if parents:
        reports.append(_combined_foreign_key_violations(table.name, df, parents))

    entries = (
        struct(lit(rule), lit(name), count) for (rule, name), count in counts.items()
    )
    base_counts = df.agg(array(*entries).alias("entries")).selectExpr(
        f"'{table.name}' AS table_name",
        "inline(entries) AS (rule, column_name, violations)",
    )
    grouped = union_all([base_counts, *reports]).groupBy(
        "table_name", "rule", "column_name"
    )
    return grouped.agg(F.sum("violations").alias("violations"))


def audit_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Run ``audit_table`` on each table. ``tables`` must include all referenced parent tables."""
    return union_all(audit_table(table, tables) for table in tables)
