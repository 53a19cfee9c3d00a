r"""Lossless export and import of tables as UTF-8 CSV files with a header row.

Nulls are written as ``\N`` and empty strings as ``""``. Strings with commas or quotes are quoted.
Backslashes, line breaks and NUL are escaped as in database dumps, so every record is one line.
This keeps large files splittable across Spark tasks, unlike multiline CSV.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, replace, split, transform, when

from tallyhouse.schema import Table
from tallyhouse.sources.tables import conform_to_schema

BACKSLASH = "\\"
ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _escape(column: str) -> Column:
    text = replace(column, lit(BACKSLASH), lit(2 * BACKSLASH))
    for character, escaped in ESCAPES.items():
        text = replace(text, lit(character), lit(escaped))
    return text


def _unescape(column: str) -> Column:
    """Decode the escape sequences in a string column.

    Split on escaped backslashes first, so that one followed by ``n`` is not decoded as a newline.
    """

    def unescape_segment(segment: Column) -> Column:
        for character, escaped in ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(character))
        return segment

    text = col(column)
    unescaped = array_join(transform(split(text, r"\\\\"), unescape_segment), BACKSLASH)
    return when(text.contains(BACKSLASH), unescaped).otherwise(text)


def _get_string_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.type == "string"]


def write_dump(df: DataFrame, table: Table, dump_dir: str) -> None:
    """Write ``df`` as CSV to a subdirectory named after the table, which must not already exist."""
    escaped = {name: _escape(name) for name in _get_string_columns(table)}
    conform_to_schema(df, table).withColumns(escaped).write.options(**CSV_OPTIONS).csv(
        f"{dump_dir}/{table.name}"
    )


def read_dump(spark: SparkSession, table: Table, dump_dir: str) -> DataFrame:
    """Read a CSV dump with the declared schema, failing on a header mismatch or malformed record."""
    reader = spark.read.schema(table.ddl).options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    df = reader.csv(f"{dump_dir}/{table.name}")
    return df.withColumns(
        {name: _unescape(name) for name in _get_string_columns(table)}
    )
