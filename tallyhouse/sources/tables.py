"""Read tables with their declared schemas, without schema inference."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import Table
from tallyhouse.sources.versions import VersionLog


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from an input directory, or its latest version if ``data_dir`` is a warehouse."""
    log = VersionLog(spark, data_dir)
    if (folders := log.current().folders.get(table.name)) is not None:
        return read_paths(spark, log.paths(folders), table)
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_paths(spark: SparkSession, paths: Sequence[str], table: Table) -> DataFrame:
    if not paths:
        return empty_table(spark, table)
    return spark.read.schema(table.ddl).parquet(*paths).selectExpr(*table.columns)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = (
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in table.fields
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
            for field in table.fields
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
