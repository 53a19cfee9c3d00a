"""Helpers for building small typed test inputs from Python tuples."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(25,2)": pa.decimal128(25, 2),
    "decimal(20,4)": pa.decimal128(20, 4),
}


def to_arrow(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.ddl)


def write_tables(
    data_dir: Path, tables: Mapping[Table, list[tuple]], files: int = 2
) -> str:
    """Append each table's rows as ``files`` Parquet files and return ``data_dir`` as a string."""
    for table, rows in tables.items():
        path = data_dir / f"{table.name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        offset = len(list(path.iterdir()))
        for part in range(files):
            pq.write_table(
                to_arrow(table, rows[part::files]), path / f"{offset + part}.parquet"
            )
    return str(data_dir)


def movement(
    seq: int,
    account_id: int | None,
    amount: object,
    txn_type: str = "Withdrawal",
    at: str | datetime | None = "2024-01-05 09:00",
    branch: int | None = 1,
    date_id: int | None = 20240105,
) -> tuple:
    """Build a transaction row with an ID derived from ``seq``."""
    timestamp = datetime.fromisoformat(at) if isinstance(at, str) else at
    return (
        f"t{seq:06d}",
        account_id,
        branch,
        date_id,
        txn_type,
        Decimal(amount),
        timestamp,
        seq,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if only one is given."""
    table = df.select(list(columns) or df.columns).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.schema.names])
    column_values = [column.to_pylist() for column in sorted_table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    paths = (path for path in Path(directory).rglob("*.parquet") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in paths}
