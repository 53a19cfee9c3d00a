"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS = "doc_id bigint, text string"
DOCUMENTS = "doc_id bigint, text string, lang string, source string"
BENCHMARK = "item_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "ÄÖ äö İ ß",
    "日本語 の 文 🙂",
    "a\x0bb\x0cc\x00d",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row block shard piece draw value size place key line spans votes position id".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(
        f"{rng.choice('wW')}{rng.randrange(vocab_size)}" for _ in range(num_words)
    )


def arrow_table(ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from the rows, adding columns to expose name collisions in operators."""
    df = spark.createDataFrame(arrow_table(ddl, rows)).repartition(3)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_tables(data_dir: Path, **tables: tuple[str, list]) -> str:
    for name, (ddl, rows) in tables.items():
        pq.write_table(arrow_table(ddl, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def given(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
