"""Helpers for reading and filtering corpus tables and assigning training and held-out folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm.steps import broadcast_if_small


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in the materialized ``exclusions``. Keep all columns."""
    excluded_ids = broadcast_if_small(
        exclusions.select(col("doc_id").alias("unwanted_id"))
    )
    docs_with_id = documents.filter(col("doc_id").isNotNull())
    return docs_with_id.join(
        excluded_ids, docs_with_id["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )
