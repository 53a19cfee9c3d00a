"""Helpers for running corpus operators as materialized steps with low memory and disk usage.

Each step writes a table to shared storage, so losing an executor recomputes at most one step.
Adaptive query execution can also split skewed partitions in joins between these tables.
"""

import functools
from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    shiftright,
    struct,
)

from tallyhouse.operators.skew import get_shuffle_task_count
from tallyhouse.session import session_settings
from tallyhouse.sources.scratch import materialize, short_lived_scratch

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}
SPLITS_PER_TASK = 4
MAX_BROADCAST_VALUES = 2_000_000


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and clean up the resulting shuffle files."""
    with session_settings(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate scratch tables."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with short_lived_scratch():
            return caller_context.run(stored, operator(*args, **kwargs))

    return wrapper


def broadcast_if_small(table: DataFrame, values_per_row: Column | int = 1) -> DataFrame:
    """Add a broadcast hint if a materialized table is small, to avoid shuffling document text."""
    num_values = table.agg(F.sum(lit(values_per_row))).first()[0] or 0
    return broadcast(table) if num_values <= MAX_BROADCAST_VALUES else table


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    sort_hash: Column,
) -> DataFrame:
    """Add an exclusive prefix sum of ``value``, grouped by ``keys`` and ordered by ``sort_hash``.

    ``sort_hash`` is a 64-bit hash, so its high bits split a group of any size into even buckets
    without sampling. Each bucket gets one extra row holding the total of the preceding buckets.
    Tied rows are accumulated one at a time. Null keys form their own group.
    """
    bucket_bits = (
        SPLITS_PER_TASK * get_shuffle_task_count(rows.sparkSession)
    ).bit_length()
    bucketed = rows.select(
        struct("*").alias("row"),
        struct(isnull(sort_hash).alias("_all"), *keys).alias("group"),
        shiftright(sort_hash, 64 - bucket_bits).alias("piece"),
        sort_hash.alias("draw"),
        value.cast("bigint").alias("value"),
    )

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucket_offsets = (
        bucketed.groupBy("group", "piece")
        .agg(F.sum("value").alias("value"))
        .withColumn("value", coalesce(sum_preceding("piece", "group"), lit(0)))
    )
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumn("total", sum_preceding("draw", "group", "piece"))
        .filter("draw IS NOT NULL")
        .select("row.*", col("total").alias(output_col))
    )
