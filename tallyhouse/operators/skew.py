"""Data skew detection: find the hot groups that are too large for one task.

A clearing account, a bulk load's timestamp or the null key can account for a third of a ledger. The
operators in this package detect such groups by sampling and split only those. Sampling affects load
balancing only, never the results.
"""

import functools
import json
import math
import threading
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, spark_partition_id, when

# Session config key: groups of up to this many rows are never split.
HOT_GROUP_ROWS = "spark.tallyhouse.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 32_000

# Splits are hash-partitioned across tasks, so several per task are needed to balance the load.
SPLITS_PER_TASK = 16
MAX_SPLITS = 50_000
SAMPLES_PER_HOT_GROUP = 100
# Assumed row size, used to skip sampling inputs that are too small to contain a hot group.
BYTES_PER_ROW = 32
KEY_STATS_CACHE_SIZE = 64


def group_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a null-safe hash of the grouping keys.

    Keys are cast to their types in ``df`` before hashing, so the expression gives the same values
    on a table that stores them differently, for example as a narrower integer.
    """
    dtypes = dict(df.dtypes)
    cast_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    return expr(f"xxhash64({cast_keys})" if keys else "0L")


def json_literal(value: object, ddl: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call, regardless of its size."""
    return from_json(lit(json.dumps(value)), ddl)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Joins inflate it heavily."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def sketch_merge_salt(spark: SparkSession) -> Column:
    """Return a salt grouping key that distributes the merging of per-partition sketches.

    The final aggregation then merges one sketch per salt value, regardless of the input size.
    """
    return (spark_partition_id() % get_shuffle_task_count(spark)).alias("lane")


@dataclass(frozen=True)
class HotGroups:
    """Estimated row counts of hot groups, keyed by group hash, and the target rows per split.

    The group and split counts are each bounded by about ``MAX_SPLITS``, regardless of input size.
    A non-skewed group whose hash collides with a hot one is also split, which is harmless.
    """

    hash: Column
    sizes: dict[int, int]
    piece_rows: int

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def contains(self) -> Column:
        """Return a predicate that is true for rows in a hot group."""
        return self.hash.isin(list(self.sizes))

    def piece_counts(self) -> dict[int, int]:
        return {
            group: math.ceil(size / self.piece_rows)
            for group, size in self.sizes.items()
        }

    def per_group(self, values: Mapping[int, object], ddl: str) -> Column:
        """Look up each row's group hash in ``values``, returning null for non-skewed groups."""
        values_by_hash = json_literal(values, f"map<string, {ddl}>")
        return when(self.contains(), values_by_hash[self.hash.cast("string")])


@dataclass
class _KeyStats:
    """Cached key statistics for an input, shared between concurrently running steps."""

    lock: threading.Lock = field(default_factory=threading.Lock)
    total: int | None = None
    sizes: dict[int, int] = field(default_factory=dict)


@functools.lru_cache(maxsize=KEY_STATS_CACHE_SIZE)
def _get_cached_key_stats(*fingerprint: Hashable) -> _KeyStats:
    return _KeyStats()


def _plan_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Fingerprint the optimized plan by its semantic hash and its canonical text.

    The semantic hash covers input paths, but only the text distinguishes a null from a zero.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.semanticHash(), hash(plan.canonicalized().toString())


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find the groups that exceed both ``HOT_GROUP_ROWS`` and half the average rows per task.

    Counts the rows, then samples their keys at a rate that keeps the sample size independent of the
    input size. Without keys, all rows form one group, which is always hot.

    Results are cached by the plan that produces the keys and by input size, so windows and joins
    over the same version of a table share one count and one sample.
    """
    spark = df.sparkSession
    key_hash = group_hash(df, keys)
    min_threshold = int(spark.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))
    num_tasks = get_shuffle_task_count(spark)
    key_stats = _KeyStats(total=0)
    if estimate_size_bytes(df) > min_threshold * BYTES_PER_ROW:
        hashes = df.select(key_hash.alias("hash"))
        key_stats = _get_cached_key_stats(
            _plan_fingerprint(hashes),
            estimate_size_bytes(hashes),
            min_threshold,
            num_tasks,
        )
        with key_stats.lock:
            if key_stats.total is None:
                row_count = hashes.count()
                threshold = max(
                    min_threshold, row_count // min(2 * num_tasks, MAX_SPLITS)
                )
                if keys and row_count > threshold:
                    key_stats.sizes = _estimate_hot_group_sizes(hashes, threshold)
                key_stats.total = row_count

    num_splits = min(num_tasks * SPLITS_PER_TASK, MAX_SPLITS)
    rows_per_split = max(
        key_stats.total // num_splits, min_threshold // SPLITS_PER_TASK, 1
    )
    return HotGroups(
        key_hash,
        dict(key_stats.sizes) if keys else {0: key_stats.total},
        rows_per_split,
    )


def _estimate_hot_group_sizes(hashes: DataFrame, threshold: int) -> dict[int, int]:
    """Estimate the row count of each ``hash`` that has more than ``threshold`` rows."""
    sample_rate = min(1.0, SAMPLES_PER_HOT_GROUP / threshold)
    sample_counts = hashes.sample(fraction=sample_rate, seed=1).groupBy("hash").count()
    hot_counts = sample_counts.filter(col("count") > threshold * sample_rate)
    return {group: round(count / sample_rate) for group, count in hot_counts.collect()}
