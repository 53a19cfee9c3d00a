"""Skew-aware equi-joins that stay parallel on hot keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not true of an aggregate such as a per-account mean. These joins do not rely on it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, lit, pmod, sequence, xxhash64

from tallyhouse.operators.bloom import apply_bloom_filter
from tallyhouse.operators.skew import (
    HotGroups,
    estimate_size_bytes,
    find_hot_groups,
    group_hash,
)

# Each salt costs only one copy of a lookup row, so joins can use finer splits than window scans.
SALTS_PER_SPLIT = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    The lookup table is broadcast if it fits the threshold. For non-inner joins, a small ``df`` has
    its keys broadcast to prefilter a large lookup table and avoid shuffling all of it. Otherwise,
    hot keys are salted across several tasks, and only their lookup rows are replicated.

    ``how`` is inner, left, left_semi or left_anti. If ``df`` is expensive to compute, pass a cheaper
    DataFrame with the same hot keys as ``like``. Identical rows get the same salt, so ``df`` should
    include an ID column.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    if how != "inner" and fits_broadcast(df):
        lookup_df = lookup_df.join(
            df.select(join_keys).distinct(), join_keys, "left_semi"
        )
    hot_groups = find_hot_groups(df if like is None else like, join_keys)
    if not hot_groups:
        return df.join(lookup_df, join_keys, how)
    df, lookup_df = _salt(df, lookup_df, hot_groups, "_salt")
    return df.join(lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides."""
    if fits_broadcast(right):
        return left.join(right, list(on))
    left_hot_groups = find_hot_groups(left, on)
    right_hot_groups = find_hot_groups(right, on)
    salt_cols = []
    if left_hot_groups:
        salt_cols.append("_left_salt")
        left, right = _salt(left, right, left_hot_groups, salt_cols[-1])
    if right_hot_groups:
        salt_cols.append("_right_salt")
        right, left = _salt(right, left, right_hot_groups, salt_cols[-1])
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def prefilter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to rows whose ``key`` may be in ``batch``, without shuffling the table.

    Broadcasts the batch's key hashes, or a Bloom filter if there are too many. Both keep every
    match but allow false positives, so the caller must still compare keys exactly.
    """
    key_hash = group_hash(df, [key])
    batch_hashes = batch.select(key_hash.alias("_hash")).distinct()
    if fits_broadcast(batch_hashes) or fits_broadcast(df):
        return (
            df.withColumn("_hash", key_hash)
            .join(batch_hashes, "_hash", "left_semi")
            .drop("_hash")
        )
    return apply_bloom_filter(df, batch, key_hash)


def get_candidate_stored_keys(
    stored: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Return the ``key`` values of a large stored table that may also be in ``batch``.

    An anti-join cannot broadcast its small left side, so it would shuffle every stored key.
    Prefiltering avoids that shuffle. The caller must compare the few remaining keys exactly.
    """
    return prefilter_by_batch_keys(stored.select(key), batch, key)


def deduplicate_batch(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Deduplicate an at-least-once batch by ``key`` and drop rows whose key is already stored."""
    return batch.dropDuplicates([key]).join(
        get_candidate_stored_keys(stored, batch, key), key, "left_anti"
    )


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, hot_groups: HotGroups, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_df`` and replicate matching ``other_df`` rows for each salt.

    The salt is a hash of the row's content, so it is deterministic across task retries.
    """
    salt_counts = {
        group: SALTS_PER_SPLIT * count
        for group, count in hot_groups.piece_counts().items()
    }
    num_salts = hot_groups.per_group(salt_counts, "bigint")
    salt = coalesce(pmod(xxhash64(*skewed_df.columns), num_salts), lit(0))
    exploded_salts = explode(sequence(lit(0), coalesce(num_salts - 1, lit(0))))
    return skewed_df.withColumn(salt_col, salt), other_df.withColumn(
        salt_col, exploded_salts
    )
