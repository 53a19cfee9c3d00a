"""Exact medians for groups of any size. The median of n values is the one at rank ceil(n / 2)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, row_number, when

from tallyhouse.operators.measures import group_sum, running_sum
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.skew import find_hot_groups
from tallyhouse.sources.scratch import materialize

AddMedian = Callable[[DataFrame, str, str, str], DataFrame]


def with_median_and_deviation(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add each group's ``median`` and median absolute deviation (``median_deviation``) of ``value``.

    Non-skewed groups need a single shuffle for both. Hot groups are ranked across splits. The
    ``key`` and ``value`` columns must not contain nulls.
    """

    def add_median_and_mad(df: DataFrame, add_median: AddMedian) -> DataFrame:
        with_median = add_median(df, key, value, "median")
        deviations = with_median.withColumn(
            "_distance", F.abs(col(value) - col("median"))
        )
        return add_median(deviations, key, "_distance", "median_deviation").drop(
            "_distance"
        )

    hot_groups = find_hot_groups(rows, [key])
    if not hot_groups:
        return add_median_and_mad(rows, _median_in_single_task)
    non_skewed = add_median_and_mad(
        rows.filter(~hot_groups.contains()), _median_in_single_task
    )
    return non_skewed.unionByName(
        add_median_and_mad(rows.filter(hot_groups.contains()), _median_across_splits)
    )


def _median_in_single_task(
    rows: DataFrame, key: str, value: str, name: str
) -> DataFrame:
    ordered_window = Window.partitionBy(key).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = row_number().over(ordered_window) == ceil(
        count("*").over(full_window) / 2
    )
    marked = rows.withColumn(name, when(is_median, col(value)))
    return marked.withColumn(name, F.max(name).over(full_window))


def _median_across_splits(
    rows: DataFrame, key: str, value: str, name: str
) -> DataFrame:
    """Add hot groups' medians. The broadcast has one row each, bounded by ``skew.MAX_SPLITS``."""
    ordered_groups = OrderedGroups(rows, [key], [value])
    value_counts = ordered_groups.merge_ties(rows, count("*").alias("repeats"))
    ranked = ordered_groups.scan(
        value_counts, through=running_sum("repeats"), size=group_sum("repeats")
    )
    median_rows = ranked.filter(
        "2 * through >= size AND 2 * (through - repeats) < size"
    )
    medians = materialize(median_rows.select(key, col(value).alias(name)))
    return rows.join(broadcast(medians), key)
