"""A time-based band join (range join) whose cost scales with the number of matches.

Joining on time buckets compares every row of a bucket with every row of the next, which is
quadratic in a burst even if nothing matches. Instead, the earlier side is numbered in time order.
Each later row then matches a contiguous range of row numbers, bounded by two running counts: the
earlier rows whose window has started and those whose window has expired.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from tallyhouse.functions.dates import interval
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.measures import group_sum, running_sum
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import union_all

# Sort order for events with the same timestamp, which makes both ends of the band inclusive.
BEGINS, ASKS, EXPIRES = range(3)
# Ranges are joined on blocks of row numbers, so each later row is compared with at most two
# blocks of non-matching rows.
BLOCK_SIZE = 64


def band_join(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Join each ``later`` row to ``earlier`` rows with the same keys up to ``tolerance`` before it.

    Both sides have non-null ``keys``, a timestamp ``at``, and an ``id`` that is unique within the
    keys. The result has the keys, ``earlier_id``, ``earlier_at``, ``later_id`` and ``later_at``.
    """

    def to_events(df: DataFrame, *kinds: int) -> DataFrame:
        return df.select(*keys, "at", "id", explode(lit(list(kinds))).alias("kind"))

    def kind_indicator(kind: int) -> Column:
        return expr(f"int(kind = {kind})")

    event_time = col("at")
    events = union_all(
        [to_events(earlier, BEGINS, EXPIRES), to_events(later, ASKS)]
    ).withColumn(
        "at",
        when(col("kind") == EXPIRES, event_time + interval(tolerance)).otherwise(
            event_time
        ),
    )
    event_counts = OrderedGroups(events, keys, ["at", "kind", "id"]).scan(
        events,
        begun=running_sum(kind_indicator(BEGINS)),
        expired=running_sum(kind_indicator(EXPIRES)),
        asking=group_sum(kind_indicator(ASKS)),
    )
    is_lookup = f"kind = {BEGINS} AND asking > 0"
    is_probe = f"kind = {ASKS} AND begun > expired"
    candidates = materialize(event_counts.filter(f"{is_lookup} OR {is_probe}"))

    lookup_side = candidates.filter(is_lookup).selectExpr(
        *keys,
        "id AS earlier_id",
        "at AS earlier_at",
        "begun AS number",
        f"begun div {BLOCK_SIZE} block",
    )
    blocks_expr = f"explode(sequence((expired + 1) div {BLOCK_SIZE}, begun div {BLOCK_SIZE})) AS block"
    probe_side = candidates.filter(is_probe).selectExpr(
        *keys, "id AS later_id", "at AS later_at", "begun", "expired", blocks_expr
    )
    return (
        lookup_join(probe_side, lookup_side, [*keys, "block"])
        .filter("number > expired AND number <= begun")
        .select(*keys, "earlier_id", "earlier_at", "later_id", "later_at")
    )
