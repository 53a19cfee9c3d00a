"""Skew-aware running totals, row numbers and lag/lead for groups of any size.

A window function sends a whole group to one task. This module first range-partitions each hot group
into splits, using boundaries sampled from its sort keys. Each split is processed with a regular
window, and a small table with one row per split supplies the carry-over from the other splits. Rows
are shuffled once, as for a regular window, and without hot groups the plan is just that window::

    groups = OrderedGroups(transactions, ["account_id"], ["seq", "transaction_id"])
    groups.scan(transactions, balance=running_sum("amount"), row_num=row_number())

Split boundaries are literals in the plan, so splits are deterministic across task retries.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.measures import WindowFrames, WindowMeasure, row_number
from tallyhouse.operators.skew import find_hot_groups

SPLIT_COLUMN = "_piece"
SAMPLES_PER_SPLIT = 16
CUTS_IN_PLAN = 255
# Map-side aggregation of ties does not pay off if at least this fraction of sort keys is distinct.
DISTINCT_RATIO_THRESHOLD = 0.9
LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# A boundary cannot separate rows with equal sort keys, so large ties are salted into buckets
# (lanes) instead. A split's ID is its range index times this constant, plus its salt.
LANES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class SplitBoundary:
    """A boundary's sort key as JSON, the salt count for rows equal to it, and the next split's ID."""

    at: str
    lanes: int
    piece: int


def _single_partition_key() -> Column:
    """Return a key that puts the bounded per-split table into a single window partition.

    Omitting the partition key has the same effect, but triggers Spark's single-partition warning.
    """
    return col(SPLIT_COLUMN) >= 0


def _boundaries_to_json(boundaries: Sequence[SplitBoundary]) -> str:
    return "[%s]" % ",".join(
        '{"at":%s,"lanes":%d,"piece":%d}' % astuple(boundary) for boundary in boundaries
    )


def _binary_search_boundaries(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Set ``_found`` to the index of the last boundary in ``_cuts`` at or before ``_at``.

    ``_cuts`` holds up to ``max_boundaries`` entries. The binary search loop is unrolled so that it
    stays in Spark's generated code.
    """
    rows = rows.withColumn("_found", expr("if(_at IS NULL, NULL, -1)"))
    for stride in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        next_index = (
            f"_found + if(get(_cuts, _found + {stride}).at <= _at, {stride}, 0)"
        )
        rows = rows.withColumn("_found", expr(next_index))
    return rows


class OrderedGroups:
    """A skew-aware partitioning of rows grouped by ``keys`` and sorted by ``order``.

    The order is ascending with nulls first. Without keys, all rows form one group. ``sample_from``
    is sampled eagerly to choose split boundaries. It can be the DataFrame that will be scanned, or
    a cheaper one with the same distribution.

    The order must be unique within a group, unless ``spread_ties_by`` names a column that
    distinguishes tied rows. In that case, only the ``*_ties`` measures and ``group_sum`` are valid.
    """

    def __init__(
        self,
        sample_from: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        spread_ties_by: str | None = None,
    ):
        self.keys = list(keys)
        self._order = [
            col(column) if isinstance(column, str) else column for column in order
        ]
        self._spread_ties_by = spread_ties_by
        self._hot = find_hot_groups(sample_from, self.keys)
        self._cut_on = self._order
        self._cuts: list[SplitBoundary] = []
        self._has_many_ties = False
        if any(size > self._hot.piece_rows for size in self._hot.sizes.values()):
            self._choose_cuts(sample_from)

    def scan(
        self,
        rows: DataFrame,
        totals_from: DataFrame | None = None,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add one column per window measure.

        The result may include a helper column that lets a later ``scan`` or ``attach`` reuse this
        shuffle, so select the columns you need at the end.

        Groups that were split are read a second time to compute per-split totals. If ``rows`` is
        expensive, pass the same rows as ``totals_from``, with only the sort and measure columns.
        """
        rows, partition_cols = self.partitioned(rows)
        frames = WindowFrames(partition_cols, self._order)
        windowed = rows.withColumns(
            {name: measure.within(frames) for name, measure in measures.items()}
        )
        if not self._cuts:
            return windowed
        totals_input = rows if totals_from is None else self.partitioned(totals_from)[0]
        carryovers = self._carries(totals_input, measures)
        join_condition = expr(
            " AND ".join(f"{name} <=> _of_{name}" for name in partition_cols)
        )
        merged_cols = {
            name: measure.merge(col(name), col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        joined = windowed.join(broadcast(carryovers), join_condition, "left")
        return joined.withColumns(merged_cols).drop(*carryovers.columns)

    def merge_ties(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate rows with equal sort keys, making the order unique for a subsequent scan.

        If hot groups have many ties, they are partially aggregated before the shuffle. Otherwise,
        rows are repartitioned directly by the scan's partition columns, which saves a shuffle.
        """
        rows, partition_cols = self.partitioned(rows)
        if not self._has_many_ties:
            rows = rows.repartition(*partition_cols)
        return rows.groupBy(*partition_cols, *self._order).agg(*aggregates)

    def attach(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table with one row per group, reusing the shuffle of the scans."""
        if fits_broadcast(lookup_df):
            return rows.join(lookup_df, self.keys, how)
        rows, partition_cols = self.partitioned(rows)
        if self._hot:
            splits_by_group = {group: [0] for group in self._hot.sizes}
            for boundary in self._cuts:
                salted_ids = range(
                    boundary.piece - LANES_PER_STEP,
                    boundary.piece - LANES_PER_STEP + boundary.lanes,
                )
                splits_by_group[json.loads(boundary.at)["hash"]] += [
                    *salted_ids,
                    boundary.piece,
                ]
            split_ids = coalesce(
                self._hot.per_group(splits_by_group, "array<bigint>"), expr("array(0L)")
            )
            lookup_df = lookup_df.withColumn(SPLIT_COLUMN, explode(split_ids))
        return rows.join(lookup_df, partition_cols, how)

    def partitioned(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows, with a split ID added if needed, and their partition columns."""
        if not self._hot:
            return rows, self.keys
        return rows if SPLIT_COLUMN in rows.columns else self._with_piece(rows), [
            *self.keys,
            SPLIT_COLUMN,
        ]

    def _position(self, order: Sequence[Column]) -> Column:
        sort_fields = (
            column.alias(f"by_{index}") for index, column in enumerate(order)
        )
        return struct(self._hot.hash.alias("hash"), *sort_fields)

    def _choose_cuts(self, rows: DataFrame) -> None:
        """Pick evenly spaced boundaries from a sorted sample. Large ties are picked repeatedly.

        The last column of a unique order is usually a wide ID used only as a tiebreaker. It is
        excluded from the boundaries to avoid reading it, unless the other columns leave large ties.
        """
        stride = min(SAMPLES_PER_SPLIT, self._hot.piece_rows)
        has_tie_breaker = len(self._order) > 1 and not self._spread_ties_by
        for order in (
            [self._order[:-1], self._order] if has_tie_breaker else [self._order]
        ):
            sample = self._sorted_sample(rows, order, per_piece=stride)
            boundary_counts = Counter(sample[stride::stride])
            has_large_ties = boundary_counts.total() > len(boundary_counts)
            if not has_large_ties:
                break
        self._cut_on = order
        self._has_many_ties = has_large_ties or len(
            set(sample)
        ) < DISTINCT_RATIO_THRESHOLD * len(sample)
        for index, (sort_key, count) in enumerate(boundary_counts.items(), start=1):
            num_salts = count if self._spread_ties_by and count > 1 else 0
            self._cuts.append(
                SplitBoundary(sort_key, num_salts, 2 * index * LANES_PER_STEP)
            )

    def _sorted_sample(
        self, rows: DataFrame, order: Sequence[Column], per_piece: int
    ) -> list[str]:
        """Sample hot groups' sort keys as JSON. The size scales with split count, not row count."""
        hot_groups = self._hot
        sort_keys = rows.filter(hot_groups.contains()).select(
            self._position(order).alias("at")
        )
        expected_size = per_piece * sum(hot_groups.piece_counts().values())
        sample = sort_keys.sample(
            fraction=per_piece / hot_groups.piece_rows, seed=2
        ).limit(2 * expected_size)
        return [
            key
            for (key,) in sample.orderBy("at")
            .select(to_json("at", LOSSLESS_JSON_OPTIONS))
            .collect()
        ]

    def _with_piece(self, rows: DataFrame) -> DataFrame:
        """Assign hot rows the split ID of the last boundary at or before them, and other rows 0.

        Large literals make a plan slow to optimize, so long boundary lists are divided into blocks
        and only the first boundary of each is inlined. The blocks, bounded by ``skew.MAX_SPLITS``,
        are broadcast.
        """
        keyed = rows.withColumn(
            "_at", when(self._hot.contains(), self._position(self._cut_on))
        )
        sort_key_type = keyed.schema["_at"].dataType.simpleString()
        boundaries_schema = f"array<struct<at:{sort_key_type},lanes:int,piece:long>>"
        block_size = max(math.ceil(len(self._cuts) / CUTS_IN_PLAN), 1)
        first_boundaries = self._cuts[::block_size]
        boundaries_literal = from_json(
            lit(_boundaries_to_json(first_boundaries)), boundaries_schema
        )
        indexed = _binary_search_boundaries(
            keyed.withColumn("_cuts", boundaries_literal), len(first_boundaries)
        )
        if block_size > 1:
            block_starts = range(0, len(self._cuts), block_size)
            json_blocks = [
                _boundaries_to_json(self._cuts[start : start + block_size])
                for start in block_starts
            ]
            blocks = rows.sparkSession.createDataFrame(
                pa.table({"_found": range(len(json_blocks)), "_cuts": json_blocks})
            ).withColumn("_cuts", from_json("_cuts", boundaries_schema))
            indexed = _binary_search_boundaries(
                indexed.drop("_cuts").join(broadcast(blocks), "_found", "left"),
                block_size,
            )

        boundary_sql = "get(_cuts, _found)"
        split_sql = f"{boundary_sql}.piece"
        if any(boundary.lanes for boundary in self._cuts):
            salt_sql = f"pmod(xxhash64({self._spread_ties_by}), {boundary_sql}.lanes)"
            salted_split_sql = f"{split_sql} - {LANES_PER_STEP} + {salt_sql}"
            split_sql = f"if({boundary_sql}.lanes > 0 AND {boundary_sql}.at = _at, {salted_split_sql}, {split_sql})"
        split_id = expr(
            f"coalesce(if({boundary_sql}.at.hash = _at.hash, {split_sql}, NULL), 0)"
        )
        return indexed.select(*rows.columns, split_id.alias(SPLIT_COLUMN))

    def _carries(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute one row of carry-over values per hot split, bounded by ``skew.MAX_SPLITS``."""
        sort_key = self._position(self._order)
        summaries = (
            rows.filter(self._hot.contains())
            .groupBy(*self.keys, SPLIT_COLUMN)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        split_frames = WindowFrames(
            self.keys or [_single_partition_key()],
            [expr(f"{SPLIT_COLUMN} div {LANES_PER_STEP}")],
        )
        return summaries.select(
            *(col(name).alias(f"_of_{name}") for name in [*self.keys, SPLIT_COLUMN]),
            *(
                measure.carry(col(name), split_frames).alias(f"_carried_{name}")
                for name, measure in measures.items()
            ),
        )


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: Column | int = 0
) -> DataFrame:
    """Add consecutive global row numbers starting at ``after + 1``. ``order`` must be unique."""
    numbered = OrderedGroups(rows, [], order).scan(rows, **{name: row_number()})
    return numbered.withColumn(name, col(name) + after).drop(SPLIT_COLUMN)


def get_rows_at_positions(
    rows: DataFrame, order: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Return the rows at a few 1-based ``positions`` of a unique order, numbered in ``place``.

    Only the splits that contain a requested position are sorted.
    """
    split_rows, _ = OrderedGroups(rows, [], order).partitioned(rows)
    split_sizes = split_rows.groupBy(SPLIT_COLUMN).agg(F.count("*").alias("_size"))
    offset = F.sum("_size").over(
        Window.partitionBy(_single_partition_key()).orderBy(SPLIT_COLUMN)
    ) - col("_size")
    contains_position = exists(
        lit(list(positions)),
        lambda position: (position - col("_start")).between(1, col("_size")),
    )
    matching_splits = split_sizes.withColumn("_start", offset).filter(contains_position)
    position = col("_start") + F.row_number().over(
        Window.partitionBy(SPLIT_COLUMN).orderBy(*order)
    )
    numbered = split_rows.join(broadcast(matching_splits), SPLIT_COLUMN).select(
        *rows.columns, position.alias("place")
    )
    return numbered.filter(col("place").isin(list(positions)))
