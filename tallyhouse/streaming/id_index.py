"""Bloom filter index for checking a micro-batch's ids against history without a full scan.

Historical transaction ids are written once into hash buckets, each with a Bloom filter. A batch
reads the filters of the buckets its ids hash to, and then only the buckets whose filter has a hit.
The filters have no false negatives, and callers remove false positives with an exact comparison.

The filters are stored as a plain table of 64-bit words. Each id sets a few bits of a single word.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, inline, lit, pmod, xxhash64

from tallyhouse.operators.skew import json_literal
from tallyhouse.schema import LEDGER, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.tables import empty_table, read_paths, union_all
from tallyhouse.sources.warehouse import Commit

IDS_PER_BUCKET = 50_000
MAX_BUCKETS = 100_000
# With 16 bits per stored id, the false positive rate is about 1 in 200.
IDS_PER_WORD = 4
BITS_PER_ID = 6
LOADS_BETWEEN_SEGMENTS = 8

ID_COLUMN = LEDGER.key
IDS = Table.plain("ids", **{ID_COLUMN: LEDGER[ID_COLUMN].type})
BLOOM_FILTERS = Table.plain("filters", word="bigint", bits="bigint")


def index_table(name: str) -> Table:
    """Define the warehouse table that lists an index's segments, so commits can publish them."""
    return Table.plain(name, folder="string", ids="bigint")


LEDGER_ID_INDEX = index_table("ledger_id_index")


class _Segment(NamedTuple):
    """Hash buckets and Bloom filters stored in a warehouse ``folder``. ``ids`` is the id count."""

    folder: str
    ids: int

    def path(self, commit: Commit, part: Table) -> str:
        return f"{commit.warehouse.location}/{self.folder}/{part.name}"

    def write(self, commit: Commit, rows: DataFrame) -> None:
        hashed = self._placed(rows)
        # Pad with an all-zero word per bucket so that even empty buckets have a filter.
        padding = commit.spark.range(self.buckets).selectExpr(
            "id bucket", "id word", "0L mask"
        )
        by_word = union_all([hashed, padding]).groupBy("bucket", "word")
        filters = by_word.agg(bit_or("mask").alias("bits"))
        for part, df in (
            (IDS, hashed.select("bucket", ID_COLUMN)),
            (BLOOM_FILTERS, filters),
        ):
            by_bucket = df.hint("rebalance", "bucket")
            by_bucket.write.parquet(self.path(commit, part), partitionBy="bucket")

    def near(self, commit: Commit, batch: DataFrame) -> DataFrame:
        def read_buckets(rows: DataFrame, part: Table) -> DataFrame:
            # This collects at most ``MAX_BUCKETS`` rows, regardless of batch size.
            buckets = rows.select("bucket").distinct().collect()
            paths = [
                f"{self.path(commit, part)}/bucket={bucket}" for (bucket,) in buckets
            ]
            return read_paths(commit.spark, paths, part)

        probes = self._placed(batch)
        hits = probes.join(read_buckets(probes, BLOOM_FILTERS), "word").filter(
            "(bits & mask) = mask"
        )
        return read_buckets(hits, IDS)

    def _placed(self, rows: DataFrame) -> DataFrame:
        num_words = max(math.ceil(self.ids / IDS_PER_WORD), 1)
        word = pmod(xxhash64(ID_COLUMN), lit(num_words))
        return rows.filter(col(ID_COLUMN).isNotNull()).select(
            ID_COLUMN,
            word.alias("word"),
            (word % self.buckets).alias("bucket"),
            _bloom_mask().alias("mask"),
        )

    @property
    def buckets(self) -> int:
        return min(max(math.ceil(self.ids / IDS_PER_BUCKET), 1), MAX_BUCKETS)


def _bloom_mask() -> Column:
    """Build an id's bitmask. Each bit position is taken from six bits of a second hash."""
    bit_positions = (
        f"int(shiftright(xxhash64({ID_COLUMN}, 1), {6 * n}) & 63)"
        for n in range(BITS_PER_ID)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))


def _list_segments(commit: Commit, index: Table) -> list[_Segment]:
    """Return the index's segments, largest first.

    Each is more than twice the size of the next, so there are a few dozen at most.
    """
    segments = (_Segment(*row) for row in commit.read(index).collect())
    return sorted(segments, key=lambda segment: segment.ids, reverse=True)


def _extend_index(
    commit: Commit, index: Table, before: list[_Segment], rows: DataFrame
) -> None:
    """Index ``rows``, using size-tiered compaction of segments to limit write amplification."""
    retained = list(before)
    id_dfs = [rows.select(ID_COLUMN)]
    id_count = rows.count()
    while retained and retained[-1].ids <= 2 * id_count:
        to_merge = retained.pop()
        id_dfs.append(read_paths(commit.spark, [to_merge.path(commit, IDS)], IDS))
        id_count += to_merge.ids
    new_segment = _Segment(f"{index.name}/{files.unique_name('segment')}", id_count)
    new_segment.write(commit, union_all(id_dfs))
    segment_records = [segment._asdict() for segment in (*retained, new_segment)]
    entries = json_literal(
        segment_records, "array<struct<folder: string, ids: bigint>>"
    )
    commit.replace(
        index, commit.spark.range(1, numPartitions=1).select(inline(entries))
    )


def _lookup_candidate_ids(commit: Commit, index: Table, batch: DataFrame) -> DataFrame:
    lookups = (
        partial(segment.near, commit, batch)
        for segment in _list_segments(commit, index)
    )
    return union_all(run_concurrently(commit.spark, lookups))


def find_candidate_history_ids(
    commit: Commit, index: Table, history: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return candidate ids from a static ``history``, including all that occur in the batch.

    The first call builds the index.
    """
    if not commit.warehouse.is_filled(index):
        _extend_index(commit, index, [], history)
    return _lookup_candidate_ids(commit, index, batch)


def find_candidate_ledger_ids(commit: Commit, batch: DataFrame) -> DataFrame:
    """Return candidate ids from the ledger, including all that occur in the batch.

    Recent loads from any writer are scanned directly until enough accumulate to index together.
    The index is rebuilt if the ledger was rewritten.
    """
    warehouse = commit.warehouse
    backlog = warehouse.backlog(LEDGER_ID_INDEX, LEDGER)
    unindexed = (
        warehouse.read(LEDGER)
        if backlog is None
        else warehouse.read_folders(LEDGER, backlog)
    )
    if backlog is None or len(backlog) > LOADS_BETWEEN_SEGMENTS:
        segments = [] if backlog is None else _list_segments(commit, LEDGER_ID_INDEX)
        _extend_index(commit, LEDGER_ID_INDEX, segments, unindexed)
        commit.record_inputs(
            LEDGER_ID_INDEX, [LEDGER], as_of=warehouse.before(commit.version)
        )
        unindexed = empty_table(commit.spark, IDS)
    unpublished = warehouse.written_by(commit.version, LEDGER)
    return union_all(
        [_lookup_candidate_ids(commit, LEDGER_ID_INDEX, batch), unindexed, unpublished]
    ).select(ID_COLUMN)
