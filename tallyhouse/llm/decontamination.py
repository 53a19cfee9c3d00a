"""Detection and removal of benchmark contamination in training documents.

Each task builds a word-level FM-index for one shard of documents at a time and searches it for
every benchmark window. Only the hits are shuffled, not the documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length, size, struct, xxhash64

from tallyhouse.llm.arrays import to_list_array, concat_ranges
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.steps import (
    broadcast_if_small,
    keeps_only_result,
    stored,
    with_prefix_sum,
)
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.words import NOT_ALPHANUMERIC, slices, split_words
from tallyhouse.llm.workers import releases_memory
from tallyhouse.sources.tables import union_all

# Shard symbols: 0 is the terminator, 1 is the document separator and word ids start at 2.
BETWEEN_DOCUMENTS, FIRST_WORD = 1, 2
SPAN_OFFSETS_TYPE = "array<struct<word: bigint, character: bigint>>"
HITS_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, item_ids array<string>, "
    f"starts {SPAN_OFFSETS_TYPE}, ends {SPAN_OFFSETS_TYPE}"
)


class _BenchmarkWindows(NamedTuple):
    """Sliding windows over a block of benchmark items, stored as ranges into ``words``."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def _build_windows(items: pa.Table, window_words: int) -> _BenchmarkWindows:
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window_words)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_idx = np.repeat(np.arange(len(items)), window_counts)
    ends = concat_ranges(words.bounds[:-1] + lengths, window_counts)
    ids = items["item_id"].to_pylist()
    return _BenchmarkWindows(
        words.vocabulary, words.ids, ends, lengths[item_idx], item_idx, ids
    )


def _search_shard(shard: pa.RecordBatch, windows: _BenchmarkWindows) -> pa.RecordBatch:
    words = split_words(shard["text"], NOT_ALPHANUMERIC)
    index = FMIndex(
        np.insert(words.ids + FIRST_WORD, words.bounds[1:], BETWEEN_DOCUMENTS)
    )
    symbols = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), FIRST_WORD
    ).fill_null(-1)
    rows, counts = index.search(
        symbols.to_numpy()[windows.words], windows.ends, windows.lengths
    )

    # Deduplicate identical windows (e.g. from repeated items) to locate each phrase only once.
    matched = np.flatnonzero(counts)
    (rows, counts, lengths), window_to_phrase = np.unique(
        [rows[matched], counts[matched], windows.lengths[matched]],
        axis=1,
        return_inverse=True,
    )
    offsets = index.locate(concat_ranges(rows, counts))
    sort_order = np.argsort(offsets)
    offsets = offsets[sort_order]
    phrases = np.repeat(np.arange(len(rows)), counts)[sort_order]
    doc_indices = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), offsets, side="right"
        )
        - 1
    )
    hit_starts = offsets - doc_indices
    hit_ends = hit_starts + lengths[phrases]

    items_by_phrase = defaultdict(set)
    for phrase, item in zip(
        window_to_phrase.ravel().tolist(), windows.items[matched].tolist()
    ):
        items_by_phrase[phrase].add(windows.item_ids[item])
    item_ids = [set() for _ in range(len(shard))]
    for doc_index, phrase in np.unique([doc_indices, phrases], axis=1).T.tolist():
        item_ids[doc_index] |= items_by_phrase[phrase]

    def build_span_offsets(
        word_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> pa.Array:
        fields = [
            word_indices - words.bounds[doc_indices],
            words.characters(doc_indices, byte_offsets),
        ]
        structs = pa.StructArray.from_arrays(fields, ["word", "character"])
        return to_list_array(
            structs, np.searchsorted(doc_indices, np.arange(len(shard) + 1))
        )

    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "text_hash": shard["text_hash"],
            "n_words": np.diff(words.bounds),
            "item_ids": pa.array(
                [list(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            "starts": build_span_offsets(hit_starts, words.starts[hit_starts]),
            "ends": build_span_offsets(hit_ends, words.ends[hit_ends - 1]),
        }
    )


@keeps_only_result
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    hit_percent: int = 5,
    shard_bytes: int = 2 << 20,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the windows of ``benchmark`` ``(item_id, text)`` in ``documents`` ``(doc_id, text)``.

    Text is split into words on non-alphanumeric ASCII characters, and ASCII letters are lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Each document gets ``n_words``, ``n_hit`` (words covered by any matching window), the sorted
    ``item_ids`` as strings, and the merged ``spans`` as ``(start, end)`` character offsets. It is
    ``contaminated`` if it has hits and they cover at least ``hit_percent`` percent of its words.

    The benchmark is broadcast in blocks of at most ``benchmark_bytes`` plus one item, and each
    block requires one scan of the documents.

    Null text counts as zero words. Items with a null id produce hits but are omitted from
    ``item_ids``. Rows with the same id (including null) and text are deduplicated, and
    ``text_hash`` distinguishes different texts with the same id. An empty benchmark yields no hits.
    """
    items = benchmark.selectExpr("item_id::string AS item_id", "text").filter(
        "text <> ''"
    )
    sort_key = xxhash64("item_id", "text")
    items = stored(with_prefix_sum(items, "before", octet_length("text"), [], sort_key))
    block = expr(f"before div {benchmark_bytes}")
    block_ids = [
        block_id for (block_id,) in items.select(block).distinct().collect()
    ] or [0]
    texts = documents.selectExpr(
        "doc_id::bigint AS doc_id", "text", "xxhash64(text) AS text_hash"
    )
    hits = union_all(
        _find_hits(
            texts,
            _build_windows(items.filter(block == block_id).toArrow(), window_words),
            shard_bytes,
        )
        for block_id in block_ids
    )

    hits_by_doc = hits.groupBy("doc_id", "text_hash", "n_words").agg(
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
        expr("sort_array(flatten(collect_set(struct(starts, ends)).starts)) AS starts"),
        expr("sort_array(flatten(collect_set(struct(starts, ends)).ends)) AS ends"),
    )
    # Merge intervals: with starts and ends sorted separately, a gap occurs wherever an end
    # precedes the next start.
    merged = hits_by_doc.withColumns(
        {
            "starts": expr(
                "filter(starts, (s, i) -> i = 0 OR s.word > get(ends, i - 1).word)"
            ),
            "ends": expr(
                "filter(ends, (e, i) -> nvl(get(starts, i + 1).word > e.word, true))"
            ),
        }
    )
    span_lengths = "zip_with(starts, ends, (s, e) -> e.word - s.word)"
    span = "struct(s.character AS start, e.character AS end)"
    return merged.selectExpr(
        "doc_id",
        "text_hash",
        "n_words",
        f"aggregate({span_lengths}, 0L, (a, b) -> a + b) AS n_hit",
        "item_ids",
        f"zip_with(starts, ends, (s, e) -> {span}) AS spans",
    ).withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {hit_percent} * n_words")
    )


def _find_hits(
    texts: DataFrame, windows: _BenchmarkWindows, shard_bytes: int
) -> DataFrame:
    broadcast_windows = texts.sparkSession.sparkContext.broadcast(tuple(windows))

    @releases_memory
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in slices(batches, shard_bytes):
            yield _search_shard(shard, _BenchmarkWindows(*broadcast_windows.value))

    try:
        return stored(texts.mapInArrow(search_partition, HITS_SCHEMA))
    finally:
        broadcast_windows.destroy()


def remove_spans(documents: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``.

    Only spans found in a row's own text are removed, even if its id is null or duplicated. Rows
    without spans are unchanged, and no rows are added or dropped.
    """
    rows = documents.select("doc_id", "text", struct("*").alias("row"))
    spans = contamination.filter("n_hit > 0").selectExpr(
        "doc_id AS found_id", "text_hash", "spans"
    )
    join_condition = expr("doc_id <=> found_id AND xxhash64(text) = text_hash")
    clean_segments = """zip_with(
        array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(text))),
        (start, end) -> substring(text, int(start) + 1, int(end - start)))"""
    clean_text = expr(f"coalesce(array_join({clean_segments}, ''), text)")
    joined = rows.join(
        broadcast_if_small(spans, 2 * size("spans") + 2), join_condition, "left"
    )
    return joined.select(col("row").withField("text", clean_text).alias("row")).select(
        "row.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and the items it matches."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
