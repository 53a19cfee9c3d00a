import hashlib
import random

import numpy as np
import pytest

from tallyhouse.llm.decontamination import (
    benchmark_contamination,
    find_contamination,
    remove_spans,
)
from tallyhouse.llm.fm_index import FMIndex
from tests.llm.corpus import (
    BENCHMARK,
    EDGE_CASE_TEXTS,
    TEXTS,
    generate_random_text,
    table,
    tokenize_words,
    write_tables,
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@pytest.mark.parametrize("alphabet", [1, 2, 7, 300])
def test_fm_index_locates_all_occurrences(alphabet):
    rng = np.random.default_rng(alphabet)
    text = np.tile(rng.integers(1, alphabet + 1, 150), 3)
    index = FMIndex(text)
    patterns = np.concatenate([text[40:70], [-1], rng.choice(text, 30)])
    ends = np.arange(9, 62)
    lengths = rng.integers(1, 10, 53)
    for end, length, row, count in zip(
        ends, lengths, *index.search(patterns, ends, lengths)
    ):
        windows = np.lib.stride_tricks.sliding_window_view(text, length)
        expected = np.flatnonzero((windows == patterns[end - length : end]).all(axis=1))
        assert sorted(index.locate(row + np.arange(count))) == list(expected)


def brute_force_contamination(text, items) -> tuple:
    words = tokenize_words(text, WORD)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD)
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("benchmark_bytes", [400, 1 << 20])
def test_contamination_matches_brute_force(spark, benchmark_bytes):
    rng = random.Random(4)
    passages = [
        generate_random_text(rng, size) for size in (30, 20, 14, 13, 12, 3, 1, 40)
    ]
    items = [*enumerate(passages, start=5), (1, passages[0]), (1, passages[0])]
    items += [(2, None), (3, "?!"), (None, "äö İ"), (4, "ho " * 20)]
    texts = [
        *EDGE_CASE_TEXTS,
        "ho " * 500,
        f"{generate_random_text(rng, 9000)} {passages[1]}",
    ]
    texts += passages[3].split(" ", 1)
    for _ in range(60):
        excerpts = [
            rng.choice(passages).split()[rng.randrange(3) :]
            for _ in range(rng.randrange(4))
        ]
        texts.append(
            " ".join(
                [
                    generate_random_text(rng, rng.randrange(400)),
                    *map(", ".join, excerpts),
                ]
            ).upper()
        )
    rows = [*enumerate(texts), (20, texts[20]), (None, passages[2])]
    result = find_contamination(
        table(spark, TEXTS, rows),
        table(spark, BENCHMARK, items),
        shard_bytes=9000,
        benchmark_bytes=benchmark_bytes,
    )
    result = result.drop("text_hash", "spans").collect()
    assert len(result) == len(rows) - 1
    assert {row[0]: row[1:] for row in result} == {
        doc_id: brute_force_contamination(text, items) for doc_id, text in rows
    }


def test_overlapping_and_adjacent_spans_are_merged_and_removed(spark):
    rows = [
        (1, "Été 🙂: one, Two three; four! Keep één. FOUR"),
        (2, "clean"),
        (3, None),
    ]
    documents = table(spark, TEXTS, rows)
    items = table(spark, BENCHMARK, [(1, "one two"), (2, "two three"), (3, "four")])
    contamination = find_contamination(documents, items)
    assert contamination.filter("doc_id = 1").first().spans == [(7, 27), (39, 43)]
    cleaned_df = remove_spans(documents, contamination)
    assert cleaned_df.columns == documents.columns
    assert sorted(cleaned_df["doc_id", "text"].collect()) == [
        (1, "Été 🙂: ! Keep één. "),
        *rows[1:],
    ]


def test_spans_are_removed_per_row_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "hit one"),
        (1, "hit one"),
        (1, "two hit"),
        (1, "clean"),
        (None, "a hit b"),
    ]
    documents = table(spark, TEXTS, rows)
    contamination = find_contamination(documents, table(spark, BENCHMARK, [(1, "hit")]))
    texts = [row.text for row in remove_spans(documents, contamination).collect()]
    assert sorted(texts) == [" one", " one", "a  b", "clean", "two "]


def test_contamination_threshold_is_five_percent(spark, tmp_path):
    rows = [(1, "hit" + " x" * 19), (2, "hit" + " x" * 20), (3, "x")]
    items = [(10, "hit"), (9, "HIT.")]
    data_dir = write_tables(
        tmp_path, documents=(TEXTS, rows), benchmark=(BENCHMARK, items)
    )
    ids_hash, empty_hash = (hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b""))
    expected = [
        (1, 20, 1, 2, ids_hash, True),
        (2, 21, 1, 2, ids_hash, False),
        (3, 1, 0, 0, empty_hash, False),
    ]
    assert sorted(benchmark_contamination(spark, data_dir).collect()) == expected


def test_handles_empty_inputs(spark):
    result = find_contamination(
        table(spark, TEXTS, [(1, "a b")]), table(spark, BENCHMARK, [])
    )
    assert result.drop("text_hash").collect() == [(1, 2, 0, [], [], False)]
    result = find_contamination(
        table(spark, TEXTS, []), table(spark, BENCHMARK, [(1, "a")])
    )
    assert result.isEmpty()
