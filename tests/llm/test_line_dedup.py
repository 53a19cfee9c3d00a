import os
import random

import pytest

from tallyhouse.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS, table


def within(a: str, b: str, max_edits: int) -> bool:
    prefix_len = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a == b or max_edits > 0 and (a[1:] == b[1:] or a == b[1:] or a[1:] == b)


def brute_force_line_dedup(rows, max_edits: int) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            is_blank = not line.strip(" \t\r")
            if is_blank or not any(
                within(line, seen_line, max_edits) for seen_line in seen
            ):
                kept_lines.append(line)
            seen += [] if is_blank else [line]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def apply_random_edit(rng: random.Random, line: str) -> str:
    pos = rng.choice(
        [0, len(line) - 1, len(line), *rng.choices(range(len(line) + 1), k=5)]
    )
    return line[:pos] + rng.choice(["", "x", "🙂"]) + line[pos + rng.randrange(2) :]


@pytest.mark.parametrize("edits", [0, 1])
def test_line_deduplication_matches_brute_force(spark, edits):
    rng = random.Random(5)
    lines = [
        "",
        " ",
        "z" * 200,
        "z" * 201,
        "z" * 203,
        "swapped ab",
        "swapped ba",
        *["hot"] * 200,
    ]
    for length in [*range(1, 75), *range(150, 170), 1000, 9000]:
        line = "".join(rng.choices("abé ", k=length))
        lines += [
            line,
            apply_random_edit(rng, line),
            apply_random_edit(rng, line),
            apply_random_edit(rng, apply_random_edit(rng, line)),
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts, "hot\nhot"], start=-5))
    result = drop_duplicate_lines(table(spark, TEXTS, rows), edits)
    assert sorted(result.collect()) == brute_force_line_dedup(rows, edits)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "first line\nfirst lime")] * 2 + [(None, "first line")]
    result = drop_duplicate_lines(table(spark, TEXTS, rows)).orderBy("doc_id")
    assert result.collect() == [
        (None, "first line", 1, 0),
        *[(1, "first line", 2, 1)] * 2,
    ]


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(table(spark, TEXTS, [])).isEmpty()
