import random
from collections import Counter

import pytest

from tallyhouse.llm.curriculum import (
    count_document_words,
    mix_documents,
    plan_curriculum,
    assign_schedules_round_robin,
    source_mixture,
)
from tests.llm.corpus import DOCUMENTS, table, write_tables

SCHEDULES = "source string, schedule array<double>"


def test_redistributes_excess_until_no_source_exceeds_two_epochs(spark, huge, tmp_path):
    # In code point order the weights are B 5, a 2, b 1, é 5 and null 2; the budget is 15,000 words.
    # B and é hit the epoch cap immediately; a hits it only after receiving its share of their excess.
    sizes = {"B": 500, "a": 1500, "b": 4000, "é": 0, None: 4000}
    targets = {"B": 1000, "a": 3000, "b": 11000 / 3, "é": 0, None: 22000 / 3}
    records = [
        (" w\n" * 10, None, name)
        for name, size in sizes.items()
        for _ in range(size // 10)
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*records, (None, None, "é"), (" ", None, "a")])
    ]
    data_dir = write_tables(
        tmp_path, documents=(DOCUMENTS, [*rows, rows[0], (None, "w", None, "a")])
    )
    mixture = sorted(source_mixture(spark, data_dir).collect())
    sampled_words = Counter()
    for (doc_id, *_, source), row in zip(rows, mixture, strict=True):
        assert (row.doc_id, row.source_size) == (doc_id, sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 5 for source, target in targets.items()
    )
    assert sorted(source_mixture(huge, data_dir).collect()) == mixture


def test_document_order_follows_source_schedules(spark):
    rng = random.Random(10)
    sources = ["fading", "late", "steady", "unscheduled"]
    rows = [(n, "w " * rng.randrange(1, 9), None, sources[n % 4]) for n in range(2400)]
    documents = table(
        spark, DOCUMENTS, [*rows, (9000, "w " * 300_000, None, "unscheduled")]
    )
    schedules = [
        ("fading", [2.0, 0.0]),
        ("late", [0.0, 0.0, 4.0]),
        ("steady", [1.0, 1.0]),
    ]
    word_counts = count_document_words(documents)
    plan = plan_curriculum(word_counts, table(spark, SCHEDULES, schedules), volume=0.04)
    samples = sorted(
        (pos, row.doc_id, row) for row in plan.collect() for pos in row.positions
    )
    expected_shares = {
        "fading": [7 / 16, 3 / 4, 15 / 16],
        "late": [0, 0, 0.25],
        "steady": [0.25, 0.5, 0.75],
    }
    assert {row.source for *_, row in samples} == set(expected_shares)
    for source, shares in expected_shares.items():
        for progress, share in zip([0.25, 0.5, 0.75], shares):
            num_words = sum(
                row.size
                for pos, _, row in samples
                if pos < progress and row.source == source
            )
            assert num_words == pytest.approx(share * samples[0][2].target, abs=4)
    mixed_df = mix_documents(documents, plan)
    assert mixed_df.columns == documents.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id, _ in samples
    ]


def test_handles_empty_input(spark):
    documents = table(spark, DOCUMENTS, [])
    word_counts = count_document_words(documents)
    assert mix_documents(
        documents,
        plan_curriculum(word_counts, assign_schedules_round_robin(word_counts)),
    ).isEmpty()
