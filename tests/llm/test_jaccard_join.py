import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.jaccard_join import similar_groups
from tallyhouse.llm.partenum import PartEnum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS,
    generate_random_text,
    table,
    tokenize_words,
)


def brute_force_jaccard_join(
    rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    labels, degrees = {doc_id: doc_id for doc_id in shingles}, Counter()
    for (a, x), (b, y) in combinations(shingles.items(), 2):
        overlap = len(x & y)
        if overlap and 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap):
            degrees.update([a, b])
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


@pytest.mark.parametrize("cells, chosen", [(1, 1), (3, 2), (4, 2)])
def test_sets_at_threshold_share_enough_signatures(cells, chosen):
    scheme = PartEnum(Fraction(4, 5), cells, chosen, surplus=0)
    rng = np.random.default_rng(9)
    for overlap in range(1, 300):
        union = rng.integers(0, 2**64, overlap + overlap // 4, dtype=np.uint64)
        num_x_only = rng.integers(overlap // 4 + 1)
        x = np.sort(union[: overlap + num_x_only])
        y = np.sort(union[num_x_only:])
        band = min(len(x), len(y)).bit_length()
        assert band in scheme.bands(len(x)) and band in scheme.bands(len(y))
        matches = scheme.sign(x, band)[0] == scheme.sign(y, band)[0]
        assert matches.sum() >= scheme.surviving(band)
        assert (~matches).sum() <= scheme.spoiled(band, min(len(x), len(y)))


def test_duplicates_chains_and_boilerplate_match_brute_force(spark):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB",
        "b a",
        "a b c d",
        "a b c d e",
        "ho " * 50,
    ]
    for size in (4, 8, 52, 60, 64, 400, 6000):
        words = generate_random_text(rng, size * 5 // 4 + 5).split()
        texts += [
            " ".join(words[: size + 4]),
            " ".join(words[: -1 if size % 8 else None]),
        ]
    chain = generate_random_text(rng, 400).split()
    boilerplate = generate_random_text(rng, 60)
    template = generate_random_text(rng, 126).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randrange(4, 40))}"
        for _ in range(80)
    ]
    for _ in range(120):
        edit_positions = rng.sample(range(len(template)), rng.randrange(5))
        texts.append(
            " ".join(
                generate_random_text(rng, 3) if i in edit_positions else w
                for i, w in enumerate(template)
            )
        )
    texts += [generate_random_text(rng, rng.randrange(200)) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    documents = table(spark, TEXTS, [*rows, *rows[:9], (None, "a b")])
    result = similar_groups(documents, tile_seats=16, count_links=True)
    assert sorted(result.collect()) == brute_force_jaccard_join(rows, 5, 80)


def test_densely_overlapping_small_sets_match_brute_force(huge):
    rng = random.Random(10)
    rows = [
        (doc_id, generate_random_text(rng, rng.randrange(1, 22), 22))
        for doc_id in range(600)
    ]
    result = similar_groups(
        table(huge, TEXTS, rows), shingle_words=1, similarity=0.75, tile_seats=8
    )
    assert sorted(result.collect()) == [
        row[:3] for row in brute_force_jaccard_join(rows, 1, 75)
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_handles_empty_input(spark, count_links):
    assert similar_groups(table(spark, TEXTS, []), count_links=count_links).isEmpty()
