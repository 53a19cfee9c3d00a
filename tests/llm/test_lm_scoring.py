import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS,
    generate_random_text,
    table,
    tokenize_words,
)

END = "\n"


class ReferenceLanguageModel:
    """Reference implementation of an n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order: int, discount: float = 0.9):
        self.order = order
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][word] += 1
        self.words = self.after[()]

    def events(self, text):
        tokens = (END, *tokenize_words(text), END)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, word) -> float:
        if not history:
            return (self.words[word] + 0.1) / (
                self.words.total() + 0.1 * (len(self.words) + 1)
            )
        lower_order_prob = self.probability(history[1:], word)
        counts = self.after[history]
        if not counts:
            return lower_order_prob
        backoff_mass = self.discount * len(counts) * lower_order_prob
        return (max(counts[word] - self.discount, 0) + backoff_mass) / counts.total()


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_across_blocks_match_reference_model(spark, order):
    rng = random.Random(order)
    texts = [
        generate_random_text(rng, rng.randrange(40), rng.choice([3, 9, 400]))
        for _ in range(90)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *texts,
                *texts[:7],
                generate_random_text(rng, 3000, 6),
            ]
        )
    )
    rows += [rows[20], (None, "w1 w2 unnamed")]
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 4], order
    )
    expected = [
        (
            doc_id,
            doc_id is not None and doc_id % 4 == 0,
            len(ngrams := model.events(text)),
            sum(word in model.words for _, word in ngrams),
            model.words.total(),
            pytest.approx(
                sum(math.log10(model.probability((), word)) for _, word in ngrams)
            ),
            pytest.approx(
                sum(math.log10(model.probability(*ngram)) for ngram in ngrams)
            ),
        )
        for doc_id, text in sorted(rows, key=lambda row: str(row[0]))
    ]
    held_out = expr("doc_id % 4 = 0")
    scores = score_texts(table(spark, TEXTS, rows), held_out, order, block_bytes=900)
    assert sorted(map(tuple, scores.collect()), key=lambda row: str(row[0])) == expected
    for history in list(model.after)[:20]:
        total = sum(
            model.probability(history, word) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_texts(table(spark, TEXTS, [(1, "a b"), (2, None)]), lit(True))
    assert sorted(scores.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
    assert score_texts(table(spark, TEXTS, []), lit(False)).isEmpty()
