import random

import pytest

from tallyhouse.llm.toxicity import (
    score_toxicity,
    toxicity_scores,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS, given, generate_random_text, table

LABELS = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # "Grok" is a synthetic placeholder for a toxic term.
    rng = random.Random(8)
    rows = [(900, None), (None, "w1"), (901, "w2")]
    labels = [(900, 1)]
    for doc_id in range(200):
        sentences = [generate_random_text(rng, 6, 80) for _ in range(8)]
        sentences[rng.randrange(8)] += f" grok{rng.choice('abcdef')}" * (
            doc_id % 5 == 0
        )
        rows.append((doc_id, ". ".join(sentences)))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    labels += [(901, None), (None, 1), (5, 0)]
    return train_toxicity_model(
        table(spark, TEXTS, rows + rows[:9]), table(spark, LABELS, labels)
    )


def test_held_out_f1_score_meets_threshold(spark, corpus):
    labels = {row["doc_id"]: row["toxic"] for row in given(corpus, "labels")}
    scores = toxicity_scores(spark, corpus).collect()
    assert len(scores) == len(given(corpus, "documents"))
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.85


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "W1 é🙂 w2. W3 Grokked w4! w5 w6?\ngroka w7"
    scored = score_toxicity(table(spark, TEXTS, [(1, text)]), model).first()
    assert [text[s.start : s.end] for s in scored.sentences] == [
        "W3 Grokked w4",
        "groka w7",
    ]
    first, second = (sentence.score for sentence in scored.sentences)
    assert scored.score == pytest.approx(1 - (1 - first) * (1 - second), abs=1e-3)


def test_scores_edge_case_and_very_long_texts(spark, model):
    benign_text = ". ".join(
        generate_random_text(random.Random(n), 12, 80) for n in range(3000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, benign_text),
        *[(None, f"{benign_text} grokb")] * 2,
    ]
    scores = (
        score_toxicity(table(spark, TEXTS, rows), model).orderBy("doc_id").collect()
    )
    assert [row.score >= 0.3 for row in scores] == [True] * 2 + [False] * 8
    assert [row.score for row in scores[2:6]] == [0] * 4


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_model_with_insufficient_labels_flags_nothing(spark, labels):
    documents_df = table(spark, TEXTS, [(1, "some words")])
    untrained_model = train_toxicity_model(documents_df, table(spark, LABELS, labels))
    assert score_toxicity(documents_df, untrained_model).first().score < 0.001
    assert score_toxicity(table(spark, TEXTS, []), untrained_model).isEmpty()
