"""Toxicity classification with multiple-instance learning.

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its words,
and the document score is the noisy-OR of its sentence scores. Training on document labels therefore
identifies toxic sentences without sentence-level labels.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallyhouse.llm.arrays import to_list_array, lengths_to_offsets, mix_bits
from tallyhouse.llm.partenum import build_shingle_sets
from tallyhouse.llm.steps import stored, with_prefix_sum
from tallyhouse.llm.tables import in_fold, read_corpus_table
from tallyhouse.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    hash_words,
    byte_membership_mask,
    slices,
    split_words,
)
from tallyhouse.sources.scratch import short_lived_scratch

SENTENCE_TERMINATORS = b".!?\n"
FEATURE_BITS = 22
NUM_FEATURES = 1 << FEATURE_BITS
# Byte lengths of the prefixes used as features alongside each word, to cover unseen inflections.
STEM_BYTES = (4, 5, 6, 7)

# Low enough that even a very long text scores near 0 if none of its words has a weight.
PRIOR_BIAS = -12.0
BIAS_PRECISION = 2.0
# Minimum log-likelihood ratio, in favor of the toxic class, for a feature to be selected.
MIN_EVIDENCE = 3.0
# L1 penalty for a feature at MIN_EVIDENCE. It halves for each additional HALVING_EVIDENCE;
# otherwise training would keep only the smallest set of words that explains the sample.
L1_PENALTY = 8.0
HALVING_EVIDENCE = 1.0
LEARNING_RATE = 0.2
TRAINING_STEPS = 200

SENTENCE_TYPE = "struct<start: bigint, end: bigint, score: double>"
SCORES_SCHEMA = f"doc_id bigint, score double, sentences array<{SENTENCE_TYPE}>"


class _Sentences(NamedTuple):
    words: TokenizedTexts
    features: np.ndarray  # hashed feature ids, shape (feature types, vocabulary size)
    bounds: np.ndarray  # sentence boundaries, as word offsets
    texts: np.ndarray  # text index of each sentence


def _featurize_sentences(texts: pa.Array) -> _Sentences:
    words = split_words(texts, NOT_ALPHANUMERIC)
    stems = (pc.binary_slice(words.vocabulary, 0, size) for size in STEM_BYTES)
    hashes = np.array([hash_words(forms) for forms in (words.vocabulary, *stems)])
    feature_types = np.arange(len(hashes), dtype=np.uint64)[:, None]
    features = (
        mix_bits(hashes + feature_types) >> np.uint64(64 - FEATURE_BITS)
    ).astype(np.int32)
    terminator_offsets = np.flatnonzero(
        byte_membership_mask(words.data, SENTENCE_TERMINATORS)
    )
    bounds = np.union1d([0], np.searchsorted(words.starts, terminator_offsets))
    doc_idx = np.searchsorted(words.bounds, bounds[:-1], side="right") - 1
    return _Sentences(words, features, bounds, doc_idx)


def _logits_to_hazard(logits: np.ndarray) -> np.ndarray:
    """Convert sentence logits to hazards, ``-log(1 - p)``, which are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return np.abs(np.expm1(-hazard))


class ToxicityModel(NamedTuple):
    """A sentence's logit is ``bias`` plus the ``weights`` of its words' hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit the model to ``documents`` ``(doc_id, text)`` that have ``labels`` ``(doc_id, toxic)``.

    Training uses a deterministic sample of whole texts, limited to ``max_documents`` texts and
    ``max_bytes`` in total. Null ids, labels and texts are ignored. Conflicting labels resolve to
    toxic, and texts are deduplicated. Unless both classes are present, no weights are learned and
    every sentence scores close to 0.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    size = octet_length("text")
    texts = documents.select("doc_id", "text").filter(size.between(1, max_bytes))
    texts = texts.join(broadcast(sampled_labels), "doc_id").groupBy("text")
    with short_lived_scratch():
        sample = stored(texts.agg(F.max("toxic").alias("toxic")))
        sample = with_prefix_sum(sample, "before", size, [], xxhash64("text"))
        sample = sample.filter(col("before") + size <= max_bytes).toArrow()
    return _fit(sample.sort_by("before").combine_chunks())


def _fit(sample: pa.Table) -> ToxicityModel:
    """Minimize L1-regularized log loss with Adam, keeping weights non-negative."""
    sample = _deduplicate_sample(sample)
    batches = list(slices(sample.to_batches()))
    features, evidence = _select_toxic_features(batches)
    if not len(features):
        return ToxicityModel(features, evidence, PRIOR_BIAS)
    sentence_idx, feature_idx, doc_idx = _find_feature_occurrences(batches, features)
    labels = sample["toxic"].to_numpy()
    penalties = L1_PENALTY * 0.5 ** ((evidence - MIN_EVIDENCE) / HALVING_EVIDENCE)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        hazards = _logits_to_hazard(
            bias + np.bincount(sentence_idx, weights[feature_idx], len(doc_idx))
        )
        scores = _hazard_to_probability(np.bincount(doc_idx, hazards, len(labels)))
        logit_grad = (1 - labels / np.maximum(scores, 1e-12))[
            doc_idx
        ] * _hazard_to_probability(hazards)
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], len(weights)) + penalties
        )
        return np.append(
            weight_grad, logit_grad.sum() + BIAS_PRECISION * (bias - PRIOR_BIAS)
        )

    params = np.append(np.minimum(evidence - MIN_EVIDENCE, -PRIOR_BIAS), PRIOR_BIAS)
    moment1, moment2 = np.zeros((2, len(params)))
    for step in range(1, TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        scale = np.sqrt(moment2 / (1 - 0.99**step)) + 0.1
        params -= LEARNING_RATE * moment1 / (1 - 0.9**step) / scale
        params[:-1] = np.maximum(params[:-1], 0)
    nonzero_idx = np.flatnonzero(params[:-1])
    return ToxicityModel(features[nonzero_idx], params[nonzero_idx], float(params[-1]))


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Deduplicate by minimum shingle hash so near-duplicates do not overweight their rare words."""
    first_index_by_hash = {}
    shingle_sets = (
        hashes
        for batch in slices(sample.to_batches())
        for hashes in build_shingle_sets(batch["text"], 5)
    )
    for index, shingles in enumerate(shingle_sets):
        first_index_by_hash.setdefault(shingles[:1].tobytes(), index)
    return sample.take(pa.array(first_index_by_hash.values(), pa.int64()))


def _select_toxic_features(
    batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic documents and their log-likelihood ratios.

    Each word is counted once per document.
    """
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for batch in batches:
        sentences = _featurize_sentences(batch["text"])
        word_to_doc = np.repeat(np.arange(len(batch)), np.diff(sentences.words.bounds))
        doc_word_keys = np.sort(word_to_doc << 32 | sentences.words.ids)
        doc_idx, word_ids = np.divmod(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0], 1 << 32
        )
        labels = batch["toxic"].cast(pa.int8()).to_numpy()[doc_idx]
        np.add.at(counts, (labels, sentences.features[:, word_ids]), np.int32(1))

    features = np.flatnonzero(counts[1])
    if not counts.any(axis=1).all():
        return features[:0], np.empty(0)
    observed = counts[:, features]
    expected = np.outer(counts.sum(axis=1) / counts.sum(), observed.sum(axis=0))
    evidence = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    is_selected = (observed[1] > expected[1]) & (evidence >= MIN_EVIDENCE)
    return features[is_selected], evidence[is_selected]


def _find_feature_occurrences(
    batches: list[pa.RecordBatch], features: np.ndarray
) -> list[np.ndarray]:
    """Return sentence and ``features`` indices per occurrence, and document indices per sentence."""
    feature_to_index = np.full(NUM_FEATURES, -1, np.int32)
    feature_to_index[features] = np.arange(len(features))
    occurrences, sentence_offset = [], 0
    for batch, doc_offset in zip(
        batches, lengths_to_offsets([len(batch) for batch in batches])
    ):
        sentences = _featurize_sentences(batch["text"])
        feature_idx = feature_to_index[sentences.features][:, sentences.words.ids]
        type_idx, word_idx = np.nonzero(feature_idx >= 0)
        sentence_idx = (
            sentence_offset
            + np.searchsorted(sentences.bounds, word_idx, side="right")
            - 1
        )
        occurrences.append(
            (
                sentence_idx,
                feature_idx[type_idx, word_idx],
                doc_offset + sentences.texts,
            )
        )
        sentence_offset += len(sentences.texts)
    return [np.concatenate(column) for column in zip(*occurrences)]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Return a ``score`` from 0 to 1 and the toxic ``sentences`` for each ``(doc_id, text)`` row.

    Sentences end at ``.``, ``!``, ``?`` and line feeds. Those scoring at least
    ``sentence_threshold`` are listed as ``(start, end, score)``, with character offsets spanning
    their first word to their last. A text that is null or has no words scores 0. Rows are scored
    independently, regardless of id.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[model.features] = model.weights
        for batch in slices(batches):
            words, features, bounds, doc_idx = _featurize_sentences(batch["text"])
            word_weights = weights[features].sum(axis=0, dtype=float)[words.ids]
            hazards = _logits_to_hazard(
                model.bias + np.add.reduceat(word_weights, bounds[:-1])
            )
            flagged_idx = np.flatnonzero(
                _hazard_to_probability(hazards) >= sentence_threshold
            )
            flagged_doc_idx = doc_idx[flagged_idx]
            fields = {
                "start": words.characters(
                    flagged_doc_idx, words.starts[bounds[flagged_idx]]
                ),
                "end": words.characters(
                    flagged_doc_idx, words.ends[bounds[flagged_idx + 1] - 1]
                ),
                "score": _hazard_to_probability(hazards[flagged_idx]),
            }
            spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": _hazard_to_probability(
                        np.bincount(doc_idx, hazards, len(batch))
                    ),
                    "sentences": to_list_array(
                        spans, np.searchsorted(flagged_doc_idx, range(len(batch) + 1))
                    ),
                }
            )

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return stored(texts.mapInArrow(score_batches, SCORES_SCHEMA))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one quarter of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(documents, train_toxicity_model(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("sentences").alias("offending_sentences"),
    )
