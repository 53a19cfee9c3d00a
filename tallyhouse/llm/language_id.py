"""Identify languages by combining evidence from text, HTML markup and URL.

By Bayes' rule, a language's probability is proportional to the product of

* the likelihood of the text under a naive Bayes model of its byte trigrams;
* the likelihood of the language declared in the markup, estimated from how often declarations
  agree with their texts across the corpus;
* a prior from the other texts on the same host, smoothed hierarchically: host towards domain,
  domain towards public suffix, and suffix towards the whole corpus.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.steps import keeps_only_result, stored
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.words import slices, texts_to_bytes, translate
from tallyhouse.llm.workers import releases_memory

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Fraction of each language's trigrams assumed to be noise, such as names, code and quotations.
NOISE_RATE = 0.05
# Weight of the parent level's prior, as a pseudocount of texts.
SMOOTHING = 10.0
# Prior probability that a declared language is correct, before observing the corpus.
DECLARED_LANGUAGE_CONFIDENCE = 0.9
HOST_LEVELS = ("suffix", "domain", "host")

# Lowercases ASCII letters, maps other ASCII bytes to 0 and leaves non-ASCII bytes unchanged.
LOWERCASE_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()


class LanguageModel(NamedTuple):
    """Log-likelihood ratios against uniform noise, per language and trigram bucket."""

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return scores (one column per language, then one for noise) and letter counts per text."""
        buckets, offsets = _hash_trigrams(texts)
        letter_counts = np.diff(offsets)
        nonempty_indices = np.flatnonzero(letter_counts)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for column, ratios in enumerate(self.log_ratios):
            scores[nonempty_indices, column] = np.add.reduceat(
                ratios[buckets], offsets[nonempty_indices]
            )
        # Each byte appears in three trigrams but should count as evidence only once.
        return scores / 3, letter_counts


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and the per-text offsets."""
    data, offsets = texts_to_bytes(texts)
    letters = translate(data, LOWERCASE_LETTER_TABLE)
    padded = np.pad(letters, 1).astype(np.uint32)
    letter_positions = np.flatnonzero(letters != 0)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[letter_positions]
    buckets = trigrams * np.uint32(2654435761) >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(letter_positions, offsets)


def train_language_model(training_data: DataFrame) -> LanguageModel:
    """Train a model from the trigram counts of ``(text, lang)`` rows.

    Rows with no label or no letters are ignored. A model with no languages classifies every text
    as undetermined. Training fails if there are more than ``MAX_LANGUAGES`` distinct labels.
    """

    @releases_memory
    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in slices(batches):
            for language in batch["lang"].unique():
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                totals[language.as_py()] += np.bincount(buckets, minlength=BUCKETS)
                _check_language_count(len(totals))
        for language, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            labels = pa.repeat(language, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )

    labelled = training_data.select("text", "lang").filter(
        ~col("lang").isin("", UNDETERMINED)
    )
    counts = labelled.mapInArrow(count_trigrams, "lang string, bucket bigint, n bigint")
    counts = stored(counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    _check_language_count(counts.select("lang").distinct().count())
    counts = counts.toArrow()

    languages = counts["lang"].unique().sort()
    count_matrix = np.zeros((len(languages), BUCKETS))
    indices = (
        pc.index_in(counts["lang"], languages).to_numpy(),
        counts["bucket"].to_numpy(),
    )
    count_matrix[indices] = counts["n"].to_numpy()
    frequencies = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages.to_pylist(),
        np.log((1 - NOISE_RATE) * frequencies * BUCKETS + NOISE_RATE),
    )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract visible ``text``, ``declared`` language and ``host`` from ``(page_id, url, html)``.

    Values missing from the markup or URL are null. An unclosed element runs to the end of the page.
    """
    hidden_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
    )
    markup_pattern = r"<[^<>]*+>|&#?\w{1,10};"
    html_lang_pattern = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    )
    meta_lang_pattern = (
        r"""(?i)content-language["']?\s+content\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    )
    host_pattern = r"(?i)^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*)"

    def extract_or_null(column: str, pattern: str) -> Column:
        return nullif(regexp_extract(column, pattern, 1), lit(""))

    return pages.select(
        "page_id",
        regexp_replace(
            regexp_replace("html", hidden_pattern, " "), markup_pattern, " "
        ).alias("text"),
        lower(
            coalesce(
                extract_or_null("html", html_lang_pattern),
                extract_or_null("html", meta_lang_pattern),
            )
        ).alias("declared"),
        lower(extract_or_null("url", host_pattern)).alias("host"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Build evidence for plain documents, with no declared language and ``source`` as the host."""
    return documents.selectExpr(
        "doc_id", "text", "NULL::string AS declared", "source AS host"
    )


@keeps_only_result
def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    ids: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.65,
) -> DataFrame:
    """Predict ``language`` and ``confidence`` for each ``(*ids, text, declared, host)`` row.

    A text that fits none of the model's languages is ``und``. A text that is null or has no letters
    is ``und`` with confidence 0. A row is ``accepted`` if its language is determined with at least
    ``min_confidence``. Ties are broken by language name. A null declaration or host contributes no
    evidence. Every row gets a result, including duplicates, and ids are passed through unchanged.
    """
    classes = [*model.languages, UNDETERMINED]
    scored = stored(_with_text_likelihoods(evidence, model, ids))

    def sum_votes(df: DataFrame, *keys: str) -> DataFrame:
        sums = (F.sum(col("votes")[class_index]) for class_index in range(len(classes)))
        return df.groupBy(*keys).agg(array(*sums).alias("votes"))

    votes_by_host = stored(sum_votes(scored, *HOST_LEVELS, "declared"))
    votes_by_declared = np.zeros((len(classes) + 1, len(classes)))
    for declared, votes in sum_votes(votes_by_host, "declared").collect():
        votes_by_declared[declared] = votes
    hosts = votes_by_host.select(*HOST_LEVELS).distinct()
    for level in HOST_LEVELS:
        votes = stored(
            sum_votes(votes_by_host, level).withColumnRenamed("votes", f"{level}_votes")
        )
        hosts = hosts.join(votes, level, "left")
    hosts = stored(hosts.drop("suffix", "domain"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = _compute_posterior(batch, votes_by_declared)
            confidence = posterior.max(axis=1)
            best_class = np.where(
                confidence > 0, posterior.argmax(axis=1), len(classes) - 1
            )
            language = pa.array(classes).take(best_class)
            columns = {"language": language, "confidence": confidence}
            yield pa.record_batch({"id": batch["id"], **columns})

    schema = (
        scored.select("id").schema.add("language", "string").add("confidence", "double")
    )
    predictions = (
        scored.drop("suffix", "domain")
        .join(hosts, "host", "left")
        .mapInArrow(predict, schema)
    )
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return predictions.select(
        "id.*", "language", "confidence", is_accepted.alias("accepted")
    )


def _with_text_likelihoods(
    evidence: DataFrame, model: LanguageModel, ids: Sequence[str]
) -> DataFrame:
    """Replace each text with ``votes``, its normalized likelihoods (all 0 if it has no letters).

    ``declared`` is encoded as an index into ``votes``, or one past the last index if it is null.
    """
    n_languages = len(model.languages)

    @releases_memory
    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, letter_counts = model.log_likelihoods(batch["text"])
            likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
            likelihoods *= ((letter_counts > 0) / likelihoods.sum(axis=1))[:, None]
            likelihood_array = to_list_array(
                likelihoods.ravel(), np.arange(len(batch) + 1) * (n_languages + 1)
            )
            yield batch.drop_columns("text").append_column("votes", likelihood_array)

    position = array_position(
        lit(model.languages).cast("array<string>"), col("declared")
    )
    declared_index = (
        when(position > 0, position - 1)
        .when(position == 0, n_languages)
        .otherwise(n_languages + 1)
    )
    encoded = evidence.select(
        struct(*ids).alias("id"), declared_index.alias("declared"), "host", "text"
    )
    schema = (
        encoded.drop("text").withColumn("votes", expr("NULL::array<double>")).schema
    )
    # The public suffix is the last label, or the last two in names like ``co.uk``.
    suffix_length_sql = (
        r"if(host RLIKE '\\.(ac|co|com|edu|gov|net|org)\\.[a-z]{2}$', 2, 1)"
    )
    level_columns = {
        level: expr(
            f"if(contains(host, '.'), substring_index(host, '.', -{n_labels}), NULL)"
        )
        for level, n_labels in {
            "suffix": suffix_length_sql,
            "domain": f"({suffix_length_sql} + 1)",
        }.items()
    }
    return encoded.mapInArrow(score_texts, schema).withColumns(level_columns)


def _compute_posterior(
    batch: pa.RecordBatch, votes_by_declared: np.ndarray
) -> np.ndarray:
    """Compute each row's posterior, excluding its own votes from every aggregate (leave-one-out)."""
    n_classes = votes_by_declared.shape[1]

    def to_matrix(column: str) -> np.ndarray:
        filled = batch[column].fill_null([0.0] * n_classes)
        return filled.flatten().to_numpy().reshape(-1, n_classes)

    text_likelihood = to_matrix("votes")
    prior = np.full(n_classes, 1 / n_classes)
    for votes in (
        votes_by_declared.sum(axis=0),
        *(to_matrix(f"{level}_votes") for level in HOST_LEVELS),
    ):
        other_votes = np.maximum(votes - text_likelihood, 0)
        prior = (other_votes + SMOOTHING * prior) / (
            other_votes.sum(axis=1, keepdims=True) + SMOOTHING
        )

    declared = batch["declared"].to_numpy()
    matches_declared = declared[:, None] == np.arange(n_classes)
    declaration_prior = np.where(
        matches_declared,
        DECLARED_LANGUAGE_CONFIDENCE,
        (1 - DECLARED_LANGUAGE_CONFIDENCE) / max(n_classes - 1, 1),
    )
    declaration_counts = (
        np.maximum(votes_by_declared[declared] - text_likelihood, 0)
        + SMOOTHING * declaration_prior
    )
    declaration_totals = (
        np.maximum(votes_by_declared[:n_classes].sum(axis=0) - text_likelihood, 0)
        + SMOOTHING
    )
    markup_likelihood = np.where(
        declared[:, None] < n_classes, declaration_counts / declaration_totals, 1
    )

    joint = text_likelihood * markup_likelihood * prior
    return joint / np.maximum(joint.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and every plain document.

    Each row has either a ``doc_id`` or a ``page_id``. The documents' ``lang`` labels are used only
    to train the text model, not as evidence for individual rows.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    page_evidence = extract_page_evidence(read_corpus_table(spark, data_dir, "pages"))
    evidence = extract_document_evidence(documents).unionByName(
        page_evidence, allowMissingColumns=True
    )
    return identify_languages(
        evidence, train_language_model(documents), ["doc_id", "page_id"]
    )
