"""Distributed text scoring with an unpruned n-gram language model.

The model keeps every n-gram in the training data, so it is too large to collect or broadcast.
Instead the corpus is packed into blocks, and each block receives only the counts its texts need:

1. Each block sends one request entry per distinct n-gram, with its local count, to a shard chosen
   by the n-gram's hash. This pre-aggregation limits even a frequent word to one entry per block.
2. Each shard sums the counts and responds in request order, so responses need no keys. It also
   flags one owner block per n-gram (the ``named`` column). When the next lower order is requested,
   only the owner counts that n-gram among the distinct continuations of its context.
3. Each block compiles its responses into a backoff automaton and traverses it once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    factorize_codes,
)
from tallyhouse.llm.automaton import NGrams, compile_automaton, distinct_grams
from tallyhouse.llm.steps import keeps_only_result, stored
from tallyhouse.llm.tables import in_fold, read_corpus_table
from tallyhouse.llm.words import WHITE_SPACE, hash_words, slices, split_words
from tallyhouse.operators.skew import get_shuffle_task_count

# Additive smoothing, applied to every known word and to a single out-of-vocabulary token.
SMOOTHING_PSEUDOCOUNT = 0.1
# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END = b"\n"
# A key's high bits select its shard, so only the low 48 bits are sent to identify it there.
SHORT_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
BLOCKS_PER_SHARD = 2
LARGE_COUNT_THRESHOLD = 255

MESSAGE_SCHEMA = "block bigint, shard bigint, tallies binary, large_tallies binary"
REQUEST_SCHEMA = f"{MESSAGE_SCHEMA}, keys binary"
RESPONSE_SCHEMA = f"{MESSAGE_SCHEMA}, n bigint, named binary, occurrences bigint, distinct_grams bigint"
SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class _TokenBlock(NamedTuple):
    """A block's texts as a flat token array, with an end token at the start and after each text."""

    doc_id: pa.Array
    held_out: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray
    orders: list[NGrams]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], lengths_to_offsets(self.lengths)[:-1])


def _serialize_block(batch: pa.RecordBatch) -> bytes:
    """Tokenize a batch once and serialize it. Token ids are byte-shuffled to compress better."""
    words = split_words(batch["text"], WHITE_SPACE)
    tokens = np.insert(words.ids, words.bounds, len(words.vocabulary))
    vocab_bytes, word_offsets = from_binary_array(words.vocabulary, np.uint8)
    columns = {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "lengths": np.diff(words.bounds) + 1,
        "token_bytes": tokens.view(np.uint8).reshape(-1, tokens.itemsize).T.ravel(),
        "letters": vocab_bytes,
        "word_lengths": np.diff(word_offsets).astype(np.int32),
    }
    row = pa.record_batch(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: pa.Table, order: int) -> _TokenBlock:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    row = pa.ipc.open_stream(
        block["rows"][0].as_py(), options=options
    ).read_next_batch()
    doc_id, held_out, *numeric_columns = (column.flatten() for column in row.columns)
    lengths, token_bytes, vocab_bytes, word_lengths = (
        column.to_numpy() for column in numeric_columns
    )
    tokens = (
        np.column_stack(np.split(token_bytes, 4))
        .view(np.int32)
        .ravel()
        .astype(np.int64)
    )
    vocabulary = to_binary_array(vocab_bytes, lengths_to_offsets(word_lengths))
    keys = hash_words(pa.concat_arrays([vocabulary, pa.array([END])]))
    return _TokenBlock(
        doc_id, held_out, tokens, lengths, distinct_grams(tokens, keys, order)
    )


def _serialize_counts(
    count_pairs: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Encode occurrence and continuation counts as one byte each, with an overflow column."""
    values = count_pairs.ravel()
    overflow_indices = np.flatnonzero(values >= LARGE_COUNT_THRESHOLD)
    return {
        "tallies": to_binary_array(
            np.minimum(values, LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets * 2
        ),
        "large_tallies": to_binary_array(
            values[overflow_indices], np.searchsorted(overflow_indices, offsets * 2)
        ),
    }


def _deserialize_counts(messages: pa.Table) -> np.ndarray:
    values = from_binary_array(messages["tallies"], np.uint8)[0].astype(np.int64)
    values[values == LARGE_COUNT_THRESHOLD] = from_binary_array(
        messages["large_tallies"], np.int64
    )[0]
    return values.reshape(-1, 2)


class _NGramExchange(NamedTuple):
    """The request/response exchange between blocks and shards for n-grams of order ``n``."""

    n: int
    shards: int

    def route(self, ngrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort a block's n-grams by shard, and the sorted shard ids."""
        shard_ids = (ngrams.keys >> np.uint64(32)) * np.uint64(
            self.shards
        ) >> np.uint64(32)
        shard_ids = shard_ids.astype(np.min_scalar_type(self.shards))
        request_order = np.argsort(shard_ids, kind="stable")
        return request_order, shard_ids[request_order]

    def report(
        self, serialized_block: pa.Table, higher_order_responses: pa.Table | None = None
    ) -> pa.Table:
        has_higher_order = (
            higher_order_responses is not None and len(higher_order_responses) > 0
        )
        block = _deserialize_block(serialized_block, self.n + has_higher_order)
        ngrams = block.orders[self.n - 1]
        is_train = ~block.held_out.to_numpy(zero_copy_only=False)
        train_ngram_ids = ngrams.at[1:][np.repeat(is_train, block.lengths)]
        counts = np.bincount(
            train_ngram_ids[train_ngram_ids >= 0], minlength=len(ngrams.keys)
        )
        continuations = np.zeros_like(counts)
        if has_higher_order:
            higher_order_ngrams = block.orders[self.n]
            is_owner, _ = from_binary_array(
                higher_order_responses.sort_by("shard")["named"], bool
            )
            owned_ids = self.route(higher_order_ngrams)[0].compress(is_owner)
            continuations = np.bincount(
                higher_order_ngrams.history[owned_ids], minlength=len(ngrams.keys)
            )

        request_order, shard_ids = self.route(ngrams)
        offsets = np.append(
            np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids)
        )
        target_shards = shard_ids[offsets[:-1]]
        full_keys = ngrams.keys[request_order]
        short_keys = np.empty(len(request_order), SHORT_KEY_DTYPE)
        short_keys["low"], short_keys["high"] = full_keys, full_keys >> np.uint64(32)
        count_pairs = np.column_stack(
            [counts[request_order], continuations[request_order]]
        )
        return pa.table(
            {
                "block": np.full(
                    len(target_shards), serialized_block["block"][0].as_py()
                ),
                "shard": target_shards.astype(np.int64),
                **_serialize_counts(count_pairs, offsets),
                "keys": to_binary_array(short_keys, offsets),
            }
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        counts, continuations = _deserialize_counts(requests).T
        keys, offsets = from_binary_array(requests["keys"], SHORT_KEY_DTYPE)
        distinct_keys, ngram_ids = factorize_codes(
            keys["high"].astype(np.int64) << 32 | keys["low"]
        )
        totals = np.column_stack(
            [np.bincount(ngram_ids, counts), np.bincount(ngram_ids, continuations)]
        )

        owner_indices = np.full(len(distinct_keys), -1)
        owner_indices[ngram_ids[counts > 0]] = np.flatnonzero(counts)
        is_owner = np.zeros(len(counts), bool)
        is_owner[owner_indices[owner_indices >= 0]] = True
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                **_serialize_counts(
                    totals.astype(np.int64).take(ngram_ids, axis=0), offsets
                ),
                "n": np.full(len(requests), self.n),
                "named": to_binary_array(is_owner, offsets),
                "occurrences": np.add.reduceat(counts, offsets[:-1], dtype=np.int64),
                "distinct_grams": np.add.reduceat(
                    is_owner, offsets[:-1], dtype=np.int64
                ),
            }
        )

    def tallies(self, ngrams: NGrams, responses: pa.Table) -> np.ndarray:
        """Return corpus-wide occurrence and continuation counts for a block's n-grams."""
        matching_responses = responses.filter(pc.equal(responses["n"], self.n)).sort_by(
            "shard"
        )
        request_order, _ = self.route(ngrams)
        totals = np.empty((2, len(request_order)), np.int64)
        totals[0, request_order], totals[1, request_order] = _deserialize_counts(
            matching_responses
        ).T
        return totals


class _Scorer(NamedTuple):
    exchanges: list[_NGramExchange]
    train_tokens: int
    vocabulary_size: int
    discount: float

    def score(self, serialized_block: pa.Table, responses: pa.Table) -> pa.Table:
        block = _deserialize_block(serialized_block, len(self.exchanges))
        orders = zip(self.exchanges, block.orders)
        counts, continuations = zip(
            *(exchange.tallies(ngrams, responses) for exchange, ngrams in orders)
        )
        smoothed_total = self.train_tokens + SMOOTHING_PSEUDOCOUNT * (
            self.vocabulary_size + 1
        )
        unigram_probs = (counts[0] + SMOOTHING_PSEUDOCOUNT) / smoothed_total
        automaton = compile_automaton(
            block.orders, counts, continuations, unigram_probs, self.discount
        )
        return pa.table(
            {
                "doc_id": block.doc_id,
                "held_out": block.held_out,
                "n_tokens": block.lengths,
                "n_known": block.sum_by_text(np.sign(counts[0])[block.tokens]),
                "train_tokens": np.full(len(block.lengths), self.train_tokens),
                "base_score": block.sum_by_text(np.log10(unigram_probs)[block.tokens]),
                "score": block.sum_by_text(automaton.traverse(block.tokens)),
            }
        )


@keeps_only_result
def score_texts(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    discount: float = 0.9,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Train on the ``(doc_id, text)`` rows that are not ``held_out``, then score every row.

    To score one corpus against another, pass their union and hold out the first. Texts are split
    on whitespace, ASCII-lowercased and terminated with an end token. ``score`` is the base-10
    log-probability under interpolated absolute discounting, and ``base_score`` is the same under
    the unigram model alone. ``n_known`` counts the tokens that occur in the training data.

    Null text is treated as empty and a null ``held_out`` as false. Duplicate rows are each counted
    and scored, and ids are only passed through. Without training rows every token is out of
    vocabulary, so all scores are 0. Empty input returns an empty result.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError("order must be positive, and discount between 0 and 1")

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, block_bytes):
            yield pa.record_batch({"rows": [_serialize_block(batch)]})

    texts = documents.select(
        col("doc_id").cast("bigint"),
        "text",
        held_out.eqNullSafe(True).alias("held_out"),
    )
    serialized = texts.mapInArrow(serialize_blocks, "rows binary")
    blocks = stored(serialized.withColumn("block", monotonically_increasing_id()))
    num_shards = max(
        get_shuffle_task_count(documents.sparkSession),
        blocks.count() // BLOCKS_PER_SHARD,
    )

    exchanges = [_NGramExchange(n, num_shards) for n in range(1, order + 1)]
    responses = all_responses = None
    for exchange in reversed(exchanges):
        responses = stored(_aggregate_ngram_requests(blocks, exchange, responses))
        all_responses = (
            responses if all_responses is None else all_responses.union(responses)
        )

    train_tokens, vocabulary_size = responses.agg(
        F.sum("occurrences"), F.sum("distinct_grams")
    ).first()
    scorer = _Scorer(exchanges, train_tokens or 0, vocabulary_size or 0, discount)
    cogrouped = blocks.groupBy("block").cogroup(
        all_responses.drop("named").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, block_responses: scorer.score(block, block_responses),
        SCORES_SCHEMA,
    )


def _aggregate_ngram_requests(
    blocks: DataFrame,
    exchange: _NGramExchange,
    higher_order_responses: DataFrame | None,
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from exchange.report(batch.slice(i, 1)).to_batches()

    if higher_order_responses is None:
        requests = blocks.mapInArrow(build_requests, REQUEST_SCHEMA)
    else:
        owner_flags = higher_order_responses.select("block", "shard", "named")
        cogrouped = blocks.groupBy("block").cogroup(owner_flags.groupBy("block"))
        requests = cogrouped.applyInArrow(
            lambda block, responses: exchange.report(block, responses), REQUEST_SCHEMA
        )
    return requests.groupBy("shard").applyInArrow(
        lambda shard_requests: exchange.answer(shard_requests), RESPONSE_SCHEMA
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on nine of ten folds."""
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), held_out=in_fold(0, 10)
    )
