"""Exact top-k maximum inner product search.

Candidates are scanned by descending norm, because no score exceeds the product of the two norms.
Vectors are also rotated onto the candidates' singular vectors, which concentrates most of a score
in the leading coordinates. That partial inner product plus the product of the residual norms is an
upper bound on the score (Cauchy-Schwarz). Only pairs whose bound reaches the query's k-th best
score are scored exactly.

To distribute the search, the highest-norm candidates give each query an initial lower bound on its
k-th best score (``floor``). Candidates are bucketed into bands by norm, and each query is shuffled
only to the bands that could still reach its lower bound.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    log,
    pmod,
    row_number,
    size,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.steps import keeps_only_result, stored
from tallyhouse.llm.tables import read_corpus_table

SEED_ROWS = 1024
ROWS_PER_CHUNK = 256
EXACT_SCORE_BATCH_ELEMENTS = 1 << 20
# Ratio between the norms of consecutive bands. The final band holds all remaining vectors.
BAND_RATIO = 0.85
NUM_BANDS = 64
# Fraction of the candidates' total squared norm captured by the leading coordinates.
LEADING_ENERGY_RATIO = 0.8
# Bounds are floats and scores are integers, so widen bounds by this fraction of the norm product.
ROUNDING_TOLERANCE = 1e-9
SCORE_LIMIT = 2**63 - 2**32
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class _Vectors(NamedTuple):
    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray  # leading rotated coordinates, followed by the residual norm


class _BlockSearch(NamedTuple):
    """Top-k search for one block of queries against one block of candidates."""

    rotation: np.ndarray
    leading: int
    k: int
    skip_own_id: bool

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> _Vectors:
        exact = _to_matrix(rows["vector"], len(self.rotation))
        rotated = exact @ self.rotation
        residual_norms = np.linalg.norm(rotated[:, self.leading :], axis=1)
        sketches = np.column_stack([rotated[:, : self.leading], residual_norms])
        return _Vectors(
            rows["id"].to_numpy(), exact, rows["length"].to_numpy(), sketches
        )

    def run(self, query_rows, candidate_rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return each query's top matches at or above its ``floor``, and updated lower bounds."""
        queries = self.vectors(query_rows)
        lower_bounds = query_rows["floor"].to_numpy().copy()
        items = self.vectors(candidate_rows.sort_by([("length", "descending")]))
        top_k = np.empty((3, 0), np.int64)
        for start in range(0, len(items.ids), ROWS_PER_CHUNK):
            max_scores = queries.lengths * items.lengths[start]
            thresholds = lower_bounds - ROUNDING_TOLERANCE * max_scores
            active_idx = np.flatnonzero(max_scores >= thresholds)
            if not len(active_idx):
                break
            upper_bounds = (
                queries.sketches[active_idx]
                @ items.sketches[start : start + ROWS_PER_CHUNK].T
            )
            query_idx, item_idx = np.nonzero(
                np.maximum(upper_bounds, -SCORE_LIMIT) >= thresholds[active_idx, None]
            )
            query_idx = active_idx[query_idx]
            item_idx = start + item_idx
            if self.skip_own_id:
                ids_differ = queries.ids[query_idx] != items.ids[item_idx]
                query_idx = query_idx[ids_differ]
                item_idx = item_idx[ids_differ]
            scores = _compute_exact_scores(
                queries.exact, query_idx, items.exact, item_idx
            )
            top_k = np.hstack([top_k, [query_idx, items.ids[item_idx], scores]])
            top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
            rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            np.maximum.at(
                lower_bounds, top_k[0, rank == self.k - 1], top_k[2, rank == self.k - 1]
            )
            top_k = top_k[:, rank < self.k]
        matches = {
            "query_id": queries.ids[top_k[0]],
            "vec_id": top_k[1],
            "score": top_k[2],
        }
        return pa.table(matches), lower_bounds


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _compute_exact_scores(
    queries, query_idx: np.ndarray, items, item_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query_idx), np.int64)
    batch_size = max(EXACT_SCORE_BATCH_ELEMENTS // queries.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        pairs = slice(start, start + batch_size)
        left = queries[query_idx[pairs]]
        right = items[item_idx[pairs]]
        approx = np.einsum("ij,ij->i", left, right, dtype=float)
        limit = np.where(approx < 0, -SCORE_LIMIT, SCORE_LIMIT)
        exact = np.einsum("ij,ij->i", left, right)
        scores[pairs] = np.where(abs(approx) < SCORE_LIMIT, exact, limit)
    return scores


@keeps_only_result
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_queries: int = 2048,
    block_candidates: int = 16384,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs have a ``vec_id`` and a ``vector`` of integers. Ranks start at 1, and ties go to
    the smaller id. Rows with a null id, vector or component are dropped, and ids are deduplicated
    by keeping the lexicographically greatest vector. Short vectors are zero-padded. Scores are
    clamped to ``SCORE_LIMIT`` in magnitude to fit a bigint. If either input is empty, so is the
    result.
    """
    spark = candidates.sparkSession
    items = stored(_prepare_vectors(candidates))
    dim, max_norm = items.agg(F.max(size("vector")), F.max("length")).first()
    if dim is None:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    dim = max(dim, 1)
    search = _BlockSearch(*_compute_singular_vectors(items, dim), k, skip_own_id)

    # Truncate queries to the candidate dimension, since extra components are multiplied by zero.
    prepared_queries = _prepare_vectors(queries).withColumn(
        "vector", F.slice("vector", 1, dim)
    )
    prepared_queries = stored(_with_score_lower_bounds(prepared_queries, items, search))
    num_query_blocks = max(math.ceil(prepared_queries.count() / block_queries), 1)

    log_norm_ratio = log(BAND_RATIO, try_divide("length", lit(max_norm)))
    items = items.withColumn("band", least(floor(log_norm_ratio), lit(NUM_BANDS - 1)))
    bands = items.groupBy("band").agg(
        F.max("length").alias("longest"),
        ceil(count("*") / block_candidates).alias("blocks"),
    )
    bands = broadcast(stored(bands))
    query_side = prepared_queries.join(
        bands, expr(f"length * longest * {1 + ROUNDING_TOLERANCE}d >= floor")
    )
    query_side = query_side.withColumn(
        "query_block", pmod(xxhash64("id"), lit(num_query_blocks))
    )
    query_side = query_side.withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    item_side = items.join(bands, "band").withColumn(
        "block", expr("pmod(xxhash64(id), blocks)")
    )
    item_side = item_side.withColumn(
        "query_block", expr(f"explode(sequence(0L, {num_query_blocks - 1}L))")
    )

    def search_cogroup(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        return search.run(query_rows, item_rows)[0]

    group_keys = ["band", "block", "query_block"]
    query_side, item_side = (
        side.drop("longest", "blocks") for side in (query_side, item_side)
    )
    cogrouped = query_side.groupBy(*group_keys).cogroup(item_side.groupBy(*group_keys))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(search_cogroup, MATCHES_SCHEMA)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("vec_id::bigint AS id", "vector::array<bigint> AS vector")
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn(
            "length", expr("sqrt(aggregate(vector, 0d, (s, x) -> s + double(x) * x))")
        )
    )


def _compute_singular_vectors(items: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors and the number needed to reach ``LEADING_ENERGY_RATIO``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    cells = items.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((dim, dim))
    gram.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    basis, energies, _ = np.linalg.svd(gram + np.tril(gram, -1).T)
    return (
        basis,
        int(np.searchsorted(energies.cumsum(), LEADING_ENERGY_RATIO * energies.sum()))
        + 1,
    )


def _with_score_lower_bounds(
    queries: DataFrame, items: DataFrame, search: _BlockSearch
) -> DataFrame:
    """Add ``floor``: each query's k-th best score among the top ``SEED_ROWS`` candidates by norm."""
    seeds = items.orderBy(desc("length"), "id").limit(SEED_ROWS).toArrow()

    def update_lower_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SEED_ROWS):
                chunk = batch.slice(start, SEED_ROWS)
                lower_bounds = pa.array(search.run(chunk, seeds)[1])
                yield chunk.drop_columns("floor").append_column("floor", lower_bounds)

    unbounded = queries.withColumn("floor", lit(-math.inf))
    return unbounded.mapInArrow(update_lower_bounds, unbounded.schema)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches for every hundredth embedding, excluding self-matches.

    Components are multiplied by 1024 and rounded down, so scores are exact integers. Vectors with
    a non-finite component are dropped.
    """
    quantize_expr = (
        "x -> if(isnan(x) OR abs(x) = double('inf'), NULL, floor(1024 * double(x)))"
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, {quantize_expr}) AS vector"
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)
