"""Group near-duplicate documents by Jaccard similarity of word shingles, with no false negatives.

1. *Prefilter.* Generate each document's one-cell PartEnum signatures for its largest cells. If too
   many are unique to the document, it has no match. This prunes most of a corpus in one aggregation.
2. *Deduplicate.* Among the remaining documents, keep one representative per distinct shingle set.
3. *Generate candidates.* Compute signatures over two of every three cells, and keep just enough of
   the rarest to guarantee that similar sets share one. Boilerplate is frequent, so it is dropped
   first.
4. *Verify.* Bucket documents by the earliest document that shares one of their signatures (the
   ``family`` column). Compare sets exactly within each bucket, then across buckets that share a
   signature.

Document pairs are never materialized. Sets are shuffled into tiles (comparison blocks of bounded
size), and documents already known to be connected are not compared again, so a large cluster of
near duplicates takes linear work.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    greatest,
    least,
    row_number,
)

from tallyhouse.llm.arrays import to_list_array, lengths_to_offsets, from_binary_array
from tallyhouse.llm.partenum import PartEnum, Tile, build_shingle_sets
from tallyhouse.llm.steps import broadcast_if_small, keeps_only_result, stored
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.words import slices
from tallyhouse.llm.workers import releases_memory
from tallyhouse.operators.graph import connected_components
from tallyhouse.sources.tables import union_all

# A set uses one size unit of a tile (the ``seats`` column), plus one per this many shingles.
SHINGLES_PER_SIZE_UNIT = 2048


@keeps_only_result
def similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_seats: int = 128,
    count_links: bool = False,
) -> DataFrame:
    """Compute ``n_shingles`` and ``component_id`` for each ``(doc_id, text)`` document.

    A document's shingle set holds its distinct sequences of ``shingle_words`` whitespace-delimited
    words, with ASCII letters lowercased. A shorter text is a single shingle. Two documents are
    linked if the Jaccard similarity of their sets is at least ``similarity``. Each connected
    component is identified by its smallest ``doc_id``.

    ``count_links`` adds ``n_links``, the number of other documents each one is linked to. Exact
    duplicates add no cost, but the work is quadratic in a component's number of distinct sets.

    Texts that are null or have no words have no links. Rows with a null id are dropped. Rows that
    share an id are treated as duplicates and produce one result. Empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = documents.selectExpr("doc_id::bigint AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )

    prefiltered = _prefilter_documents(texts, shingle_words, threshold)
    candidate_ids = broadcast_if_small(prefiltered.filter("may_link").select("doc_id"))
    candidates = stored(
        _compute_shingle_sets(
            texts.join(candidate_ids, "doc_id", "left_semi"), shingle_words
        )
    )
    shingle_sets = stored(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles")
        )
    )
    bucket_members = stored(_assign_candidate_buckets(shingle_sets, threshold))
    edges = _CandidateVerifier(shingle_sets, threshold, tile_seats).links(
        bucket_members
    )
    components = connected_components(stored(edges)).withColumnRenamed("node", "doc_id")

    set_components = shingle_sets.join(components, "doc_id", "left")
    set_components = stored(
        set_components.selectExpr("digest", "coalesce(component, doc_id) AS component")
    )
    doc_components = candidates.join(set_components, "digest").select(
        "doc_id", "component"
    )
    groups = (
        prefiltered.join(doc_components, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("component", "doc_id")).alias("component_id"),
        )
    )
    if not count_links:
        return groups
    doc_digests = stored(candidates.select("doc_id", "digest").distinct())
    link_counts = _count_links(
        doc_digests, shingle_sets.join(set_components, "digest"), threshold, tile_seats
    )
    return groups.join(link_counts, "doc_id", "left").fillna({"n_links": 0})


def _count_links(
    doc_digests: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    tile_seats: int,
) -> DataFrame:
    """Compute ``n_links`` for each ``(doc_id, digest)`` from the distinct sets and their components.

    Each component is split into chunks, and every pair of chunks is compared in a tile that
    returns only counts.
    """

    def count_tile_links(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece")
        tile = Tile(*from_binary_array(rows["shingles"], np.uint64), threshold)
        counts = tile.link_counts(rows["piece"].to_numpy(), rows["copies"].to_numpy())
        return pa.table({"digest": rows["digest"], "n_links": counts})

    shingle_sets = stored(
        shingle_sets.join(
            doc_digests.groupBy("digest").agg(count("*").alias("copies")), "digest"
        )
    )
    size_units = expr(f"1 + length(shingles) div {8 * SHINGLES_PER_SIZE_UNIT}")
    chunk_counts = stored(
        shingle_sets.groupBy("component").agg(
            ceil(F.sum(size_units) / tile_seats).alias("pieces")
        )
    )
    near_counts = (
        shingle_sets.join(chunk_counts, "component")
        .withColumn("piece", expr("pmod(xxhash64(digest), pieces)"))
        .withColumn("other", expr("explode(sequence(0L, pieces - 1))"))
        .withColumns(
            {"low": least("piece", "other"), "high": greatest("piece", "other")}
        )
        .groupBy("component", "low", "high")
        .applyInArrow(count_tile_links, "digest binary, n_links bigint")
    )
    exact_counts = shingle_sets.selectExpr("digest", "copies - 1 AS n_links")
    counts_by_set = stored(
        near_counts.union(exact_counts)
        .groupBy("digest")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return (
        doc_digests.join(counts_by_set, "digest")
        .groupBy("doc_id")
        .agg(F.max("n_links").alias("n_links"))
    )


def _concat_signatures(signatures: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *signatures])


def _signatures_to_list_array(signatures: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        _concat_signatures(signatures),
        lengths_to_offsets([len(array) for array in signatures]),
    )


@keeps_only_result
def _prefilter_documents(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``n_shingles`` and a ``may_link`` flag marking match candidates.

    All sets rank signatures the same way, so similar sets share at least ``scheme.surviving`` of
    the signatures they emit.
    """
    scheme = PartEnum(threshold, cells=1, chosen=1, surplus=1 / 16)

    def select_top_signatures(shingles: np.ndarray, band: int) -> np.ndarray:
        signatures, sizes = scheme.sign(shingles, band)
        ranked = np.argsort(~sizes.clip(max=255).astype(np.uint8), kind="stable")
        return signatures[
            ranked[: scheme.spoiled(band, len(shingles)) + scheme.surviving(band)]
        ]

    @releases_memory
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets, required_matches, doc_signatures = (
                build_shingle_sets(batch["text"], shingle_words),
                [],
                [],
            )
            for shingles in shingle_sets:
                bands = scheme.bands(len(shingles))
                required_matches.append(scheme.surviving(bands.start))
                doc_signatures.append(
                    _concat_signatures(
                        [select_top_signatures(shingles, band) for band in bands]
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "needed": required_matches,
                    "signatures": _signatures_to_list_array(doc_signatures),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, needed bigint, signatures array<bigint>"
    with_signatures = stored(
        texts.mapInArrow(generate_signatures, schema).withColumn(
            "given", F.size("signatures")
        )
    )
    unique_counts = (
        with_signatures.selectExpr("doc_id", "explode(signatures) AS signature")
        .groupBy("signature")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    return with_signatures.join(unique_counts, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "given - coalesce(own, 0) >= needed AS may_link"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    @releases_memory
    def shingle_and_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            serialized_sets = [
                shingles.tobytes()
                for shingles in build_shingle_sets(batch["text"], shingle_words)
            ]
            digests = list(map(xxhash.xxh3_128_digest, serialized_sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "shingles": serialized_sets,
                }
            )

    return texts.mapInArrow(
        shingle_and_hash, "doc_id bigint, digest binary, shingles binary"
    )


def _assign_candidate_buckets(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign a bucket (``family``) and size (``seats``) to sets that share rare ``signatures``.

    A set needs only ``scheme.spoiled + 1`` of its signatures, so the most frequent are dropped.
    """
    scheme = PartEnum(threshold, cells=3, chosen=2, surplus=1 / 3)

    @releases_memory
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values, offsets = from_binary_array(batch["shingles"], np.uint64)
            metadata, band_signatures = [], []
            for doc_id, shingles in zip(
                batch["doc_id"].to_pylist(), np.split(values, offsets[1:-1])
            ):
                size = len(shingles)
                for band in scheme.bands(size):
                    band_signatures.append(scheme.sign(shingles, band)[0])
                    n_droppable = (
                        len(band_signatures[-1]) - scheme.spoiled(band, size) - 1
                    )
                    metadata.append(
                        (doc_id, 1 + size // SHINGLES_PER_SIZE_UNIT, band, n_droppable)
                    )
            columns = dict(zip(["doc_id", "seats", "band", "spare"], zip(*metadata)))
            yield pa.record_batch(
                {**columns, "signatures": _signatures_to_list_array(band_signatures)}
            )

    schema = "doc_id bigint, seats bigint, band bigint, spare bigint, signatures array<bigint>"
    signatures = (
        shingle_sets.select("doc_id", "shingles")
        .mapInArrow(generate_signatures, schema)
        .selectExpr("* EXCEPT (signatures)", "explode(signatures) AS signature")
    )
    shared_signatures = stored(
        signatures.groupBy("signature")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("earliest"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("holders"), "signature"
    )
    return (
        signatures.join(shared_signatures, "signature")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place > spare")
        .groupBy("doc_id", "seats")
        .agg(
            F.min("earliest").alias("family"),
            collect_list("signature").alias("signatures"),
        )
    )


class _CandidateVerifier:
    """Groups candidate sets into tiles and verifies their exact Jaccard similarity."""

    def __init__(self, shingle_sets: DataFrame, threshold: Fraction, tile_seats: int):
        self._sets = shingle_sets.select("doc_id", "shingles")
        self._threshold = threshold
        self._pieces = ceil(F.sum("seats") / tile_seats)

    def links(self, bucket_members: DataFrame) -> DataFrame:
        """Return ``(source, target)`` edges with the same components as the full similarity graph.

        Each bucket is compared in chunks, then split into two subgroups (``side``): the core, which
        is connected to the bucket's pivot, and the remainder. Each subgroup (``host``) is then
        compared with the smaller subgroups (``guest``) not yet verified against it.
        """
        intra_bucket_roots = self._within_families(bucket_members)
        subgroup_members = intra_bucket_roots.filter(
            "piece = 0 OR doc_id <> pivot"
        ).withColumn("side", expr("struct(family, root = pivot AS core)"))
        subgroups = stored(
            subgroup_members.groupBy(
                "side", "pivot", expr("pieces > 1 AS was_cut")
            ).agg(F.sum("seats").alias("seats"), self._pieces.alias("pieces"))
        )
        unverified_pairs = stored(_find_unverified_pairs(bucket_members, subgroups))
        pivot_roots = self._between_pivots(unverified_pairs)
        connected_pairs = pivot_roots.filter("doc_id <> root").select("host", "guest")
        unverified_pairs = unverified_pairs.join(
            connected_pairs, ["host", "guest"], "left_anti"
        )
        cross_subgroup_roots = self._between_sides(subgroup_members, unverified_pairs)
        edges = union_all(
            df.select("doc_id", "root")
            for df in (intra_bucket_roots, pivot_roots, cross_subgroup_roots)
        )
        return edges.filter("doc_id <> root").toDF("source", "target")

    def _within_families(self, bucket_members: DataFrame) -> DataFrame:
        """Compare the sets within each chunk of a bucket.

        The pivot, the member with the most shared signatures, is replicated to every chunk.
        """
        buckets = stored(
            bucket_members.groupBy("family").agg(
                self._pieces.alias("pieces"),
                expr("max_by(doc_id, struct(size(signatures), doc_id)) AS pivot"),
            )
        )
        chunks_sql = "if(doc_id = pivot, sequence(0L, pieces - 1), array(pmod(hash(doc_id), pieces)))"
        assignments = bucket_members.drop("signatures").join(buckets, "family")
        assignments = assignments.selectExpr(
            "*",
            f"explode({chunks_sql}) AS piece",
            "doc_id = pivot AS leads",
            "true AS probes",
        )
        return self._compare(assignments, ["family", "piece"])

    def _between_pivots(self, unverified_pairs: DataFrame) -> DataFrame:
        """Compare the pivots of paired cores. A match lets the other members skip comparison."""
        core_pairs = unverified_pairs.filter(
            "host.core AND guest.core AND host_pieces > 1"
        )
        assignments = core_pairs.selectExpr(
            "host",
            "guest",
            "explode(pivots) AS doc_id",
            "true AS leads",
            "true AS probes",
        )
        return self._compare(assignments, ["host", "guest"])

    def _between_sides(
        self, subgroup_members: DataFrame, unverified_pairs: DataFrame
    ) -> DataFrame:
        """Merge the ``guest`` subgroups per ``host`` and compare every guest-host chunk pair."""
        probe_docs = subgroup_members.selectExpr(
            "doc_id", "seats", "side AS guest"
        ).join(unverified_pairs, "guest")
        probe_docs = stored(probe_docs.select("doc_id", "seats", "host", "host_pieces"))
        probe_groups = probe_docs.groupBy("host", "host_pieces")
        chunk_counts = stored(probe_groups.agg(self._pieces.alias("guest_pieces")))

        def build_chunks_sql(side: str, is_member_sql: str) -> str:
            hashed_chunk = f"pmod(hash(doc_id), {side}_pieces)"
            all_chunks = f"sequence(0L, {side}_pieces - 1)"
            return f"explode(if({is_member_sql}, array({hashed_chunk}), {all_chunks})) AS {side}_piece"

        assignments = (
            probe_docs.selectExpr("doc_id", "host", "true AS probes")
            .union(
                subgroup_members.selectExpr("doc_id", "side AS host", "false AS probes")
            )
            .join(chunk_counts, "host")
            .selectExpr("*", "probes AS leads", build_chunks_sql("host", "NOT probes"))
            .selectExpr("*", build_chunks_sql("guest", "probes"))
        )
        return self._compare(assignments, ["host", "host_piece", "guest_piece"])

    def _compare(self, assignments: DataFrame, tile_keys: list[str]) -> DataFrame:
        """Add the ``root`` of each row's component in its tile, preferring rows flagged ``leads``.

        Each row flagged ``probes`` is compared with all subsequent rows in the tile.
        """
        threshold = self._threshold

        def find_tile_roots(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("leads", "descending"), ("doc_id", "ascending")])
            probe_indices = pc.indices_nonzero(rows["probes"]).to_pylist()
            roots = Tile(
                *from_binary_array(rows["shingles"], np.uint64), threshold
            ).roots(probe_indices)
            return rows.drop_columns("shingles").append_column(
                "root", rows["doc_id"].take(roots)
            )

        with_shingles = assignments.join(self._sets, "doc_id")
        schema = with_shingles.drop("shingles").withColumn("root", col("doc_id")).schema
        return stored(
            with_shingles.groupBy(*tile_keys).applyInArrow(find_tile_roots, schema)
        )


def _find_unverified_pairs(
    bucket_members: DataFrame, subgroups: DataFrame
) -> DataFrame:
    """Return ``(host, guest)`` subgroup pairs that may have links the within-bucket pass missed."""
    bucket_signatures = stored(
        bucket_members.selectExpr(
            "family", "explode(signatures) AS signature"
        ).distinct()
    )
    other_signatures = bucket_signatures.selectExpr("signature", "family AS other")
    bucket_pairs = (
        bucket_signatures.join(other_signatures, "signature")
        .select("family", "other")
        .distinct()
    )
    target_subgroups = subgroups.selectExpr("side.family AS family", "struct(*) AS h")
    probe_subgroups = subgroups.selectExpr("side.family AS other", "struct(*) AS g")
    probe_is_smaller = "g.seats < h.seats OR g.seats = h.seats AND other < family"
    return (
        bucket_pairs.join(target_subgroups, "family")
        .join(probe_subgroups, "other")
        .filter(
            f"if(family = other, g.was_cut AND NOT g.side.core, {probe_is_smaller})"
        )
        .selectExpr(
            "h.side AS host",
            "g.side AS guest",
            "h.pieces AS host_pieces",
            "array(h.pivot, g.pivot) AS pivots",
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 80% Jaccard similarity of their five-word shingles."""
    return similar_groups(read_corpus_table(spark, data_dir, "documents"))
