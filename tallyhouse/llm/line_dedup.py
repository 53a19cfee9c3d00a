"""Remove lines that duplicate an earlier line exactly or within an edit distance of 1.

A line's *deletion variants* are the line with one character deleted and the line itself with an
empty gap, each tagged with the gap position. Two lines share a variant if and only if they are
within one edit, so all lines with the same variant are near duplicates and each only needs to be
compared with the earliest.

A corpus has twice as many variants as characters, and almost none are shared. The gap is therefore
narrowed iteratively: first half of the line is deleted, then an eighth, then an eighth of that, down
to a single character. A wide deletion that no other line shares cannot contain a shared variant, so
pruning it loses no matches. Everything runs as built-in Spark expressions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    first,
    levenshtein,
    size,
    sort_array,
)

from tallyhouse.llm.steps import broadcast_if_small, keeps_only_result, stored
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.sources.tables import union_all

SPLIT_LINES_SQL = r"split(text, '\n')"
GAPS_PER_STEP = 8
# Segments of up to this many characters use single-character deletions.
SHORT_SEGMENT_LENGTH = 20


def _build_gaps_sql(column: str, parts: int, short: int) -> str:
    """Build SQL for the gaps that could contain an edit in ``column``.

    Each gap is described by ``(head, tail)``, the lengths of the retained prefix and suffix.

    Gaps are positioned for the longer of two near-duplicate texts, whose length equals this text's
    or is one greater. That length is rounded up to a multiple of ``parts``, so the two layouts
    usually coincide.
    """

    def build_layout_sql(length_sql: str) -> str:
        width = f"int(({length_sql} + {parts - 1}) div {parts})"
        single_char_gap = (
            f"struct(i AS head, {length_sql} - 1 - i AS tail, true AS single)"
        )
        suffix_length = f"greatest(({parts - 1} - i) * {width} - {parts - 1}, 0)"
        wide_gap = (
            f"struct(i * {width} AS head, {suffix_length} AS tail, false AS single)"
        )
        return f"""if({length_sql} <= {short},
            transform(sequence(0, {length_sql} - 1), i -> {single_char_gap}),
            transform(sequence(0, {parts - 1}), i -> {wide_gap}))"""

    length = f"greatest({column}_length, 1)"
    length_plus_one = f"({column}_length + 1)"
    return (
        f"array_union({build_layout_sql(length)}, {build_layout_sql(length_plus_one)})"
    )


def _shared(df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = stored(df.groupBy("key").count().filter("count > 1").select("key"))
    return df.join(duplicate_keys, "key", "left_semi")


def _generate_deletion_variants(segments: DataFrame) -> DataFrame:
    """Emit one variant per gap in ``(place, key, stretch)``, keyed by a hash of all text around it."""
    with_length = segments.withColumn("stretch_length", F.length("stretch"))
    gaps_sql = _build_gaps_sql("stretch", GAPS_PER_STEP, SHORT_SEGMENT_LENGTH)
    return with_length.selectExpr(
        "place", "key", "stretch", f"inline({gaps_sql})"
    ).selectExpr(
        "place",
        "xxhash64(key, single, head, tail, left(stretch, head), right(stretch, tail)) AS key",
        "substring(stretch, head + 1, length(stretch) - head - tail) AS stretch",
        "single",
    )


def _find_near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return positions of the distinct ``(place, line)`` rows one edit away from an earlier line."""
    segments = lines.selectExpr("place", "0L AS key", "line AS stretch")
    matches = []
    while not matches or not segments.isEmpty():
        shared_variants = stored(_shared(_generate_deletion_variants(segments)))
        matches.append(shared_variants.filter("single").select("key", "place"))
        segments = shared_variants.filter("NOT single")

    variants = union_all(matches)
    first_occurrences = stored(
        variants.groupBy("key").agg(F.min("place").alias("earlier"))
    )
    candidate_pairs = (
        variants.join(first_occurrences, "key")
        .filter("place > earlier")
        .select("place", "earlier")
    )
    return (
        candidate_pairs.distinct()
        .join(lines, "place")
        .join(lines.selectExpr("place AS earlier", "line AS earlier_line"), "earlier")
        .filter(levenshtein("line", "earlier_line", 1) >= 0)
        .select("place")
    )


@keeps_only_result
def find_repeated_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return ``(doc_id, repeated)``, the zero-based numbers of each document's duplicate lines.

    Texts are split on line feeds. A line is a duplicate if any earlier line, ordered by ``doc_id``
    and then line number, is within ``max_edits`` (0 or 1) character insertions, deletions or
    substitutions. Blank lines, null texts and rows with a null id are ignored. Rows that share an
    id are treated as copies of one document. Documents with no duplicate lines are omitted.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    half_key_sql = (
        "g -> xxhash64(g.head, g.tail, left(line, g.head), right(line, g.tail))"
    )
    occurrences = stored(
        texts.selectExpr("doc_id", f"posexplode({SPLIT_LINES_SQL}) AS (number, line)")
        .filter(r"btrim(line, ' \t\r') <> ''")
        .withColumn("line_length", F.length("line"))
        .selectExpr(
            "struct(doc_id, number) AS place",
            "unhex(md5(line)) AS digest",
            f"transform({_build_gaps_sql('line', parts=2, short=0)}, {half_key_sql}) AS half_keys",
        )
    )
    distinct_lines = stored(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            first("half_keys").alias("half_keys"),
        )
    )
    duplicate_digests = distinct_lines.filter("copies > 1").selectExpr(
        "digest", "place AS earlier"
    )
    duplicates = (
        occurrences.join(duplicate_digests, "digest")
        .filter("place > earlier")
        .select("place")
    )

    if max_edits:
        half_matches = _shared(
            distinct_lines.selectExpr("place", "explode(half_keys) AS key")
        )
        candidates_by_doc = half_matches.groupBy("place.doc_id").agg(
            collect_set("place.number").alias("numbers")
        )
        candidate_lines = (
            texts.join(
                broadcast_if_small(stored(candidates_by_doc), size("numbers") + 1),
                "doc_id",
            )
            .selectExpr("doc_id", "numbers", f"{SPLIT_LINES_SQL} AS lines")
            .selectExpr("doc_id", "lines", "explode(numbers) AS number")
            .selectExpr("struct(doc_id, number) AS place", "get(lines, number) AS line")
        )
        duplicates = duplicates.union(
            _find_near_duplicate_lines(stored(candidate_lines.dropna().distinct()))
        )
    return duplicates.groupBy("place.doc_id").agg(
        sort_array(collect_set("place.number")).alias("repeated")
    )


def drop_duplicate_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` and ``n_removed``.

    See ``find_repeated_lines`` for the matching rules. A null text stays null and has no lines. A
    text with every line removed becomes an empty string. Empty input returns no rows.
    """
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), repeated), i -> lines[i])"
    )
    duplicates = find_repeated_lines(documents, max_edits)
    return (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(duplicates, size("repeated") + 1), "doc_id", "left")
        .withColumn("lines", expr(SPLIT_LINES_SQL))
        .selectExpr(
            "doc_id",
            rf"if(repeated IS NULL, text, array_join({retained_lines_sql}, '\n')) AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(repeated), 0)) AS n_removed",
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every document without the lines that are within one edit of an earlier line."""
    return drop_duplicate_lines(read_corpus_table(spark, data_dir, "documents"))
