"""Source mixing with target weights that change over the course of training.

A source's *schedule* lists its weight at evenly spaced points from the start of training (0) to
the end (1), linearly interpolated in between. The schedule's integral determines the source's share
of the words, and its cumulative integral how many should be consumed by any point. Inverting the
latter gives each document a training position, and sorting by position gives the training order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.steps import keeps_only_result, stored, with_prefix_sum
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.operators.ordered import with_row_numbers
from tallyhouse.operators.skew import json_literal

# Mean weights of 5, 2 and 1. The highest weight decays during training and the lowest ramps up.
DEFAULT_SCHEDULES = ((7.5, 5.0, 2.5), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))


def count_document_words(documents: DataFrame) -> DataFrame:
    """Reduce ``(doc_id, source, text)`` to one row per id, with its word count as ``size``.

    Null text counts as zero words. Rows with a null id are dropped, and rows with the same id are
    treated as duplicates of one document.
    """
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
    sizes = documents.filter("doc_id IS NOT NULL").select(
        "doc_id",
        struct("source", word_count.cast("bigint").alias("size")).alias("facts"),
    )
    return stored(
        sizes.groupBy("doc_id").agg(F.max("facts").alias("f")).select("doc_id", "f.*")
    )


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign ``schedules`` to sources round-robin, in code point order with nulls last."""
    sources = stored(sizes.select("source").distinct())
    numbered = with_row_numbers(sources, [isnull("source"), "source"], "turn", after=-1)
    choices = json_literal(schedules, "array<array<double>>")
    return numbered.select(
        "source", choices[col("turn") % len(schedules)].alias("schedule")
    )


@keeps_only_result
def plan_curriculum(
    sizes: DataFrame,
    schedules: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and training ``positions`` to each document in ``sizes``.

    ``schedules`` has one ``(source, schedule)`` row per source, with two or more non-negative
    weights. A budget of ``volume`` times the total word count is split across sources by weight.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the
    others. Whole documents are sampled, in a seeded order that repeats each epoch, until the source
    is within half a document of its target. ``positions`` has one value between 0 and 1 for each
    time a document is sampled.

    Null is treated as a regular source. Sources without a schedule and documents without words are
    never sampled. An empty input produces an empty result.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Cumulative demand at each schedule point (trapezoidal rule with unit spacing).
    cumulative_demand = """transform(schedule, (w, i) ->
        aggregate(slice(schedule, 1, i + 1), 0d, (a, b) -> a + b) - (schedule[0] + w) / 2)"""
    sources = stored(
        _join_on_source(
            totals,
            schedules.selectExpr("source", "schedule::array<double> AS schedule"),
        )
        .withColumn("demand", expr(cumulative_demand))
        .withColumn(
            "weight", expr("nvl(try_divide(array_max(demand), size(demand) - 1), 0d)")
        )
        .withColumn("most", col("source_size") * float(max_epochs))
    )
    words_per_weight = _solve_words_per_weight(sources, volume)
    sources = sources.withColumn(
        "target", least("most", col("weight") * words_per_weight)
    )

    sort_key = xxhash64(lit(seed), "doc_id")
    doc_offsets = with_prefix_sum(sizes, "before", col("size"), ["source"], sort_key)
    midpoints = f"transform(sequence(0, {max_epochs - 1}), e -> e * source_size + before + size / 2)"
    sampled = f"filter({midpoints}, middle -> size > 0 AND middle < target)"
    demands = f"transform({sampled}, middle -> middle / target * array_max(demand))"
    steps = f"transform({demands}, d -> struct(d AS due, size(filter(demand, x -> x < d)) - 1 AS i))"
    # Demand is quadratic within a step. This form of the root also works for a constant weight.
    residual = "(s.due - demand[s.i])"
    w0 = "schedule[s.i]"
    sqrt_term = (
        f"sqrt(greatest({w0} * {w0} + 2 * (schedule[s.i + 1] - {w0}) * {residual}, 0d))"
    )
    position = f"(s.i + 2 * {residual} / ({w0} + {sqrt_term})) / (size(schedule) - 1)"
    return _join_on_source(doc_offsets, sources).selectExpr(
        *sizes.columns,
        "source_size",
        "target",
        f"transform({steps}, s -> {position}) AS positions",
    )


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed = source_lookup.withColumnRenamed("source", "of_source")
    return df.join(renamed, expr("source <=> of_source"), "left").drop("of_source")


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for the words per unit of weight that meet the budget, subject to per-source caps."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= col("most")
        budget, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size") * volume,
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - capped_words) / uncapped_weight) <= rate
        ):
            return rate
        rate = next_rate


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan to one row per sample, range-sorted by ``position``.

    Unsampled documents come last, with a null position.
    """
    samples = plan.selectExpr(
        "* EXCEPT (positions)", "explode_outer(positions) AS position"
    )
    return samples.orderBy(asc_nulls_last("position"), "doc_id")


def mix_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return sampled documents with all columns, one row per sample, range-sorted by position."""
    deduplicated = documents.select("doc_id", struct("*").alias("row")).dropDuplicates(
        ["doc_id"]
    )
    sampled = plan.select("doc_id", "positions").filter("size(positions) > 0")
    return build_training_order(deduplicated.join(sampled, "doc_id")).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and first position in the curriculum."""
    sizes = count_document_words(read_corpus_table(spark, data_dir, "documents"))
    samples = stored(
        build_training_order(
            plan_curriculum(sizes, assign_schedules_round_robin(sizes))
        )
    )
    return samples.groupBy("doc_id", "size", "source_size", "target").agg(
        (count("position") * col("size")).alias("taken"),
        F.min("position").alias("first_position"),
    )
