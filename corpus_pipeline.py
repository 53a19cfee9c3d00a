"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Rows with a null ``doc_id`` are dropped, rows with the same
``doc_id`` are treated as one document, and an empty input produces an empty result.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tallyhouse.llm.curriculum import (
    count_document_words,
    mix_documents,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import similar_groups
from tallyhouse.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    train_language_model,
)
from tallyhouse.llm.steps import stored
from tallyhouse.llm.tables import read_corpus_table, exclude_documents
from tallyhouse.llm.token_files import compute_token_checksums, write_token_files
from tallyhouse.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labelled languages."""
    model = train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    predictions = identify_languages(extract_document_evidence(docs), model)
    return exclude_documents(docs, predictions.filter("NOT accepted"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    return exclude_documents(
        docs, similar_groups(docs).filter("doc_id <> component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, leaving the rest unchanged."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, contamination.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, in training order."""
    sizes = count_document_words(docs)
    return mix_documents(
        docs, plan_curriculum(sizes, assign_schedules_round_robin(sizes))
    )


def write_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to a new shared directory and return their locations."""
    output_dir = new_scratch_path(spark, "sequences")
    write_token_files(docs, output_dir, order=_storage_order(docs))
    return compute_token_checksums(spark, output_dir).withColumn(
        "folder", lit(output_dir)
    )


def _storage_order(docs: DataFrame) -> Column:
    """Return a sort key for Parquet storage order, or ``doc_id`` if there is no file metadata."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return col("doc_id")
    # Sort by path length first so that part numbers with more digits come later.
    return struct(
        length(metadata["file_path"]), metadata["file_path"], metadata["row_index"]
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
