"""Entity resolution for customer records.

Two records match if their emails are equal ignoring case and surrounding spaces, or if their
emails are one typo apart and their names are at most one typo apart. A matching name alone is not
sufficient. Each connected component of the match graph is one person.

Blocking avoids pairwise comparison. Records that share both an email and a name blocking key
match by definition, so each is linked only to the first record in its block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.functions.text import email_key, name_variants, typo_blocking_keys
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import get_shuffle_task_count
from tallyhouse.schema import CUSTOMERS, STAGED_CUSTOMERS, Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_tables


def _select_identity_records(df: DataFrame, table: Table, id_col: str) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS source", f"{id_col} AS record_id", "full_name", "email"
    )


def _filter_shared_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose keys are shared by multiple nodes, adding the lowest as ``first_node``."""
    node_bounds = df.groupBy(*keys).agg(
        F.min("node").alias("first_node"), F.max("node").alias("last")
    )
    return lookup_join(
        df, materialize(node_bounds.filter("first_node < last").drop("last")), keys
    )


def _build_fuzzy_match_edges(email_nodes: DataFrame, records: DataFrame) -> DataFrame:
    """Build edges between emails. Names are checked only for the few that share a blocking key."""
    # Each email explodes into dozens of rows, so use more partitions than the input size suggests.
    repartitioned = email_nodes.repartition(
        get_shuffle_task_count(email_nodes.sparkSession), "node"
    )
    email_blocks = repartitioned.select(
        "node", explode(typo_blocking_keys("mailbox")).alias("email_typo")
    )
    candidates = materialize(
        _filter_shared_keys(materialize(email_blocks), ["email_typo"]).drop(
            "first_node"
        )
    )
    names = records.select("node", explode(name_variants("full_name")).alias("name"))
    email_name_blocks = lookup_join(
        names.filter("name <> ''").distinct(), candidates, "node"
    ).select(
        "node", "email_typo", explode(typo_blocking_keys("name")).alias("name_typo")
    )
    matches = _filter_shared_keys(
        materialize(email_name_blocks.distinct()), ["email_typo", "name_typo"]
    )
    edges = matches.selectExpr("node AS source", "first_node AS target")
    return edges.filter("source <> target").distinct()


def link_records(customers: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row per stored or staged customer record, with its resolved person.

    ``person_id`` is the ``source:record_id`` of the person's first record, preferring stored ones.
    ``kept_customer_id`` is their lowest stored key, or null if they have only staged records.
    """
    normalized_email = email_key("email")
    stored_records = _select_identity_records(customers, CUSTOMERS, "customer_id")
    staged_records = _select_identity_records(staged, STAGED_CUSTOMERS, "line_id")
    combined = stored_records.unionByName(staged_records).withColumn(
        "mailbox", when(normalized_email.contains("@"), normalized_email)
    )
    distinct_emails = combined.select("mailbox").dropna().distinct()
    # The ids only need to be unique. Materialize them before use so they stay stable.
    email_nodes = materialize(
        distinct_emails.withColumn("node", monotonically_increasing_id())
    )
    records = materialize(lookup_join(combined, email_nodes, "mailbox", "left"))

    components = connected_components(
        materialize(_build_fuzzy_match_edges(email_nodes, records))
    )
    record_key = struct("source", "record_id")
    resolved = lookup_join(records, components, "node", "left").withColumn(
        "person", coalesce("component", "node")
    )
    stored_first_order = struct(col("source") != CUSTOMERS.name, "record_id")
    entities = resolved.groupBy("person").agg(
        min_by(record_key, stored_first_order).alias("first"), count("*").alias("size")
    )
    canonical_key = coalesce("first", record_key)
    return lookup_join(resolved, entities.filter("size > 1"), "person", "left").select(
        "source",
        "record_id",
        "full_name",
        "email",
        concat_ws(":", canonical_key["source"], canonical_key["record_id"]).alias(
            "person_id"
        ),
        when(
            canonical_key["source"] == CUSTOMERS.name, canonical_key["record_id"]
        ).alias("kept_customer_id"),
        coalesce("size", lit(1)).alias("person_records"),
    )


def resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each person's stored and staged records, allowing for typos and spelling variants."""
    return link_records(*read_tables(spark, data_dir, CUSTOMERS, STAGED_CUSTOMERS))
