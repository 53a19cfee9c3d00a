"""Connected components and time-respecting reachability over edge tables.

Both use the same distributed plan at any scale, and neither sends all edges of a high-degree node
to a single task.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_row_numbers
from tallyhouse.sources.scratch import materialize

EDGES_PER_BLOCK = 250_000

# Pickle the Arrow UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``(source, target)`` edges as ``(node, component)``.

    A component's ID is its minimum node ID. Each iteration connects a node's smaller neighbours to
    the smallest of them (small-star), then redirects each edge to that node's own minimum neighbour
    (large-star), until every component is a star. Path lengths halve each time, so the iteration
    count is logarithmic in component size rather than linear in diameter. ``edges`` should be
    materialized.
    """
    parent_edges = edges.filter("source <> target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS lower"
    )
    while True:
        parents = materialize(
            parent_edges.groupBy("node").agg(F.min("lower").alias("lowest"))
        )
        grandparents = parents.toDF("lowest", "beyond")
        joined = lookup_join(
            lookup_join(parent_edges, parents, "node"),
            grandparents,
            "lowest",
            "left",
            like=parents,
        )
        parent_edges = materialize(
            joined.groupBy(
                expr("if(lower = lowest, node, lower) AS node"),
                expr("coalesce(beyond, lowest) AS lower"),
            ).agg(expr("bool_or(lower <> lowest OR beyond IS NOT NULL) AS moved"))
        )
        if parent_edges.filter("moved").isEmpty():
            break
        parent_edges = parent_edges.drop("moved")
    self_loops = edges.filter("source = target").select("source", "target")
    labels = (
        parent_edges.select("node", "lower")
        .union(parent_edges.select("lower", "lower"))
        .union(self_loops)
    )
    return materialize(labels.groupBy("node").agg(F.min("lower").alias("component")))


def find_earliest_arrivals(
    edges: DataFrame, origins: DataFrame, max_block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, reached_at)`` for each node reachable by a time-respecting path.

    ``edges`` has the columns ``(source, target, at)``. ``origins`` holds the distinct ``node``
    values where paths start, which are excluded from the result. Both should be materialized.

    Running one Spark job per hop would take days on a long path, so edges are partitioned by time
    into blocks: one per cluster core, capped at ``max_block_size`` edges. Each iteration relaxes
    the outgoing edges of nodes whose arrival time improved, then propagates the new arrivals within
    their blocks. A path enters each block once, so the iteration count is bounded by the block
    count unless a single timestamp spans several blocks.
    """
    edges = materialize(edges.select("source", "target", "at").distinct())
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    block_size = min(max(math.ceil(edges.count() / num_cores), 1), max_block_size)
    numbered = with_row_numbers(edges, ["at", "source", "target"], "block", after=-1)
    edges = materialize(numbered.withColumn("block", expr(f"block div {block_size}")))

    # A null arrival time marks an origin, which counts as reached before any edge.
    reached = origins.selectExpr(
        "node", "NULL::timestamp_ntz AS reached_at", "true AS improved"
    )
    while not (updates := materialize(_relax_edges(edges, reached))).isEmpty():
        arrivals = (
            edges.join(updates.select("block").distinct(), "block", "left_semi")
            .unionByName(updates, allowMissingColumns=True)
            .repartition(num_cores, "block")
            .groupBy("block")
            .applyInArrow(
                _propagate_arrivals_in_block, "node bigint, arrival timestamp_ntz"
            )
            .groupBy("node")
            .agg(F.min("arrival").alias("arrival"))
        )
        is_improved = "improved IS NULL OR (arrival < reached_at) IS TRUE"
        reached = materialize(
            reached.join(arrivals, "node", "full").selectExpr(
                "node",
                f"if({is_improved}, arrival, reached_at) AS reached_at",
                f"{is_improved} AS improved",
            )
        )
    return reached.filter("reached_at IS NOT NULL").drop("improved")


def _relax_edges(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Return ``(target, at, block)`` for targets whose arrival improves via a frontier edge."""
    frontier = reached.filter("improved").selectExpr(
        "node AS source", "reached_at AS since"
    )
    traversable_edges = lookup_join(edges, frontier, "source").filter(
        "since IS NULL OR since <= at"
    )
    target_arrivals = reached.withColumnRenamed("node", "target")
    return (
        lookup_join(traversable_edges, target_arrivals, "target", "left", like=edges)
        .filter("improved IS NULL OR at < reached_at")
        .groupBy("target")
        .agg(F.min("at").alias("at"), F.min("block").alias("block"))
    )


def _propagate_arrivals_in_block(block: pa.Table) -> pa.Table:
    """Propagate arrivals (null-source rows) through a block, traversing each edge at most once."""
    is_arrival = block["source"].is_null().to_numpy()
    endpoints = [block["source"].fill_null(0).to_numpy(), block["target"].to_numpy()]
    nodes, endpoints = np.unique(np.concatenate(endpoints), return_inverse=True)
    sources, targets = endpoints.reshape(2, -1)
    timestamps, time_ranks = np.unique(block["at"].to_numpy(), return_inverse=True)

    num_timestamps = len(timestamps)
    edge_keys = np.where(is_arrival, -1, sources * num_timestamps + time_ranks)
    sort_indices = np.argsort(edge_keys)
    edge_keys = edge_keys[sort_indices]
    unvisited_ends = np.searchsorted(
        edge_keys, np.arange(1, len(nodes) + 1) * num_timestamps
    )
    earliest = np.full(len(nodes), num_timestamps)
    active_edges = np.flatnonzero(is_arrival)
    while len(active_edges):
        np.minimum.at(earliest, targets[active_edges], time_ranks[active_edges])
        frontier = np.unique(targets[active_edges])
        starts = np.searchsorted(
            edge_keys, frontier * num_timestamps + earliest[frontier]
        )
        counts, unvisited_ends[frontier] = unvisited_ends[frontier] - starts, starts
        offsets = np.repeat(starts - counts.cumsum() + counts, counts)
        active_edges = sort_indices[offsets + np.arange(len(offsets))]
    is_reached = earliest < num_timestamps
    return pa.table(
        {"node": nodes[is_reached], "arrival": timestamps[earliest[is_reached]]}
    )
