"""Check skew-resistant operators against brute-force results and verify they distribute the load."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.jobs import get_reference_sql
from tallyhouse.operators import measures, ordered
from tallyhouse.operators.balances import with_running_balances
from tallyhouse.operators.bands import band_join
from tallyhouse.operators.graph import connected_components, find_earliest_arrivals
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.operators.ordered import (
    OrderedGroups,
    with_row_numbers,
    get_rows_at_positions,
)
from tallyhouse.plans.detection.masked import (
    iterated_anomalies,
    find_iterative_anomalies,
)
from tallyhouse.schema import TRANSACTIONS, Table
from tallyhouse.sources.tables import read_table
from tests.compare import assert_same_table, run_sql
from tests.rows import create_df, values

ENTRIES = Table.plain("entries", id="bigint", key="bigint", at="bigint", value="bigint")
EDGES = Table.plain("edges", source="bigint", target="bigint", at="timestamp_ntz")
NODES = Table.plain("nodes", node="bigint")

entries = st.lists(
    st.tuples(
        st.sampled_from([None, None, 1, 1, 1, 2]),
        st.none() | st.just(7) | st.integers(-20, 20),
        st.integers(-9, 9),
    ),
    min_size=90,
    max_size=120,
).map(lambda rows: [(row_id, *row) for row_id, row in enumerate(rows)])


def nulls_first_sort_key(value: int | None) -> tuple:
    return value is not None, value


@given(entries)
@example([])
def test_scans_without_ties_match_brute_force(huge, rows):
    df = create_df(huge, ENTRIES, rows)
    scanned = OrderedGroups(df, ["key"], ["at", "id"]).scan(
        df,
        place=measures.row_number(),
        so_far=measures.running_sum("value"),
        overall=measures.group_sum("value"),
        before=measures.lag_value("id"),
        after=measures.lead_value("id"),
        last_high=measures.latest(when(col("value") > 6, col("id"))),
    )
    expected = []
    for row in rows:
        group = [other for other in rows if other[1] == row[1]]
        group.sort(key=lambda other: (nulls_first_sort_key(other[2]), other[0]))
        row_number = group.index(row) + 1
        ids = [None, *(other[0] for other in group), None]
        high_value_ids = [
            None,
            *(other[0] for other in group[:row_number] if other[3] > 6),
        ]
        sums = [
            sum(other[3] for other in frame) for frame in (group[:row_number], group)
        ]
        expected.append(
            (
                row[0],
                row_number,
                *sums,
                ids[row_number - 1],
                ids[row_number + 1],
                high_value_ids[-1],
            )
        )
    columns = ("id", "place", "so_far", "overall", "before", "after", "last_high")
    assert values(scanned, *columns) == expected


@given(entries)
def test_scans_with_ties_match_brute_force(huge, rows):
    df = create_df(huge, ENTRIES, rows)
    groups = OrderedGroups(df, ["key"], ["at"], spread_ties_by="id")
    scanned = groups.scan(
        df,
        through=measures.sum_through_ties("value"),
        before=measures.sum_before_ties("value"),
    )
    joined = groups.attach(
        scanned, huge.range(2).selectExpr("id AS key", "-id AS tag"), "left"
    )
    expected = []
    for row_id, key, order_value, _ in rows:
        group = [
            (nulls_first_sort_key(row[2]), row[3]) for row in rows if row[1] == key
        ]
        inclusive_sum = sum(
            value
            for sort_key, value in group
            if sort_key <= nulls_first_sort_key(order_value)
        )
        exclusive_sum = sum(
            value
            for sort_key, value in group
            if sort_key < nulls_first_sort_key(order_value)
        )
        expected.append(
            (row_id, inclusive_sum, exclusive_sum, -1 if key == 1 else None)
        )
    assert values(joined, "id", "through", "before", "tag") == expected


def test_row_numbering_handles_too_many_range_boundaries_to_inline(huge, monkeypatch):
    monkeypatch.setattr(ordered, "CUTS_IN_PLAN", 5)
    df = huge.range(0, 3_000, 1, 5).selectExpr("id", "-id AS descending")
    numbered = with_row_numbers(df, ["descending"], "place", after=10)
    assert values(numbered, "id", "place") == [
        (row_id, 3_010 - row_id) for row_id in range(3_000)
    ]
    assert values(
        get_rows_at_positions(df, ["descending"], [0, 1, 1_500, 3_000]), "id"
    ) == [0, 1_500, 2_999]


@pytest.mark.parametrize(
    "at", ["id", "if(id % 3 = 0, 5, id)", "if(id % 3 = 0, NULL, id)"]
)
def test_skewed_group_is_split_into_small_partitions(spark, at):
    row_count = 600_000
    key_expr = "if(id % 3 = 0, NULL, id % 999)"
    df = spark.range(row_count).selectExpr("id", f"{key_expr} AS key", f"{at} AS at")
    partitioned, partition_columns = OrderedGroups(
        df, ["key"], ["at"], spread_ties_by="id"
    ).partitioned(df)
    assert (
        max(values(partitioned.groupBy(partition_columns).count(), "count"))
        < row_count / 30
    )


def test_balances_are_stable_when_task_retries_reorder_rows(huge, awkward):
    def reorder_and_fail_once(batches):
        for batch in batches:
            yield batch.take(random.sample(range(batch.num_rows), batch.num_rows))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    ledger = read_table(huge, awkward, TRANSACTIONS)
    assert_same_table(
        with_running_balances(ledger.mapInArrow(reorder_and_fail_once, ledger.schema)),
        with_running_balances(ledger),
    )


def test_hot_join_key_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    row_count = 600_000
    df = session.range(row_count).selectExpr("id", "if(id % 3 = 0, 0, id % 999) AS key")
    joined = lookup_join(df, df.groupBy("key").count(), "key")
    rows_per_task = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == row_count
    assert max(rows_per_task) < row_count / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(huge, how):
    df = huge.range(400).selectExpr(
        "id", "nullif(least(id % 10, 4) * (id % 2), 0) AS key"
    )
    lookup = huge.range(2, 6).selectExpr("id AS key", "-id AS tag")
    assert_same_table(lookup_join(df, lookup, "key", how), df.join(lookup, "key", how))


def test_many_to_many_join_handles_two_sided_skew_and_mixed_integer_key_types(huge):
    left = huge.range(90).selectExpr("id AS left_id", "least(id, 5) AS key")
    right = huge.range(70).selectExpr("id AS right_id", "if(id < 30, 2, 5) AS key")
    assert_same_table(many_to_many_join(left, right, ["key"]), left.join(right, "key"))


def create_events_df(session, row_count: int, key: str, seconds: str):
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2025-03-09 01:00:00' + make_dt_interval(0, 0, 0, {seconds})"
    )
    return session.range(row_count).selectExpr(
        "id", f"{key} AS key", f"{timestamp_expr} AS at"
    )


def test_band_join_matches_plain_time_range_join(huge):
    earlier = create_events_df(huge, 500, "least(id % 9, 2)", "id * 7 % 40 * 300")
    later = create_events_df(huge, 90, "id % 4", "id * 11 % 60 * 300")
    expected = earlier.toDF("earlier_id", "key", "earlier_at").join(
        later.toDF("later_id", "key", "later_at"), "key"
    )
    assert_same_table(
        band_join(earlier, later, ["key"], timedelta(hours=1)),
        expected.filter("later_at BETWEEN earlier_at AND earlier_at + INTERVAL 1 HOUR"),
    )


def test_band_join_avoids_cross_product_for_bursts_just_out_of_range(spark):
    earlier = create_events_df(spark, 300_000, key="id * 0", seconds="0")
    later = create_events_df(spark, 300_000, key="id * 0", seconds="if(id = 0, 60, 61)")
    assert band_join(earlier, later, ["key"], timedelta(minutes=1)).count() == 300_000


def make_mixed_graph_edges() -> list[tuple]:
    """Build an edge list with a long time-ordered chain, a hub, a self-loop and random edges."""
    rng = random.Random(5)
    start = datetime(2025, 1, 1)
    edges = [(node, node + 1, node // 4) for node in range(120)]
    edges += [(-(2**40), 200 + spoke, rng.randrange(40)) for spoke in range(40)]
    edges += [(60, -(2**40), 20), (900, 900, 0), (7, 8, 1)]
    edges += [(*rng.sample(range(200, 300), 2), rng.randrange(40)) for _ in range(50)]
    return [
        (source, target, start + timedelta(hours=hour))
        for source, target, hour in edges
    ]


def test_connected_components_across_blocks_match_brute_force(spark):
    edges, expected = make_mixed_graph_edges(), []
    for source, target, _ in edges:
        groups_to_merge = [
            group for group in expected if source in group or target in group
        ]
        expected = [group for group in expected if group not in groups_to_merge]
        expected.append({source, target}.union(*groups_to_merge))
    actual = {}
    for node, component in values(connected_components(create_df(spark, EDGES, edges))):
        actual.setdefault(component, []).append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_earliest_arrivals_across_blocks_match_brute_force(spark):
    edges = make_mixed_graph_edges()
    arrival_times = {0: datetime.min}
    for _ in edges:
        for source, target, ts in edges:
            if (
                arrival_times.get(source, datetime.max)
                <= ts
                < arrival_times.get(target, datetime.max)
            ):
                arrival_times[target] = ts
    del arrival_times[0]
    actual = find_earliest_arrivals(
        create_df(spark, EDGES, edges), create_df(spark, NODES, [(0,)]), 60
    )
    assert Counter(values(actual)) == Counter(arrival_times.items())


def test_graph_operators_handle_long_chain_ending_in_hub(huge):
    def timestamp_at(minutes: int) -> datetime:
        return datetime(2025, 1, 1) + timedelta(minutes=minutes)

    chain = random.Random(1).sample(range(1000, 9000), 400)
    edges = [
        (chain[step], chain[step + 1], timestamp_at(step // 2)) for step in range(399)
    ]
    edges += [(chain[-1], leaf, timestamp_at(leaf)) for leaf in range(1, 401)]
    graph = create_df(huge, EDGES, edges)
    labels = connected_components(graph)
    assert sorted(values(labels)) == [
        (node, 1) for node in sorted([*chain, *range(1, 401)])
    ]
    expected = [(target, ts) for _, target, ts in edges if target >= 199]
    actual = find_earliest_arrivals(graph, create_df(huge, NODES, [(chain[0],)]))
    assert sorted(values(actual)) == sorted(expected)


def test_iterative_anomalies_do_not_depend_on_levels_per_walk(spark, awkward):
    flagged = find_iterative_anomalies(
        read_table(spark, awkward, TRANSACTIONS), levels_per_walk=12
    )
    assert_same_table(flagged, run_sql(get_reference_sql(iterated_anomalies), awkward))
