"""Check that micro-batch lookups find every existing ID while scanning little of the history."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import LEDGER
from tallyhouse.sources.tables import empty_table, union_all
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import id_index
from tallyhouse.streaming.id_index import (
    LEDGER_ID_INDEX,
    find_candidate_history_ids,
    index_table,
    find_candidate_ledger_ids,
)
from tests.rows import values

INDEX = index_table("history_index")


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(id_index, "IDS_PER_BUCKET", 100)


def ids(spark: SparkSession, *range_args: int) -> DataFrame:
    return spark.range(*range_args).selectExpr("concat('t', id) AS transaction_id")


def near(
    warehouse: Warehouse, history: DataFrame | None, batch: DataFrame
) -> list[str]:
    with warehouse.begin("batch") as commit:
        return values(
            find_candidate_history_ids(commit, INDEX, history, batch), "transaction_id"
        )


@pytest.mark.parametrize("stored", [300, 3000])
def test_small_batch_reads_one_bucket_per_match_regardless_of_history_size(
    spark, location, stored
):
    warehouse = Warehouse(spark, location)
    assert len(near(warehouse, ids(spark, stored), ids(spark, stored))) == stored
    candidate_ids = near(warehouse, None, ids(spark, -10, 1))
    assert "t0" in candidate_ids and len(candidate_ids) < 150


def test_handles_empty_history_batches_and_buckets(spark, tmp_path):
    assert (
        near(Warehouse(spark, str(tmp_path / "empty")), ids(spark, 0), ids(spark, 5))
        == []
    )
    warehouse = Warehouse(spark, str(tmp_path / "sparse"))
    mostly_null_df = spark.range(900).selectExpr(
        "if(id = 7, 't7', NULL) AS transaction_id"
    )
    assert near(warehouse, mostly_null_df, ids(spark, 200).union(mostly_null_df)) == [
        "t7"
    ]
    assert near(warehouse, None, ids(spark, 0)) == []


def test_index_tracks_ledger_appends_and_overwrites(spark, location, monkeypatch):
    monkeypatch.setattr(id_index, "LOADS_BETWEEN_SEGMENTS", 1)
    warehouse = Warehouse(spark, location)

    def create_ledger_df(*range_args: int) -> DataFrame:
        return union_all([empty_table(spark, LEDGER), ids(spark, *range_args)])

    with warehouse.begin("history") as commit:
        commit.append(LEDGER, create_ledger_df(200))
    for end in range(210, 260, 10):
        with warehouse.begin("load") as commit:
            commit.append(LEDGER, create_ledger_df(end - 10, end))
            assert values(find_candidate_ledger_ids(commit, ids(spark, 300))) == values(
                ids(spark, end)
            )
    assert values(warehouse.read(LEDGER_ID_INDEX), "ids") == [40, 200]

    with warehouse.begin("rewrite") as commit:
        commit.replace(LEDGER, create_ledger_df(290, 295))
    with warehouse.begin("load") as commit:
        assert values(find_candidate_ledger_ids(commit, ids(spark, 300))) == values(
            ids(spark, 290, 295)
        )
