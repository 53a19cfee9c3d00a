"""Check that batches too large to broadcast do not shuffle the ledger. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.constraints import DUPLICATE, LOADED, mark_duplicates
from tallyhouse.operators.joins import deduplicate_batch
from tallyhouse.schema import LEDGER, TRANSACTIONS, Table
from tallyhouse.sources.warehouse import Warehouse
from tests.plans import measure_max_shuffle_rows
from tests.rows import create_df, movement, values

LINES = Table.plain("lines", line_id="bigint", transaction_id="string", status="string")
STORED_ROWS = 20_000


@pytest.fixture
def stored(huge):
    return huge.range(STORED_ROWS).selectExpr("concat('id-', id) AS transaction_id")


def create_lines_df(spark, line_ids):
    return create_df(
        spark, LINES, [(line_id, f"id-{line_id}", LOADED) for line_id in line_ids]
    )


def test_deduplicates_batch_without_shuffling_stored_ids(huge, stored):
    batch_ids = range(STORED_ROWS - 100, STORED_ROWS + 200)
    new_df = deduplicate_batch(
        create_lines_df(huge, [*batch_ids, *batch_ids[::10]]), stored, LEDGER.key
    )
    assert values(new_df, "line_id") == list(batch_ids[100:])
    assert 0 < measure_max_shuffle_rows(new_df) < 2 * len(batch_ids)


def test_marks_duplicates_without_shuffling_stored_ids(huge, stored):
    batch_ids = range(STORED_ROWS - 100, STORED_ROWS + 400)
    marked_df = mark_duplicates(
        create_lines_df(huge, batch_ids), LEDGER[LEDGER.key], stored
    )
    expected = [
        (line_id, DUPLICATE if line_id < STORED_ROWS else LOADED)
        for line_id in batch_ids
    ]
    assert values(marked_df, "line_id", "status") == expected
    assert 0 < measure_max_shuffle_rows(marked_df) < 2 * len(batch_ids)


def test_saturated_bloom_filter_does_not_affect_results(huge, stored, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.bloom.MAX_BLOCKS", 1)
    batch_ids = range(STORED_ROWS - 500, STORED_ROWS + 500)
    new_df = deduplicate_batch(create_lines_df(huge, batch_ids), stored, LEDGER.key)
    assert values(new_df, "line_id") == list(batch_ids[500:])


@pytest.mark.parametrize("lines", [[], [(1, None, LOADED)]])
def test_empty_batch_and_null_id_match_no_stored_ids(huge, stored, lines):
    stored_with_null_df = stored.union(huge.sql("SELECT string(NULL)"))
    new_df = deduplicate_batch(
        create_df(huge, LINES, lines), stored_with_null_df, LEDGER.key
    )
    assert values(new_df, *LINES.columns) == lines


def test_warehouse_tables_use_zstd_compression(spark, location):
    with Warehouse(spark, location).begin("load") as commit:
        commit.append(
            TRANSACTIONS,
            create_df(spark, TRANSACTIONS, [movement(1, 11, 5)]).coalesce(1),
        )
    (file,) = Path(location).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
