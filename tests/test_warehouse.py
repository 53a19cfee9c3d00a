"""Tests for warehouse commits, views, scratch storage and dump files."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyhouse.plans.upkeep.exports import compare_with_copy
from tallyhouse.schema import BRANCHES, CUSTOMERS, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dumps import read_dump, write_dump
from tallyhouse.sources.scratch import materialize, get_scratch_dir, short_lived_scratch
from tallyhouse.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.awkward import EDGE_CASE_STRINGS
from tests.rows import create_df, values

APPLES = Table.plain("apples", id="bigint")
PEARS = Table.plain("pears", id="bigint")


def test_multi_table_commit_is_atomic(spark, location):
    warehouse = Warehouse(spark, location)
    with warehouse.begin("first") as commit:
        commit.append(APPLES, spark.range(1))
    with pytest.raises(RuntimeError), warehouse.begin("second") as commit:
        commit.replace(APPLES, spark.range(5, 6))
        commit.append(PEARS, spark.range(1))
        assert values(commit.read(APPLES), "id") == [5]
        assert values(warehouse.read(APPLES), "id") == [0]
        raise RuntimeError("stopped")

    reopened = Warehouse(spark, location)
    assert values(reopened.read(APPLES), "id") == [0]
    assert not reopened.is_filled(PEARS) and not reopened.find("second")


def test_stale_commit_raises_concurrent_write_error(spark, location):
    slow_commit, fast_commit = (
        Warehouse(spark, location).begin(label) for label in ("slow", "fast")
    )
    fast_commit.publish()
    with pytest.raises(ConcurrentWriteError):
        slow_commit.publish()
    assert slow_commit.warehouse.current().label == "fast"


def test_drop_table_cascades_to_views_and_preserves_earlier_versions(spark, location):
    session = spark.newSession()
    warehouse = Warehouse(session, location)
    warehouse.attach()
    with warehouse.begin("create") as initial_commit:
        initial_commit.append(APPLES, session.range(3))
        initial_commit.define_view(
            "ripe", "SELECT * FROM apples WHERE id > 0", reads=["apples"]
        )
        initial_commit.define_view(
            "ripest", "SELECT max(id) AS id FROM ripe", reads=["ripe"]
        )
    assert values(session.table("ripest"), "id") == [2]

    with warehouse.begin("drop") as commit:
        commit.drop("apples")
    assert not any(map(session.catalog.tableExists, ["apples", "ripe", "ripest"]))
    assert warehouse.read(APPLES, initial_commit.version).count() == 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(1))
    with short_lived_scratch():
        (temp_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        path = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
    assert retained_df.count() == 1


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


@given(
    st.lists(st.none() | st.text() | st.text(alphabet='\\nN0r,"\r\n\0 '), min_size=60)
)
@example(EDGE_CASE_STRINGS)
def test_dump_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    dump_dir = str(tmp_path_factory.mktemp("dump"))
    created_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [(key, text, text, text, created_at) for key, text in enumerate(texts)]
    write_dump(create_df(spark, CUSTOMERS, rows), CUSTOMERS, dump_dir)
    assert values(read_dump(spark, CUSTOMERS, dump_dir)) == rows


def test_compare_with_copy_detects_missing_rows_and_changed_values(spark):
    original_df = create_df(spark, BRANCHES, [(1, "a", "", "c"), (2, "d", "e", None)])
    corrupted_df = create_df(spark, BRANCHES, [(1, "a", None, "c")])
    report_df = compare_with_copy(BRANCHES, original_df, corrupted_df)
    assert dict(values(report_df, "column_name", "changed_rows")) == {
        "branch_id": 1,
        "branch_code": 1,
        "region": 2,
        "city": 1,
    }
