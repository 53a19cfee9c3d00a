"""Streaming tests: restarts, micro-batch boundaries and late-arriving data."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.upkeep.deployment import deploy
from tallyhouse.schema import FEED, TRANSACTIONS, Table
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import state
from tallyhouse.streaming.alerts import (
    PASS_THROUGHS,
    SALAMI_ALERTS,
    pair_pass_throughs,
    stream_salami_alerts,
    track_streaks,
)
from tallyhouse.streaming.ledger import SESSIONS, merge_sessions
from tallyhouse.streaming.runner import (
    start_stream,
    read_file_stream,
    get_checkpoint_dir,
)
from tallyhouse.streaming.state import MergeOnReadTable
from tests.rows import create_df, movement, values, write_tables


def run_micro_batch(warehouse, process_batch, *rows):
    with warehouse.begin("batch") as commit:
        process_batch(commit, create_df(warehouse.spark, TRANSACTIONS, rows))


STREAMS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def test_completed_replay_resumes_with_new_input_files(spark, tiny, location):
    columns = ("account_id", "raised_seq", "withdrawn_seq")
    assert values(stream_salami_alerts(spark, tiny, location), *columns) == [
        (13, 12, None)
    ]
    new_rows = [movement(20, 13, "9"), movement(21, 14, "5")]
    inbox_dir = Path(get_checkpoint_dir(Warehouse(spark, location), "salami"), "inbox")
    write_tables(inbox_dir, {TRANSACTIONS: new_rows})
    alerts = stream_salami_alerts(spark, tiny, location)
    assert values(alerts, *columns) == [(13, 12, 20), (14, 21, None)]


def test_single_batch_can_raise_and_permanently_withdraw_alert(spark, location):
    warehouse = Warehouse(spark, location)
    rows = [
        movement(seq, 1, amount) for seq, amount in enumerate("2222922222", start=1)
    ]
    for batch in (rows[:3], rows[3:6], [], rows[6:]):
        run_micro_batch(warehouse, track_streaks, *batch)
    assert values(SALAMI_ALERTS.read(warehouse)) == [(1, 2, 4, 5, 10)]


def test_late_row_merges_two_sessions(spark, location):
    warehouse = Warehouse(spark, location)
    first_ts, middle_ts, last_ts = (
        datetime(2024, 1, 5, *time) for time in ((9, 0), (9, 30), (10, 0))
    )
    run_micro_batch(
        warehouse,
        merge_sessions,
        movement(1, 1, "1", at=first_ts),
        movement(2, 1, "2", at=last_ts),
    )
    assert values(SESSIONS.read(warehouse), "started_at") == [first_ts, last_ts]
    run_micro_batch(warehouse, merge_sessions)
    run_micro_batch(warehouse, merge_sessions, movement(3, 1, "4", at=middle_ts))
    assert values(SESSIONS.read(warehouse)) == [(1, first_ts, last_ts, 3, -7)]


def test_deposit_arriving_years_late_matches_outflow_in_compacted_state(
    spark, location, monkeypatch
):
    monkeypatch.setattr(state, "APPENDS_BEFORE_COMPACTION", 1)
    warehouse = Warehouse(spark, location)
    outflow = movement(1, 1, "5", at="2024-01-05 10:00")
    run_micro_batch(
        warehouse, pair_pass_throughs, outflow, movement(2, 1, "5", at="2026-12-01")
    )
    run_micro_batch(warehouse, pair_pass_throughs)
    run_micro_batch(
        warehouse,
        pair_pass_throughs,
        movement(3, 1, "5", "Deposit", "2024-01-05 09:00"),
    )
    pairs = warehouse.read(PASS_THROUGHS)
    assert values(pairs, "deposit_id", "outflow_id") == [("t000003", "t000001")]
    assert len(warehouse.current().folders["movements"]) == 2


def test_merge_on_read_compaction_preserves_data(spark, location):
    warehouse = Warehouse(spark, location)
    table = MergeOnReadTable(
        Table.plain("latest", id="bigint", value="int"), ("id",), max_parts=2
    )
    for batch_id in range(4):
        changes = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS value", f"id = 1 AND {batch_id} = 1 AS is_deleted"
        )
        with warehouse.begin("update") as commit:
            table.update(commit, changes)
    assert values(table.read(warehouse)) == [(0, 0), (2, 2), (3, 3), (4, 3)]
    assert len(warehouse.current().folders["latest_log"]) == 2


def test_running_stream_updates_are_visible_to_sql(spark, tiny, location):
    session = spark.newSession()
    warehouse = Warehouse(session, location)
    warehouse.attach()
    stream = read_file_stream(session, table_path(tiny, TRANSACTIONS), TRANSACTIONS)
    query = start_stream(stream, warehouse, "salami", track_streaks, every="1 second")
    try:
        query.processAllAvailable()
        assert values(session.table("salami_alerts"), "account_id") == [13]
        write_tables(Path(location), {TRANSACTIONS: [movement(20, 14, "5")]})
        Path(table_path(location, TRANSACTIONS)).rename(
            f"{table_path(tiny, TRANSACTIONS)}/later"
        )
        query.processAllAvailable()
        assert values(session.table("salami_alerts"), "account_id") == [13, 14]
    finally:
        query.stop()
