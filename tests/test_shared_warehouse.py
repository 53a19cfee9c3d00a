"""Tests for multiple jobs and deliveries sharing one warehouse location."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.detection.salami import ALERT_VIEW, salami_slicing_alerts
from tallyhouse.plans.loads.deliveries import (
    load_successive_deliveries,
    replay_quarantine,
)
from tallyhouse.plans.loads.dimensions import append_returning_keys, bulk_append
from tallyhouse.plans.loads.steps import build_quarantine_table
from tallyhouse.plans.loads.transactions import (
    QUARANTINED_TRANSACTIONS,
    load_transactions,
    load_warehouse,
)
from tallyhouse.plans.reports.statements import monthly_account_statements
from tallyhouse.plans.upkeep.deployment import STORED_REPORTS, live_view
from tallyhouse.plans.upkeep.overview import analyze_loaded_warehouse
from tallyhouse.schema import (
    ACCOUNTS,
    DEFAULT_LOAD_TIME,
    LEDGER,
    STAGED_ACCOUNTS,
    STAGED_CUSTOMERS,
    STAGED_TRANSACTIONS,
)
from tallyhouse.sources.warehouse import Warehouse
from tests import tiny_bank
from tests.compare import assert_same_table
from tests.rows import values, write_tables

STORE_AND_REFRESH = [
    ("daily_branch_activity", "refresh_branch_activity"),
    ("transaction_anomalies", "refresh_anomalies"),
    ("rolling_balances", "restate_rolling_balances"),
]


@pytest.mark.parametrize("report, names", list(zip(STORED_REPORTS, STORE_AND_REFRESH)))
def test_snapshot_includes_loaded_rows_after_store_or_refresh(
    spark, tiny, location, report, names
):
    store_job, refresh_job = (discover_jobs()[name] for name in names)
    warehouse = Warehouse(spark, location)
    store_job(spark, tiny, location)
    assert not report.is_current(warehouse)
    for job in (refresh_job, store_job, refresh_job):
        job(spark, tiny, location)
        expected = report.compute(*map(warehouse.read, report.sources))
        assert_same_table(warehouse.read(report.table), expected)
    assert warehouse.read(LEDGER).count() == 23


def test_next_load_backfills_balances_for_imported_history(spark, tiny, location):
    load_transactions(spark, tiny, location)
    load_warehouse(spark, tiny, location)
    ledger = Warehouse(spark, location).read(LEDGER)
    assert (
        ledger.count() == ledger.dropna(subset="post_transaction_balance").count() == 21
    )
    statements = monthly_account_statements(spark, location).filter("account_id = 11")
    assert values(statements, "month_start", "closing_balance")[-1][1] == Decimal(
        "73.01"
    )


def test_delivery_differing_only_in_null_position_is_revalidated(
    spark, tiny, tmp_path, location
):
    def load_delivery(account_id: int | None, branch_id: int | None) -> list[str]:
        row = (
            1,
            1,
            "moved",
            account_id,
            branch_id,
            None,
            "Fee",
            Decimal(1),
            None,
            tiny_bank.RECEIVED_AT,
        )
        data_dir = write_tables(
            Path(tmp_path, f"to-{account_id}"), {STAGED_TRANSACTIONS: [row]}
        )
        return values(load_transactions(spark, data_dir, location), "status")

    load_transactions(spark, tiny, location)
    assert load_delivery(None, 11) + load_delivery(11, None) == ["orphan", "loaded"]


def test_alert_job_preserves_view_over_stored_ledger(spark, tiny, location):
    session = spark.newSession()
    assert values(salami_slicing_alerts(session, tiny, location), "account_id") == [13]
    live_view(session, tiny, location)
    assert values(salami_slicing_alerts(session, tiny), "account_id") == [13]
    assert values(session.table(ALERT_VIEW), "account_id") == [14]
    assert values(
        salami_slicing_alerts(spark.newSession(), location), "account_id"
    ) == [14]


def test_balances_carry_forward_across_deliveries_and_into_analyses(
    spark, tiny, location
):
    ledger = load_successive_deliveries(spark, tiny, location).filter("account_id = 11")
    balances = values(ledger, "delivery_no", "post_transaction_balance")
    assert balances[4:] == [(2, 470), (3, Decimal("471.01")), (3, Decimal("473.01"))]
    assert Warehouse(spark, location).read(QUARANTINED_TRANSACTIONS).count() == 3
    assert values(analyze_loaded_warehouse(spark, tiny, location)) == [
        (11, 7, 1, 70, Decimal("473.01"), False, 1),
        (12, 5, 1, -31, 59, False, 2),
        (13, 5, 0, Decimal("-0.07"), Decimal("-0.07"), False, 1),
        (14, 4, 0, None, 20, True, None),
    ]


def test_quarantine_replay_loads_recovered_rows_idempotently(spark, tiny, location):
    warehouse = Warehouse(spark, location)
    for _ in range(2):
        assert values(replay_quarantine(spark, tiny, location)) == [
            (3, "orphan", "loaded", "new-3", 15, True, 3),
            (4, "duplicate", "duplicate", "t000001", 11, False, None),
            (5, "overflow", "overflow", "new-5", 11, False, None),
        ]
        assert values(warehouse.read(QUARANTINED_TRANSACTIONS), "line_id") == [4, 5]
        assert warehouse.read(LEDGER).count() == 22
        placeholder = (15, None, "Unknown", True, DEFAULT_LOAD_TIME.date())
        assert values(warehouse.read(ACCOUNTS))[4:] == [placeholder]


@pytest.mark.parametrize(
    "job, orphans", [(bulk_append, []), (append_returning_keys, [2])]
)
def test_rejected_dimension_rows_are_quarantined_with_reason(
    spark, tiny, location, job, orphans
):
    job(spark, tiny, location)
    customers, accounts = (
        values(
            Warehouse(spark, location).read(build_quarantine_table(staged)),
            "line_id",
            "status",
        )
        for staged in (STAGED_CUSTOMERS, STAGED_ACCOUNTS)
    )
    assert customers == [(2, "duplicate"), (3, "missing")]
    assert accounts == [(line_id, "orphan") for line_id in orphans]


def test_load_lookup_does_not_read_unrelated_versions(spark, location):
    writer = Warehouse(spark, location)
    for load_number in range(20):
        writer.begin(f"load {load_number}").publish()
    reader = Warehouse(spark, location)
    assert (reader.find("load 2").number, reader.find("load 20")) == (3, None)
    assert reader.version.cache_info().misses == 2
