"""Tests for warehouse deployment and stored report refreshes."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from tallyhouse.__main__ import main
from tallyhouse.plans.loads.dimensions import upsert_customers
from tallyhouse.plans.upkeep import deployment
from tallyhouse.plans.upkeep.deployment import (
    ANOMALY_REPORT,
    BALANCE_REPORT,
    BRANCH_REPORT,
    STORED_REPORTS,
    deploy_warehouse,
    load_and_refresh,
    refresh_reports,
)
from tallyhouse.plans.upkeep.refresh import (
    refresh_anomalies,
    refresh_branch_activity,
    restate_rolling_balances,
    update_balance_report,
)
from tallyhouse.schema import LEDGER
from tallyhouse.sources.tables import conform_to_schema
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import assert_same_table
from tests.rows import get_file_mtimes, values


def assert_equals_recomputation(warehouse, report):
    recomputed = report.compute(*map(warehouse.read, (LEDGER, *report.dimensions)))
    assert_same_table(
        warehouse.read(report.table), conform_to_schema(recomputed, report.table)
    )


def test_deploy_resets_existing_warehouse_and_is_idempotent(spark, tiny, location):
    input_mtimes = get_file_mtimes(tiny)
    first_run = values(deploy_warehouse(spark.newSession(), tiny, location))
    assert [
        (name, kind, dropped, remaining)
        for name, kind, _, dropped, remaining in first_run
    ] == [
        ("dim_accounts", "table", 4, 0),
        ("dim_branches", "table", 2, 0),
        ("dim_customers", "table", 2, 0),
        ("dim_date", "table", 0, 0),
        ("fact_transactions", "table", 19, 0),
        ("mvw_daily_branch_activity", "snapshot", 0, 0),
        ("mvw_rolling_balances", "snapshot", 0, 0),
        ("mvw_transaction_anomalies", "snapshot", 0, 0),
        ("vw_salami_slicing_alerts", "view", 0, 0),
    ]
    columns = {name: column_names for name, _, column_names, *_ in first_run}
    assert (
        columns["vw_salami_slicing_alerts"]
        == "account_id,total_transactions,amount_variance"
    )
    assert columns["fact_transactions"] == (
        "transaction_id,account_id,branch_id,date_id,transaction_type,amount,"
        "post_transaction_balance,execution_timestamp,seq"
    )
    second_run = values(deploy_warehouse(spark.newSession(), tiny, location))
    assert second_run == [(*row[:3], 0, 0) for row in first_run]
    assert get_file_mtimes(tiny) == input_mtimes


def test_deploy_succeeds_on_empty_location(spark, location):
    warehouse = Warehouse(spark.newSession(), location)
    deployment.deploy(warehouse)
    warehouse.attach()
    assert warehouse.spark.table("vw_salami_slicing_alerts").isEmpty()
    assert (
        dict(warehouse.spark.table("fact_transactions").dtypes)["amount"]
        == "decimal(15,2)"
    )


def test_failed_refresh_preserves_snapshots_and_retry_succeeds(
    spark, tiny, location, monkeypatch
):
    def failing_compute(*tables):
        return BALANCE_REPORT.compute(*tables).filter(raise_error("disk full").isNull())

    def failing_refresh(warehouse, reports):
        refresh_reports(
            warehouse, [BRANCH_REPORT, replace(BALANCE_REPORT, compute=failing_compute)]
        )

    session = spark.newSession()
    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        patched.setattr(deployment, "refresh_reports", failing_refresh)
        load_and_refresh(session, tiny, location)
    warehouse = Warehouse(session, location)
    assert [warehouse.read(report.table).count() for report in STORED_REPORTS] == [
        4,
        1,
        12,
    ]

    load_and_refresh(session, tiny, location)
    assert values(warehouse.read(LEDGER), "seq") == list(range(1, 24))
    for report in STORED_REPORTS:
        assert_equals_recomputation(warehouse, report)


@pytest.mark.parametrize(
    "job, report",
    [
        (refresh_branch_activity, BRANCH_REPORT),
        (refresh_anomalies, ANOMALY_REPORT),
        (restate_rolling_balances, BALANCE_REPORT),
    ],
)
def test_incremental_refresh_matches_recomputation_and_is_idempotent(
    spark, awkward, location, job, report
):
    warehouse = Warehouse(spark, location)
    job(spark, awkward, location)
    assert_equals_recomputation(warehouse, report)
    updated = warehouse.read(report.table)
    job(spark, awkward, location)
    assert_same_table(warehouse.read(report.table), updated)


def test_dimension_change_forces_full_recomputation(spark, tiny, location):
    restate_rolling_balances(spark, tiny, location)
    upsert_customers(spark, tiny, location)
    warehouse = Warehouse(spark, location)
    update_balance_report(warehouse)
    assert set(values(warehouse.read(BALANCE_REPORT.table), "full_name")) == {
        "Owner A2",
        "Owner B",
    }


def test_cli_runs_job(spark, tiny, location, tmp_path):
    output = str(tmp_path / "result")
    main(["daily_branch_activity", tiny, "--location", location, "--output", output])
    stored = Warehouse(spark, location).read(BRANCH_REPORT.table)
    assert_same_table(spark.read.parquet(output), stored)
    with pytest.raises(SystemExit):
        main(["account_velocity", tiny, "--location", location])
