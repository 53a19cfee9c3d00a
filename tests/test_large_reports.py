"""Check that detecting and counting anomalies avoids a ledger shuffle. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.detection import casework
from tallyhouse.plans.detection.anomalies import above_account_mean
from tallyhouse.plans.detection.salami import define_alert_view
from tallyhouse.plans.loads.steps import open_warehouse
from tallyhouse.plans.upkeep.overview import account_overview
from tallyhouse.schema import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_tables
from tests.plans import measure_max_shuffle_rows
from tests.rows import movement, values, write_tables
from tests.sessions import create_large_scale_session

ACCOUNT_IDS = range(1, 41)
ROWS_PER_ACCOUNT = 50
SMALL_ROW_LIMIT = len(ACCOUNT_IDS) * ROWS_PER_ACCOUNT // 10


def write_bank_tables(data_dir, amounts: dict[int, list]) -> str:
    entries = [
        (account, amount) for account, group in amounts.items() for amount in group
    ]
    tables = {
        BRANCHES: [(1, "BR-0001", "North", "Hull")],
        CUSTOMERS: [
            (key, f"Owner {key}", f"{key}@example.com", "Low", None) for key in amounts
        ],
        ACCOUNTS: [(key, key, "Checking", True, date(2024, 1, 1)) for key in amounts],
        TRANSACTIONS: [movement(seq, *entry) for seq, entry in enumerate(entries)],
    }
    return write_tables(data_dir, tables, files=1)


def read_ledger_and_owners(spark, data_dir):
    return read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS, CUSTOMERS)


@pytest.fixture
def one_anomaly_each(tmp_path) -> str:
    baseline = [1] * (ROWS_PER_ACCOUNT - 1)
    return write_bank_tables(
        tmp_path / "input", {key: [*baseline, 100 - key] for key in ACCOUNT_IDS}
    )


def test_anomaly_report_shuffles_only_large_amounts(huge, one_anomaly_each):
    report_df = above_account_mean(*read_ledger_and_owners(huge, one_anomaly_each))
    assert values(report_df, "amount") == sorted(100 - key for key in ACCOUNT_IDS)
    assert 0 < measure_max_shuffle_rows(report_df) < SMALL_ROW_LIMIT


def test_case_list_shuffles_only_large_amounts(huge, one_anomaly_each, monkeypatch):
    shuffle_row_counts = []

    def measure_and_materialize(df):
        shuffle_row_counts.append(measure_max_shuffle_rows(df))
        return materialize(df)

    monkeypatch.setattr(casework, "materialize", measure_and_materialize)
    cases_df = casework.customer_case_list(huge, one_anomaly_each)
    assert values(cases_df, "customer_id", "priority") == [
        (key, key) for key in ACCOUNT_IDS
    ]
    assert 0 < max(shuffle_row_counts) < SMALL_ROW_LIMIT


def test_overview_shuffles_only_flagged_ids(spark, one_anomaly_each, location):
    session = create_large_scale_session(spark)
    warehouse = open_warehouse(session, one_anomaly_each, location, WAREHOUSE_TABLES)
    with warehouse.begin("define alert view") as commit:
        define_alert_view(commit)
    overview_df = account_overview(session, location)
    counts = values(overview_df, "account_id", "total_transactions", "anomalies")
    assert counts == [(key, ROWS_PER_ACCOUNT, 1) for key in ACCOUNT_IDS]
    assert 0 < measure_max_shuffle_rows(overview_df) < SMALL_ROW_LIMIT


@pytest.mark.parametrize("buckets", [1, 1000])
def test_anomaly_detection_is_exact_regardless_of_threshold_bucket_count(
    huge, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr("tallyhouse.plans.detection.anomalies.LIMIT_BUCKETS", buckets)
    amounts = {
        # Exactly at the threshold, and less than a cent above it.
        1: [0, 0, 3],
        2: [1] * 8 + ["4.01"],
        # Negative mean and zero mean.
        3: [-10, -1, 0, 0],
        4: [-2, 0, 2],
        # Above the threshold by a margin too small for double precision.
        5: [3 * 10**12] * 996 + ["2999999999999.99", 0, 0, 9 * 10**12],
    }
    expected = [-1, 0, 0, 2, Decimal("4.01"), 9 * 10**12]
    tables = read_ledger_and_owners(huge, write_bank_tables(tmp_path, amounts))
    assert values(above_account_mean(*tables), "amount") == expected
