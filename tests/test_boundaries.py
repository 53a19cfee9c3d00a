"""Boundary tests for each rule, with hand-computed expected values. All names are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse import schema
from tallyhouse.jobs import discover_jobs
from tests import tiny_bank
from tests.rows import movement, values, write_tables

START = datetime(2024, 1, 5, 9)
TICK = timedelta(microseconds=1)


def after(**offset) -> datetime:
    return START + timedelta(**offset)


@pytest.fixture
def on_ledger(spark, tmp_path):
    """Return a function that runs a job on ``movement`` argument tuples given in arrival order."""

    def run_job(job_name: str, rows: list[tuple]) -> list[tuple]:
        ledger = [movement(seq, *row) for seq, row in enumerate(rows, start=1)]
        tables = {**tiny_bank.TABLES, schema.TRANSACTIONS: ledger}
        return values(discover_jobs()[job_name](spark, write_tables(tmp_path, tables)))

    return run_job


def test_flags_duplicate_postings_within_sixty_seconds(on_ledger):
    timestamps = [
        START,
        after(seconds=60),
        after(seconds=120) + TICK,
        after(seconds=120) + TICK,
    ]
    assert on_ledger(
        "duplicate_postings", [(1, 5, "Fee", ts) for ts in timestamps]
    ) == [
        ("t000002", "t000001", 1, 5, 60_000_000),
        ("t000004", "t000003", 1, 5, 0),
    ]


def test_ten_minute_burst_window_is_inclusive(on_ledger):
    rows = [
        (account, 2, "Transfer", after(minutes=n))
        for account in (1, 2, 3)
        for n in (0, 1, 1)
    ]
    end = after(minutes=10)
    rows += [
        (1, 3, "Withdrawal", end),
        (2, 3, "Withdrawal", end + TICK),
        (3, 3, "Fee", end),
    ]
    assert on_ledger("velocity_bursts", rows) == [(1, end, 4, 9)]


def test_dormancy_requires_180_inactive_days(on_ledger):
    resumed = after(days=180)
    next_day = after(days=181)
    rows = [
        (1, 1, "Fee", START),
        (1, 2, "Deposit", resumed),
        (1, 4, "Transfer", next_day - TICK),
    ]
    rows += [
        (1, 8, "Transfer", next_day),
        (2, 1, "Fee", START),
        (2, 1, "Fee", resumed - TICK),
    ]
    assert on_ledger("dormant_reactivations", rows) == [(1, resumed, START, 180, 2, 4)]


def test_overdraft_ends_at_zero_and_nets_same_timestamp_transactions(on_ledger):
    changes = [(0, -5), (0, 5), (1, -3), (2, -4), (2, 1), (3, 6), (4, -1)]
    rows = [
        (1, abs(n), "Deposit" if n > 0 else "Fee", after(hours=hour))
        for hour, n in changes
    ]
    assert on_ledger("overdraft_episodes", rows) == [
        (1, after(hours=1), after(hours=3), -6, 3),
        (1, after(hours=4), None, -1, 1),
    ]


def test_anomaly_must_exceed_ten_deviations_above_lower_median(on_ledger):
    rows = [(1, amount) for amount in (9, 9, 10, 11, 20, "20.01")]
    assert on_ledger("median_anomalies", rows) == [
        ("t000006", 1, Decimal("20.01"), 10, 1)
    ]


def test_salami_run_requires_four_consecutive_equal_amounts(on_ledger):
    rows = [(1, amount) for amount in "22232222"] + [(2, 7)] * 4
    assert on_ledger("salami_runs", rows) == [
        ("t000005", 1, 2, 4, 5, 8, False),
        ("t000009", 2, 7, 4, 9, 12, True),
    ]


def test_masked_outlier_is_detected_in_second_iteration(on_ledger):
    rows = [(1, amount) for amount in (1000, 20, 1, 1, 1, 1)]
    assert on_ledger("iterated_anomalies", rows) == [
        ("t000001", 1, 1000, 1, pytest.approx(1024 / 6)),
        ("t000002", 1, 20, 2, pytest.approx(24 / 5)),
    ]


QUARTER = [(1, 91, "Deposit", None, 1, 20240131), (1, 182, "Fee", None, 1, 20240331)]


def test_statements_include_months_without_transactions(on_ledger):
    assert on_ledger("monthly_account_statements", QUARTER) == [
        (1, date(2024, 1, 1), 1, 0, 91, 0, 91),
        (1, date(2024, 2, 1), 0, 91, 0, 0, 91),
        (1, date(2024, 3, 1), 1, 91, 0, 182, -91),
    ]


def test_average_daily_balance_includes_every_day_of_quarter(on_ledger):
    # 30 days at 0, 60 days at 91 and one at -91, in a 91-day quarter.
    assert on_ledger("average_daily_balances", QUARTER) == [(1, 2024, 1, 59.0, -91, 1)]


VIOLATIONS = {
    "check_primary_keys": [
        ("transaction_id", "t000001", 2),
        ("transaction_id", None, 1),
    ],
    "check_unique": [("branch_code", "BR-0001", 2), ("email", "a@mail.example", 2)],
    "check_foreign_keys": [("account_id", "15", 1), ("date_id", "20250229", 1)],
    "check_lengths": [("branch_code", "é" * 20 + "\t", 1)],
    "check_domains": [("transaction_type", "Fee", 1)],
    "check_not_null": [("amount", 6, 1), ("city", 4, 1), ("full_name", 3, 1)],
}


@pytest.mark.parametrize("job", VIOLATIONS)
def test_each_check_reports_only_its_own_violations(spark, tmp_path, job):
    tables = {table: list(rows) for table, rows in tiny_bank.TABLES.items()}
    tables[schema.STAGED_BRANCHES] += [
        (3, "é" * 20 + "  ", "", None),
        (4, "é" * 20 + "\t", "", ""),
    ]
    invalid_row = (
        6,
        4,
        None,
        None,
        None,
        20250229,
        "Fee",
        None,
        None,
        tiny_bank.RECEIVED_AT,
    )
    tables[schema.STAGED_TRANSACTIONS] += [invalid_row, invalid_row]
    result_df = discover_jobs()[job](spark, write_tables(tmp_path, tables)).filter(
        "violations > 0"
    )
    assert values(result_df.drop("table_name", "rule")) == VIOLATIONS[job]
