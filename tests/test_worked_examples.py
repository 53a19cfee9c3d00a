"""Test reports and alerts against hand-calculated results. All test data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse import schema
from tallyhouse.jobs import discover_jobs
from tests import tiny_bank
from tests.rows import movement, values, write_tables
from tests.tiny_bank import OPENED_DATE, RECEIVED_AT

TICK = timedelta(microseconds=1)


def hour(hour_of_day: int) -> datetime:
    return datetime(2024, 1, 6, hour_of_day)


def make_transactions(rows: list[tuple]) -> list[tuple]:
    """Build transactions from ``movement`` argument tuples, numbered in input order."""
    return [movement(seq, *row) for seq, row in enumerate(rows, start=1)]


def make_transfer_pair(
    payer: int, payee: int, amount: object, timestamp: datetime
) -> list[tuple]:
    return [
        (payer, amount, "Transfer", timestamp),
        (payee, amount, "Deposit", timestamp),
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on ``tiny_bank`` data with optional table overrides."""

    def run_job(
        job: str, ledger: list[tuple] | None = None, tables: dict | None = None
    ) -> list:
        overrides = {schema.TRANSACTIONS: make_transactions(ledger)} if ledger else {}
        data_dir = write_tables(
            tmp_path, {**tiny_bank.TABLES, **overrides, **(tables or {})}
        )
        return values(discover_jobs()[job](spark, data_dir))

    return run_job


def test_rollup_covers_all_location_and_period_levels(run):
    north = (7, 100, Decimal("20.06"), Decimal("69.94"))
    south = (7, 105, 30, 75)
    totals = {
        ("North", "BR-0001"): north,
        ("North", None): north,
        ("South", "BR-0002"): south,
        ("South", None): south,
        (None, None): (14, 205, Decimal("50.06"), Decimal("144.94")),
    }
    periods = [(2024, 1, 1), (2024, 1, None), (2024, None, None), (None, None, None)]
    expected = [
        (*key, *period, *metrics)
        for key, metrics in totals.items()
        for period in periods
    ]
    assert run("branch_flow_rollup") == expected


def test_yoy_growth_requires_deposits_in_same_month_of_prior_year(run):
    txns = [(8, "Deposit", 20240131), (10, "Deposit", 20250101), (3, "Fee", 20240229)]
    txns += [
        (4, "Deposit", 20250228),
        (5, "Deposit", 20240301),
        (6, "Deposit", 20260301),
    ]
    assert run(
        "year_over_year_flow",
        [(11, amount, txn_type, None, 1, day) for amount, txn_type, day in txns],
    ) == [
        ("North", 2024, 1, 8, 8, None, None, None),
        ("North", 2024, 2, 0, -3, None, None, None),
        ("North", 2024, 3, 5, 5, None, None, None),
        ("North", 2025, 1, 10, 10, 8, 8, 0.25),
        ("North", 2025, 2, 4, 4, 0, -3, None),
        ("North", 2026, 3, 6, 6, None, None, None),
    ]


def test_weekend_volume_includes_days_and_branches_without_transactions(run):
    friday_to_monday = [(6, 20240105), (8, 20240107), (4, 20240108)]
    assert run(
        "weekend_volume",
        [(11, amount, "Fee", None, 1, day) for amount, day in friday_to_monday],
    ) == [
        (1, False, 2, 2, 10, 1.0, 5.0),
        (1, True, 2, 1, 8, 0.5, 4.0),
        (2, False, 2, 0, 0, 0.0, 0.0),
        (2, True, 2, 0, 0, 0.0, 0.0),
    ]


def test_cash_position_trend_uses_30_day_rolling_window(run):
    ledger = [(11, 9, "Deposit", None, 1, 20240101), (11, 2, "Fee", None, 1, 20240130)]
    rows = run("branch_cash_position", ledger)
    assert len(rows) == 2 * 1096
    assert rows[29:31] == [
        (1, date(2024, 1, 30), -2, 7, 7),
        (1, date(2024, 1, 31), 0, 7, -2),
    ]


def test_top_five_account_shares_are_relative_to_total_outflow(run):
    ledger = [*zip(range(1, 7), (1, 1, 2, 2, 4, 6)), (1, 99, "Fee"), (None, 99)]
    rankings = [(1, 6, 6), (2, 5, 4), (3, 3, 2), (4, 4, 2), (5, 1, 1)]
    expected = [
        (1, 2024, 1, rank, account, total, total / 16)
        for rank, account, total in rankings
    ]
    assert run("top_accounts_per_branch", ledger) == expected


def test_exposure_excludes_closed_accounts_and_includes_ownerless_accounts(run):
    assert run("risk_tier_exposure", [(11, 7), (13, 5), (14, 2, "Deposit")]) == [
        ("High", "Savings", 1, 1, 0, 0, 0),
        ("Low", "Checking", 1, 1, 1, -7, 7),
        (None, "Savings", 1, 0, 0, 2, 0),
    ]


def test_customer_positions_include_closed_accounts(run):
    assert run("customer_positions") == [
        (1, "Owner A", 2, 1, 8, Decimal("69.96"), datetime(2024, 1, 7, 11), 1),
        (2, "Owner B", 1, 1, 4, 60, hour(12), 2),
    ]


def test_control_totals_account_for_every_row(run):
    assert run("ledger_control_totals") == [
        ("daily_branch_activity", "included", 14, Decimal("265.06"), Decimal("144.94")),
        ("daily_branch_activity", "no_branch", 1, Decimal("0.02"), Decimal("0.02")),
        ("daily_branch_activity", "no_day", 4, 4, -4),
        ("rolling_balances", "included", 12, Decimal("250.08"), Decimal("129.96")),
        ("rolling_balances", "no_account", 4, 4, -4),
        ("rolling_balances", "no_owner", 3, 15, 15),
    ]


def test_tied_and_null_timestamps_cause_balance_mismatches(run):
    assert run("balance_reconciliation") == [
        (11, 4, 1, 10, 1, 70),
        (12, 4, 4, 90, 5, 60),
        (13, 4, 0, 0, None, Decimal("-0.04")),
        (14, 3, 0, 0, None, 15),
    ]


def test_booking_lag_handles_month_boundaries(run):
    txns = [(1, "2024-01-31 23:59", 20240201), (2, "2024-01-05", 20240106)]
    txns += [
        (4, "2025-01-01", 20240101),
        (8, None, 20240101),
        (16, "2024-02-28", 20240230),
    ]
    assert run(
        "booking_lag", [(11, amount, "Fee", ts, 1, day) for amount, ts, day in txns]
    ) == [
        (1, -366, 1, 4, 4),
        (1, 1, 2, 3, 1),
        (1, None, 2, 24, 0),
    ]


def test_booking_on_account_opening_date_is_not_a_conflict(run):
    opened_date = date(2024, 1, 6)
    accounts = [
        (12, 2, "Savings", None, opened_date),
        (13, 1, "Credit", False, OPENED_DATE),
    ]
    assert run("account_status_conflicts", tables={schema.ACCOUNTS: accounts}) == [
        (12, "before_opening", opened_date, 1, 90),
        (13, "closed_with_balance", OPENED_DATE, 4, Decimal("-0.04")),
    ]


def test_sample_selects_rows_whose_running_total_reaches_a_sampling_point(run):
    ledger = [(11, amount) for amount in ("24999.99", "0.01", 0, -60_000, "14999.99")]
    assert run("monetary_unit_sample", ledger) == [
        ("t000002", 11, Decimal("0.01"), 25_000, 1),
        ("t000004", 11, -60_000, 85_000, 2),
    ]


def test_risk_tier_history_adds_version_only_on_tier_change(run):
    tiers = enumerate(["Low", None, None, "High"])
    staged = [
        (line, "Owner A", "a@mail.example", tier, RECEIVED_AT) for line, tier in tiers
    ]
    assert run("risk_tier_history", tables={schema.STAGED_CUSTOMERS: staged}) == [
        (1, 1, "Low", None, RECEIVED_AT, False),
        (1, 2, None, RECEIVED_AT, RECEIVED_AT, False),
        (1, 3, "High", RECEIVED_AT, None, True),
        (2, 1, "High", None, None, True),
    ]


def test_risk_tier_is_effective_from_received_timestamp(run):
    feed = make_transactions(
        [(11, 1, "Fee", RECEIVED_AT - TICK), (11, 2, "Deposit", RECEIVED_AT)]
    )
    assert run("flow_by_tier_at_time", tables={schema.FEED: feed * 2}) == [
        ("Low", "High", 1, 1, 2),
        ("Low", "Low", 1, 1, -1),
    ]


def test_prior_mean_excludes_rows_with_same_timestamp(run):
    txns = [(1, 1), (1, 1), (7, 2), (9, 3), ("9.01", 3)]
    assert run(
        "prior_mean_anomalies", [(11, amount, "Fee", hour(h)) for amount, h in txns]
    ) == [("t000005", 11, hour(3), Decimal("9.01"), 3, 3.0)]


def test_outflow_spike_must_exceed_three_times_four_week_mean(run):
    txns = [
        (28, 1, 20240101),
        (3, 1, 20240129),
        (28, 2, 20240101),
        ("3.01", 2, 20240129),
    ]
    ledger = [
        (11, amount, "Transfer", None, branch, day) for amount, branch, day in txns
    ]
    assert run("branch_outflow_spikes", ledger) == [
        (2, date(2024, 1, 29), Decimal("3.01"), 1.0)
    ]


def test_customer_case_aggregates_alerts_across_accounts(run):
    assert run("customer_case_list") == [
        (1, "Owner A", "Low", 1, 1, 100, Decimal("69.96"), 1)
    ]


def test_backtest_uses_latest_non_null_review_verdict(run):
    verdicts = [(13, False), (13, True), (13, None), (11, False), (12, True)]
    reviews = [
        (i, account, RECEIVED_AT, is_fraud)
        for i, (account, is_fraud) in enumerate(verdicts)
    ]
    no_alerts = [(threshold, 0, 0, 0, 2, None, 0.0) for threshold in (5, 10, 20)]
    anomaly = [(2, 2, 1, 1, 1, 0.5, 0.5), (3, 1, 0, 1, 2, 0.0, 0.0), *no_alerts]
    salami = [(2, 2, 1, 0, 1, 1.0, 0.5), (3, 1, 1, 0, 1, 1.0, 0.5), *no_alerts]
    expected = [("anomaly", *row) for row in anomaly] + [
        ("salami", *row) for row in salami
    ]
    assert run("alert_rule_backtest", tables={schema.REVIEWS: reviews}) == expected


def test_adjacent_fixed_interval_runs_share_boundary_timestamp(run):
    ledger = [(11, 1, "Fee", hour(h)) for h in (0, 1, 2, 2, 3, 5, 7, 9, 12, 15)]
    assert run("clockwork_accounts", ledger) == [
        (11, hour(0), hour(3), 4, 3_600_000_000),
        (11, hour(3), hour(9), 4, 7_200_000_000),
    ]


def test_transfer_matches_only_a_unique_deposit_on_another_account(run):
    ledger = [
        *make_transfer_pair(1, 2, 5, hour(1)),
        *make_transfer_pair(1, 1, 5, hour(2)),
        *make_transfer_pair(1, 2, 5, hour(3)),
    ]
    ledger += [(3, 5, "Deposit", hour(3)), (1, 5, "Transfer", hour(1) + TICK)]
    assert run("match_transfer_legs", ledger) == [
        ("t000001", 1, 5, "matched", "t000002", 2),
        ("t000003", 1, 5, "ambiguous", None, None),
        ("t000005", 1, 5, "ambiguous", None, None),
        ("t000008", 1, 5, "unmatched", None, None),
    ]


def test_salami_collector_requires_four_positive_transfers_below_one(run):
    transfers = [(1, 8, "0.01"), (1, 8, "0.02"), (2, 8, "0.03"), (3, 8, "0.99")]
    transfers += [(1, 9, "0.01"), (1, 9, "0.02"), (2, 9, "0.03"), (3, 9, 1), (3, 9, 0)]
    ledger = [
        leg
        for h, transfer in enumerate(transfers)
        for leg in make_transfer_pair(*transfer, hour(h))
    ]
    assert run("salami_collectors", ledger) == [
        (8, 4, 3, Decimal("1.05"), hour(0), hour(3))
    ]


def test_transfer_networks_are_undirected_and_count_repeated_edges(run):
    edges = [(3, 2, 1), (1, 2, 2), (3, 2, 4), (5, 4, 8), (6, 6, 16)]
    ledger = [leg for edge in edges for leg in make_transfer_pair(*edge, hour(1))]
    expected = [(n, 1, 3, 3, 7) for n in (1, 2, 3)] + [(n, 4, 2, 1, 8) for n in (4, 5)]
    assert run("transfer_networks", ledger) == expected


def test_money_trail_follows_transfers_in_chronological_order(run):
    ledger = [
        (1, 1),
        (1, 1),
        *make_transfer_pair(1, 2, 1, hour(2)),
        *make_transfer_pair(2, 3, 5, hour(2)),
    ]
    ledger += [
        *make_transfer_pair(3, 4, 6, hour(2) - TICK),
        *make_transfer_pair(3, 5, 7, hour(3)),
        *make_transfer_pair(1, 5, 1, hour(9)),
    ]
    expected = [(2, hour(2), True), (3, hour(2), False), (5, hour(3), True)]
    assert run("money_trail", ledger) == expected


def test_half_cents_round_away_from_zero_and_can_overflow(run):
    amounts = ["1.005", "-1.005", "2", "9999999999999.9949", "9999999999999.995"]
    lines = [
        tiny_bank.make_staged_line(i, 1, "new", 11, amount)
        for i, amount in enumerate(amounts)
    ]
    assert run(
        "coerce_money", tables={schema.STAGED_TRANSACTIONS: lines + lines[:1]}
    ) == [
        (0, Decimal("1.01"), "rounded"),
        (1, Decimal("-1.01"), "rounded"),
        (2, 2, "exact"),
        (3, Decimal("9999999999999.99"), "rounded"),
        (4, None, "overflow"),
    ]


def test_defaults_apply_only_to_omitted_columns(run):
    assert run("column_defaults") == [
        ("stg_accounts", "is_active", "as_sent", 2, 1, 1),
        ("stg_accounts", "is_active", "omitted", 2, 2, 0),
        ("stg_customers", "created_at", "as_sent", 3, 3, 0),
        ("stg_customers", "created_at", "omitted", 3, 3, 0),
        ("stg_customers", "risk_tier", "as_sent", 3, 1, 1),
        ("stg_customers", "risk_tier", "omitted", 3, 3, 0),
        ("stg_transactions", "execution_timestamp", "as_sent", 6, 0, 0),
        ("stg_transactions", "execution_timestamp", "omitted", 6, 6, 0),
    ]
