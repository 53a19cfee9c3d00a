"""Check that approximate aggregates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.plans.quality.stored import approx_ledger_profile
from tallyhouse.plans.reports.estimates import (
    QUANTILES,
    approx_active_accounts,
    approx_amount_quantiles,
    approx_frequent_amounts,
)
from tallyhouse.schema import ACCOUNTS, FEED, TRANSACTIONS
from tallyhouse.sources.tables import read_table
from tests.rows import values


@pytest.fixture(params=["bank", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_accounts_are_counted_once_per_grouping(spark, data_dir):
    days = set(values(CALENDAR.table(spark), "date_id"))
    groups = defaultdict(list)
    ledger_df = read_table(spark, data_dir, TRANSACTIONS)
    for account, branch, day in values(ledger_df, "account_id", "branch_id", "date_id"):
        if None not in (account, branch) and day in days:
            for key in (
                (branch, day // 100),
                (branch, None),
                (None, day // 100),
                (None, None),
            ):
                groups[key].append(account)
    estimates = values(approx_active_accounts(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(groups.keys())
    for branch, month, row_count, account_count in estimates:
        assert row_count == len(groups[branch, month])
        assert account_count == pytest.approx(
            len(set(groups[branch, month])), rel=0.05, abs=2
        )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    account_types = dict(
        values(read_table(spark, data_dir, ACCOUNTS), "account_id", "account_type")
    )
    ledger_df = read_table(spark, data_dir, TRANSACTIONS)
    groups = defaultdict(list)
    for amount, account, txn_type in values(
        ledger_df, "amount", "account_id", "transaction_type"
    ):
        groups[account_types.get(account), txn_type].append(amount)
    estimates = values(approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for account_type, txn_type, count, *quantiles in estimates:
        amounts = groups[account_type, txn_type]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip(QUANTILES.values(), quantiles):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.0005 * count + 1
            )


def test_finds_all_frequent_amounts(spark, data_dir):
    counts = Counter(values(read_table(spark, data_dir, TRANSACTIONS), "amount"))
    total = counts.total()
    expected = {
        amount: count for amount, count in counts.items() if count > 0.002 * total
    }
    assert dict(values(approx_frequent_amounts(spark, data_dir))) == expected


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, data_dir):
    profile = {
        row[:2]: row[2:] for row in values(approx_ledger_profile(spark, data_dir))
    }
    assert len(profile) == 16
    for table in (TRANSACTIONS, FEED):
        for name, column in (
            read_table(spark, data_dir, table).toArrow().to_pydict().items()
        ):
            distinct_count = pytest.approx(len(set(column) - {None}), rel=0.05)
            assert profile[table.name, name] == (
                len(column),
                column.count(None),
                distinct_count,
            )
