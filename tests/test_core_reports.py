"""Check the four core reports and post-transaction balances against hand-computed values."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.plans.detection.anomalies import (
    above_account_mean,
    transaction_anomalies,
)
from tallyhouse.plans.detection.salami import (
    INPUT_ALERT_VIEW,
    compute_amount_dispersion,
    find_constant_amount_accounts,
    salami_slicing_alerts,
)
from tallyhouse.plans.reports.balances import (
    post_transaction_balances,
    rolling_balances,
)
from tallyhouse.plans.reports.branches import BRANCH_ACTIVITY, daily_branch_activity
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.warehouse import Warehouse
from tests.rows import create_df, movement, values, write_tables


def parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(number) for number in text.split()]


def test_fee_reduces_net_flow_but_is_excluded_from_outflow(spark, tiny):
    assert values(daily_branch_activity(spark, tiny)) == [
        (date(2024, 1, 5), "BR-0001", "North", 4, *parse_decimals("100 20 70")),
        (date(2024, 1, 5), "BR-0002", "South", 1, *parse_decimals("90 0 90")),
        (date(2024, 1, 6), "BR-0001", "North", 3, *parse_decimals("0 0.06 -0.06")),
        (date(2024, 1, 6), "BR-0002", "South", 6, *parse_decimals("15 30 -15")),
    ]


def test_exactly_three_times_mean_is_not_flagged(spark, tiny):
    anomalies_df = transaction_anomalies(spark, tiny)
    assert values(
        anomalies_df, "transaction_id", "full_name", "avg_transaction_size"
    ) == [("t000001", "Owner A", 32.5)]


def test_anomaly_threshold_uses_unrounded_mean(spark, tiny):
    amounts = ["3.00"] + ["0.99"] * 201 + ["1.00"] * 29_799
    rows = [movement(seq, 11, amount) for seq, amount in enumerate(amounts)]
    ledger_df = create_df(spark, TRANSACTIONS, rows)
    dimensions = read_tables(spark, tiny, ACCOUNTS, CUSTOMERS)
    assert values(above_account_mean(ledger_df, *dimensions), "amount") == [
        Decimal("3.00")
    ]
    with pytest.raises(TypeError):
        above_account_mean(ledger_df, *dimensions, factor=2.5)


def test_post_transaction_balances_update_per_row(spark, tiny):
    rows = values(
        post_transaction_balances(spark, tiny), "seq", "post_transaction_balance"
    )
    assert [balance for _, balance in rows] == parse_decimals(
        "100 90 80 70  90 80 70 60  -0.02 -0.04 -0.06 -0.04  5 10 15  -1 -2 -3 -4"
    )


def test_rolling_balances_group_tied_timestamps_and_sort_nulls_last(spark, tiny):
    columns = ("account_id", "execution_timestamp", "calculated_rolling_balance")
    assert [
        balance for *_, balance in values(rolling_balances(spark, tiny), *columns)
    ] == parse_decimals("90 90 80 70  -10 -20 -30 60  -0.02 -0.04 -0.06 -0.04")


def test_alerts_are_independent_of_partitioning(spark):
    account_id = pmod(xxhash64("id"), lit(2_000)) + 1
    ledger_df = spark.range(0, 200_000, 1, 7).select(
        account_id.alias("account_id"),
        (account_id / 100).cast("decimal(15,2)").alias("amount"),
    )
    assert find_constant_amount_accounts(ledger_df).count() == 2_000
    assert set(values(compute_amount_dispersion(ledger_df), "amount_variance")) == {0.0}


def test_alerts_are_sorted_by_transaction_count_descending(spark):
    accounts = [1] * 4 + [2] * 6 + [3] * 4 + [4] * 3
    ledger_df = create_df(
        spark, TRANSACTIONS, [movement(*row, "1") for row in enumerate(accounts)]
    )
    assert [
        alert.account_id for alert in find_constant_amount_accounts(ledger_df).collect()
    ] == [2, 1, 3]


def test_dispersion_is_null_for_single_row(spark):
    ledger_df = create_df(spark, TRANSACTIONS, [movement(1, 1, "7")])
    assert values(compute_amount_dispersion(ledger_df)) == [(1, 1, 7.0, None)]


def test_view_reflects_new_rows_while_snapshot_requires_refresh(spark, tiny, location):
    assert values(salami_slicing_alerts(spark, tiny)) == [(13, 4, 0.0)]
    snapshot = values(daily_branch_activity(spark, tiny, location))

    write_tables(
        Path(tiny), {TRANSACTIONS: [movement(20, 14, "5", date_id=20240301)]}, files=1
    )

    assert values(spark.table(INPUT_ALERT_VIEW), "account_id") == [13, 14]
    assert values(Warehouse(spark, location).read(BRANCH_ACTIVITY)) == snapshot
    daily_branch_activity(spark, tiny, location)
    assert Warehouse(spark, location).read(BRANCH_ACTIVITY).count() == len(snapshot) + 1


def test_derived_dates_match_calendar_table(spark):
    candidates_df = spark.range(20230000, 20280000).selectExpr("int(id) AS date_id")
    days = values(CALENDAR.table(spark))
    assert values(CALENDAR.booked(candidates_df)) == [day[:2] for day in days]
    assert (
        20240229,
        date(2024, 2, 29),
        2024,
        1,
        2,
        "February",
        "Thursday",
        False,
    ) in days
    assert (len(days), sum(day[-1] for day in days)) == (1_096, 312)
