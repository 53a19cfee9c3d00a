"""Model tests: holdout accuracy, no data leakage, and deterministic results."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tallyhouse.plans.detection.casework import get_latest_verdicts
from tallyhouse.plans.models.forecast import backtest_forecast, branch_volume_forecast
from tallyhouse.plans.models.fraud import fraud_account_scores, score_accounts
from tallyhouse.plans.models.outliers import (
    compute_outlier_scores,
    transaction_outlier_scores,
)
from tallyhouse.plans.models.overdrafts import (
    overdraft_risk_scores,
    score_overdraft_risk,
)
from tallyhouse.plans.models.segments import account_segments, cluster_accounts
from tallyhouse.plans.quality.identity import link_records, resolve_customers
from tallyhouse.plans.quality.stored import duplicate_customers
from tallyhouse.schema import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    REVIEWS,
    STAGED_CUSTOMERS,
    TRANSACTIONS,
)
from tallyhouse.sources.tables import read_table, read_tables
from tests.compare import assert_same_table, run_sql
from tests.rows import create_df, movement, values

ACCOUNTS_IN_CREDIT_SQL = """
    SELECT account_id,
        (sum(change) FILTER (date_id <= 20260630))::DECIMAL(25, 2) AS balance,
        sum(change) < 0 AS became_overdrawn
    FROM (
        SELECT *, if(transaction_type = 'Deposit', amount, -amount) AS change FROM fact_transactions
    )
    WHERE account_id IS NOT NULL AND date_id BETWEEN 20240101 AND 20260930
        AND try_strptime(date_id::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY account_id
    HAVING balance >= 0
"""


def compute_roc_auc(labeled_scores: list[tuple[bool, float]]) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    positives, negatives = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


def test_fraud_scores_rank_holdout_accounts(spark, huge, bank, location):
    scores = fraud_account_scores(spark, bank, location)
    ledger, accounts, reviews = read_tables(huge, bank, TRANSACTIONS, ACCOUNTS, REVIEWS)
    rows = values(scores)
    true_labels = dict(values(get_latest_verdicts(reviews)))
    assert [row[0] for row in rows] == values(accounts, "account_id")
    assert all(0 <= score <= 1 for *_, score in rows)
    holdout = [
        (true_labels[key], score)
        for key, label, score in rows
        if label is None and key in true_labels
    ]
    assert compute_roc_auc(holdout) >= 0.85
    assert list(Path(location).glob("fraud-model-*/metadata"))

    training_reviews = reviews.filter("reviewed_at < TIMESTAMP_NTZ '2026-12-01'")
    rerun_scores = score_accounts(
        ledger.repartition(5), accounts, training_reviews, f"{location}/rerun"
    )
    assert values(rerun_scores) == rows


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([False], 0.0), ([True, True], 1.0)]
)
def test_fraud_scores_are_constant_with_insufficient_labels(
    spark, tiny, location, labels, score
):
    reviews = [
        (key, 11 + key, datetime(2026, 10, 1), label)
        for key, label in enumerate(labels)
    ]
    tables = read_tables(spark, tiny, TRANSACTIONS, ACCOUNTS)
    scores = score_accounts(*tables, create_df(spark, REVIEWS, reviews), location)
    assert values(scores, "fraud_score") == [score] * 4


def test_overdraft_scores_predict_next_quarter_without_leakage(spark, bank):
    scores = overdraft_risk_scores(spark, bank)
    assert_same_table(scores.drop("risk_score"), run_sql(ACCOUNTS_IN_CREDIT_SQL, bank))
    assert compute_roc_auc(values(scores, "became_overdrawn", "risk_score")) >= 0.7
    ledger_at_cutoff = (
        read_table(spark, bank, TRANSACTIONS)
        .filter("date_id <= 20260630")
        .repartition(5)
    )
    columns = ("account_id", "risk_score")
    assert values(score_overdraft_risk(ledger_at_cutoff), *columns) == values(
        scores, *columns
    )


def test_overdraft_scores_handle_edge_case_rows(spark, awkward):
    scores = overdraft_risk_scores(spark, awkward)
    assert_same_table(
        scores.drop("risk_score"), run_sql(ACCOUNTS_IN_CREDIT_SQL, awkward)
    )
    assert all(0 <= score <= 1 for score in values(scores, "risk_score"))


def test_segments_are_compact_and_deterministic(spark, bank):
    rows = values(account_segments(spark, bank))
    features = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    points = features / features.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * points.var(
        axis=0
    ).sum() * len(rows)
    assert (
        values(cluster_accounts(read_table(spark, bank, TRANSACTIONS).repartition(5)))
        == rows
    )


@pytest.mark.parametrize(
    "amounts, used", [("", 0), ("333", 1), ("12321", 3), ("1234569", 5)]
)
def test_clustering_handles_few_distinct_accounts(spark, amounts, used):
    ledger = [movement(key, key, amount) for key, amount in enumerate(amounts)]
    rows = set(
        values(
            cluster_accounts(create_df(spark, TRANSACTIONS, ledger)),
            "log_size",
            "segment",
        )
    )
    assert len(rows) == len(set(amounts))
    assert {segment for _, segment in rows} == set(range(used))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, bank):
    forecast = branch_volume_forecast(spark, bank)
    ledger, branches = read_tables(spark, bank, TRANSACTIONS, BRANCHES)
    branch_ids, days, actual, naive, predicted = map(np.array, zip(*values(forecast)))
    assert len(branch_ids) == 28 * branches.count() and predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() < ((naive - actual) ** 2).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.35)

    start = days.min()
    counts = {
        row[:2]: row[2]
        for row in values(ledger.groupBy("branch_id", "date_id").count())
    }
    for branch_id, day, *reported_counts in zip(branch_ids, days, actual, naive):
        baseline_day = start + timedelta((day - start).days % 7 - 7)
        assert reported_counts == [
            counts.get((branch_id, int(f"{dt:%Y%m%d}")), 0)
            for dt in (day, baseline_day)
        ]

    inflated_ledger = ledger.union(ledger.filter(f"date_id >= {start:%Y%m%d}"))
    columns = ("branch_id", "full_date", "forecast_transactions")
    assert values(backtest_forecast(inflated_ledger, branches), *columns) == values(
        forecast, *columns
    )


def test_forecast_uses_full_history(spark):
    date_ids = [20240105, 20250601, 20251230]
    rows = [
        movement(seq, 1, "1", date_id=date_id) for seq, date_id in enumerate(date_ids)
    ]
    old_rows = [movement(seq, 1, "1", date_id=20250105) for seq in range(10, 500)]
    branches = create_df(spark, BRANCHES, [(1, "BR-0001", "North", "Town")])
    forecasts = (
        backtest_forecast(create_df(spark, TRANSACTIONS, ledger), branches)
        for ledger in (rows, rows + old_rows)
    )
    base_total, total_with_old_rows = (
        sum(values(forecast, "forecast_transactions")) for forecast in forecasts
    )
    assert total_with_old_rows > base_total + 1


def test_long_names_are_compared_without_truncation(spark):
    # The names and emails are made up for the test.
    name = "".join(random.Random(2).choices("abcdefgh", k=6000))
    timestamp = datetime(2026, 10, 1)
    staged = [
        (1, name, "long@mail.example", None, timestamp),
        (2, name[:4000] + name[4001:], "lomg@mail.example", None, timestamp),
        (3, name[:-3] + "xyz", "lonk@mail.example", None, timestamp),
    ]
    linked = link_records(
        create_df(spark, CUSTOMERS, []), create_df(spark, STAGED_CUSTOMERS, staged)
    )
    assert values(linked, "record_id", "person_records") == [(1, 2), (2, 2), (3, 1)]


def test_injected_outliers_of_each_type_rank_highest(spark):
    rng = random.Random(3)
    start = datetime(2025, 1, 1, 9)
    morning_times = [start + timedelta(day, rng.randrange(9_000)) for day in range(200)]
    inliers = [
        movement(seq, 1, rng.randrange(40, 60), at=ts)
        for seq, ts in enumerate(morning_times)
    ]
    history_end = start + timedelta(days=200)
    outliers = {
        "amount": movement(900, 1, 90_000, at=history_end),
        "branch": movement(901, 1, 50, at=history_end + timedelta(days=1), branch=2),
        "hour": movement(902, 1, 50, at=history_end + timedelta(days=2, hours=18)),
        "pace": movement(903, 1, 50, at=inliers[50][6] + timedelta(seconds=1)),
    }
    ledger = create_df(spark, TRANSACTIONS, inliers + list(outliers.values()))
    ranked = compute_outlier_scores(ledger, create_df(spark, ACCOUNTS, [])).orderBy(
        desc("outlier_score")
    )
    actual = {row.main_reason: row.transaction_id for row in ranked.take(4)}
    assert actual == {reason: row[0] for reason, row in outliers.items()}


def test_every_edge_case_transaction_gets_a_finite_outlier_score(huge, awkward):
    scores = values(
        transaction_outlier_scores(huge, awkward), "transaction_id", "outlier_score"
    )
    ledger = read_table(huge, awkward, TRANSACTIONS)
    assert [transaction_id for transaction_id, _ in scores] == values(
        ledger, "transaction_id"
    )
    assert all(0 <= score < math.inf for _, score in scores)


def test_records_are_linked_by_email_and_fuzzy_match_but_not_by_name_alone(huge):
    # These people are made up for the test. Each inner list is one person.
    people = [
        [
            ("Mara Voss", "mara.voss@mail.example"),
            ("Someone Else", " MARA.VOSS@mail.example"),
            ("VÖSS, Mára", "mara.vos@mail.example"),
            ('Mra "Em" Voss', "mraa.vos@mail.example"),
        ],
        [("Mara Voss", "m.voss@other.example")],
        [("Tom Reed", "tom1@mail.example")],
        [("Tom Reed", "tom2@mail.example")],
        [("Ann Lee", "alee@mail.example")],
        [("Bob Lee", "blee@mail.example")],
        [("No Mail", None)],
        [("No Mail", "")],
        [(None, "")],
    ]
    records = [
        (person, *record) for person, group in enumerate(people) for record in group
    ]
    stored = [(70, *records[0][1:], None, None)]
    staged = [
        (line_id, *record[1:], None, None)
        for line_id, record in enumerate(records[1:], start=1)
    ]
    linked = link_records(
        create_df(huge, CUSTOMERS, stored), create_df(huge, STAGED_CUSTOMERS, staged)
    )
    rows = values(
        linked, "source", "record_id", "person_id", "kept_customer_id", "person_records"
    )
    assert [row[2:] for row in rows[:4]] == [("dim_customers:70", 70, 4)] * 4
    assert [row[2:] for row in rows[4:]] == [
        (f"stg_customers:{line_id}", None, 1) for line_id in range(4, len(records))
    ]


def test_linking_covers_every_record_and_all_exact_duplicates(spark, bank):
    linked = resolve_customers(spark, bank)
    inputs = read_tables(spark, bank, CUSTOMERS, STAGED_CUSTOMERS)
    assert linked.count() == sum(df.count() for df in inputs)
    person_ids = dict(
        values(linked.filter("source = 'dim_customers'"), "record_id", "person_id")
    )
    duplicates = values(
        duplicate_customers(spark, bank), "customer_id", "kept_customer_id"
    )
    assert duplicates and all(
        person_ids[customer_id] == person_ids[survivor_id]
        for customer_id, survivor_id in duplicates
    )
