"""Combine the salami and anomaly rules into a case list, and backtest them against reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
)

from tallyhouse.functions.money import money_sum, safe_divide
from tallyhouse.operators.ordered import with_row_numbers
from tallyhouse.operators.star import compute_account_statistics
from tallyhouse.plans.detection.anomalies import find_anomalous_rows, is_anomaly
from tallyhouse.plans.detection.salami import has_repeated_constant_amount
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, REVIEWS, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_tables


def rank_customer_cases(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank customers with alerts by number of salami accounts, then by total anomaly amount."""
    account_stats = materialize(compute_account_statistics(transactions))
    anomalous_accounts = account_stats.filter(is_anomaly(amount="highest_amount"))
    anomaly_totals = (
        find_anomalous_rows(
            transactions.select("transaction_id", "account_id", "amount"),
            anomalous_accounts.select("account_id", "amount_sum", "row_count"),
        )
        .groupBy("account_id")
        .agg(count("*").alias("anomalies"), F.sum("amount").alias("anomaly_amount"))
    )
    customer_alerts = (
        account_stats.join(anomaly_totals, "account_id", "left")
        .join(accounts, "account_id")
        .groupBy("customer_id")
        .agg(
            count_if(has_repeated_constant_amount()).alias("salami_accounts"),
            expr("coalesce(sum(anomalies), 0) AS anomalies"),
            money_sum("anomaly_amount").alias("anomaly_amount"),
            money_sum("balance").alias("total_balance"),
        )
        .filter("salami_accounts > 0 OR anomalies > 0")
    )
    cases = customers.select("customer_id", "full_name", "risk_tier").join(
        customer_alerts, "customer_id"
    )
    priority_order = [-col("salami_accounts"), -col("anomaly_amount"), "customer_id"]
    return with_row_numbers(materialize(cases), priority_order, "priority")


def customer_case_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both alert rules and account balances into a ranked list of customer cases."""
    return rank_customer_cases(
        *read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS, CUSTOMERS)
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``(account_id, is_fraud)`` from each account's latest review that has a verdict."""
    latest_verdict = max_by("is_fraud", struct("reviewed_at", "review_id"))
    return (
        reviews.filter("is_fraud IS NOT NULL")
        .groupBy("account_id")
        .agg(latest_verdict.alias("is_fraud"))
    )


def evaluate_rules(
    transactions: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[int] = (2, 3, 5, 10, 20),
) -> DataFrame:
    """Compute the precision and recall of each rule at each threshold.

    An account has an anomaly if and only if its maximum amount is anomalous, so a single
    aggregation of the ledger covers every rule and threshold.
    """
    is_fraud = col("is_fraud")

    def build_prediction(rule: str, threshold: int, is_flagged: Column) -> Column:
        return struct(
            lit(rule).alias("rule"),
            lit(threshold).alias("threshold"),
            coalesce(is_flagged, lit(False)).alias("flagged"),
        )

    predictions = array(
        *(
            build_prediction(
                "salami", threshold, has_repeated_constant_amount(threshold)
            )
            for threshold in thresholds
        ),
        *(
            build_prediction(
                "anomaly", threshold, is_anomaly(threshold, "highest_amount")
            )
            for threshold in thresholds
        ),
    )
    accounts = compute_account_statistics(
        transactions.filter("account_id IS NOT NULL")
    ).join(get_latest_verdicts(reviews), "account_id", "full")
    # An all-null row affects no counts, but keeps every rule and threshold in the result when
    # there are no accounts.
    null_row = transactions.sparkSession.sql("SELECT bigint(NULL) AS account_id")
    is_flagged = col("flagged")
    true_positives = col("true_positives")
    return (
        accounts.unionByName(null_row, allowMissingColumns=True)
        .select(is_fraud, inline(predictions))
        .groupBy("rule", "threshold")
        .agg(
            count_if(is_flagged).alias("flagged_accounts"),
            count_if(is_flagged & is_fraud).alias("true_positives"),
            count_if(is_flagged & ~is_fraud).alias("false_positives"),
            count_if(~is_flagged & is_fraud).alias("false_negatives"),
        )
        .withColumns(
            {
                "precision": safe_divide(
                    true_positives, true_positives + col("false_positives")
                ),
                "recall": safe_divide(
                    true_positives, true_positives + col("false_negatives")
                ),
            }
        )
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both alert rules against analyst verdicts at several thresholds."""
    return evaluate_rules(*read_tables(spark, data_dir, TRANSACTIONS, REVIEWS))
