"""Predict whether an account with a non-negative balance will be overdrawn one quarter later."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lead, lit, sqrt

from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.functions.money import signed_amount
from tallyhouse.plans.models.learning import (
    train_probability_model,
    predict_probability,
)
from tallyhouse.plans.reports.statements import get_booked_transactions
from tallyhouse.schema import MONEY_SUM, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

SCORE_AS_OF = date(2026, 6, 30)

# The balance is modeled as a random walk: ``swing`` is its quarterly volatility, and ``headroom``
# is its distance from zero, in units of volatility, after one more quarter of average drift.
FEATURES = {
    "log_balance": "log1p(balance)",
    "cushion": "balance / swing",
    "headroom": "(balance + balance / age) / swing",
    "recent_change": "change / swing",
    "recent_rows": "row_count",
    "rows_per_quarter": "rows_so_far / age",
    "deposit_share": "deposits_so_far / rows_so_far",
}


def _build_quarter_end_snapshots(
    transactions: DataFrame, last_quarter: int
) -> DataFrame:
    """Build quarter-end snapshots from each account's first quarter through ``last_quarter``.

    Quarters are numbered from year 0. Only ``next_balance`` uses data from a later quarter.
    """
    active_quarters = (
        get_booked_transactions(transactions)
        .withColumn("quarter_no", expr("year(full_date) * 4 + quarter(full_date) - 1"))
        .filter(col("quarter_no") <= last_quarter)
        .groupBy("account_id", "quarter_no")
        .agg(
            F.sum(signed_amount()).alias("change"),
            count("*").alias("row_count"),
            count_if(signed_amount() > 0).alias("deposits"),
            expr("double(try_sum(amount * amount)) AS squares"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("quarter_no")
    gap_end = coalesce(lead("quarter_no").over(account_window) - 1, lit(last_quarter))
    dense_quarters = active_quarters.withColumn("until", gap_end).selectExpr(
        "*", "posexplode(sequence(quarter_no, until)) AS (quiet_for, filled_no)"
    )
    metric_cols = ("change", "row_count", "deposits", "squares")
    age = count("*").over(account_window)
    return dense_quarters.selectExpr(
        "account_id",
        "filled_no AS quarter_no",
        *(
            f"if(quiet_for = 0, coalesce({name}, 0), 0) AS {name}"
            for name in metric_cols
        ),
    ).withColumns(
        {
            "age": age,
            "balance": F.sum("change").over(account_window).cast(MONEY_SUM),
            "next_balance": F.sum("change").over(account_window)
            + lead("change").over(account_window),
            "rows_so_far": F.sum("row_count").over(account_window),
            "deposits_so_far": F.sum("deposits").over(account_window),
            "swing": sqrt(F.sum("squares").over(account_window) / age) + 1,
        }
    )


def score_overdraft_risk(
    transactions: DataFrame, as_of: date = SCORE_AS_OF, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score accounts with a non-negative balance at the end of the quarter containing ``as_of``.

    The model is trained on earlier quarter ends, whose labels were all known by then. The actual
    outcome a quarter later is returned as ``became_overdrawn`` and does not leak into the scores.
    """
    as_of_quarter = as_of.year * 4 + (as_of.month - 1) // 3
    eligible = _build_quarter_end_snapshots(transactions, as_of_quarter + 1).filter(
        f"quarter_no <= {as_of_quarter} AND balance >= 0"
    )
    dataset = materialize(
        eligible.selectExpr(
            "account_id",
            "quarter_no",
            "balance",
            "next_balance < 0 AS became_overdrawn",
            *(f"double({formula}) AS {name}" for name, formula in FEATURES.items()),
        )
    )
    training_df = dataset.filter(f"quarter_no < {as_of_quarter}")
    scoring_df = dataset.filter(f"quarter_no = {as_of_quarter}")
    key_cols = ["account_id", "quarter_no"]
    feature_cols = list(FEATURES)
    model = train_probability_model(
        training_df, key_cols, feature_cols, "became_overdrawn", seed
    )
    scored = predict_probability(scoring_df, model, feature_cols, "risk_score")
    return scored.select("account_id", "balance", "became_overdrawn", "risk_score")


def overdraft_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical balances to predict which accounts become overdrawn a quarter later."""
    return score_overdraft_risk(read_table(spark, data_dir, TRANSACTIONS))
