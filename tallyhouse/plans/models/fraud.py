"""Account fraud scoring, using analyst verdicts as training labels."""

from datetime import date, timedelta

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, hour, struct

from tallyhouse.functions.dates import interval
from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.functions.money import is_deposit, is_outflow
from tallyhouse.operators.balances import ARRIVAL_ORDER
from tallyhouse.operators.measures import lead_value, lag_value
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.detection.casework import get_latest_verdicts
from tallyhouse.plans.models.learning import (
    train_probability_model,
    predict_probability,
)
from tallyhouse.schema import ACCOUNT_TYPES, ACCOUNTS, REVIEWS, TRANSACTIONS, TRANSFER
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, get_scratch_dir
from tallyhouse.sources.tables import read_tables

TRAINING_CUTOFF_DATE = date(2026, 12, 1)


def build_account_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``account_id`` and numeric features for every account. Activity features default to 0.

    Each fraud indicator yields a count and a share of the account's transactions. All features use
    exact counts and sums, so they do not depend on how the ledger is partitioned.
    """
    df = transactions.filter("account_id IS NOT NULL")
    event_time = col("execution_timestamp")
    amount = col("amount")
    outflow = is_outflow()
    lag_lead_df = OrderedGroups(df, ["account_id"], [event_time, *ARRIVAL_ORDER]).scan(
        df,
        before=lag_value(
            struct(event_time.alias("at"), amount, is_deposit().alias("was_deposit"))
        ),
        after=lead_value(struct(event_time.alias("at"))),
    )
    gap = event_time - col("before.at")
    same_amount = amount == col("before.amount")
    indicators = {
        "deposit": is_deposit(),
        "transfer": col("transaction_type") == TRANSFER,
        "night": hour(event_time) < 6,
        "tiny_outflow": outflow & (amount > 0) & (amount < 1),
        "repeat": same_amount,
        "burst": outflow & (gap <= interval(timedelta(minutes=10))),
        "clockwork": (event_time > col("before.at"))
        & (col("after.at") - event_time == gap),
        "awakening": outflow & (gap >= interval(timedelta(days=180))),
        "pass_through": outflow
        & same_amount
        & col("before.was_deposit")
        & (gap <= interval(timedelta(hours=1))),
    }
    activity_df = lag_lead_df.groupBy("account_id").agg(
        count("*").alias("row_count"),
        expr("double(avg(abs(amount))) AS mean_size"),
        expr("double(max(abs(amount))) AS largest_size"),
        *(count_if(condition).alias(name) for name, condition in indicators.items()),
    )
    shares = {f"{name}_share": expr(f"{name} / row_count") for name in indicators}
    attributes_df = accounts.select(
        "account_id",
        expr("int(is_active IS false) AS is_closed"),
        *(
            expr(f"int(account_type = '{account_type}') AS is_{account_type.lower()}")
            for account_type in ACCOUNT_TYPES
        ),
    )
    return attributes_df.join(
        activity_df.withColumns(shares), "account_id", "left"
    ).fillna(0)


def score_accounts(
    transactions: DataFrame,
    accounts: DataFrame,
    reviews: DataFrame,
    model_path: str,
    train_before: date = TRAINING_CUTOFF_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on verdicts before ``train_before``, save the model, and reload it to score accounts."""
    labels_df = get_latest_verdicts(
        reviews.filter(col("reviewed_at").cast("date") < train_before)
    )
    features_df = build_account_features(transactions, accounts)
    feature_columns = features_df.drop("account_id").columns
    labelled_df = materialize(features_df.join(labels_df, "account_id", "left"))
    training_df = labelled_df.filter("is_fraud IS NOT NULL")
    model = train_probability_model(
        training_df, ["account_id"], feature_columns, "is_fraud", seed
    )
    if model is not None:
        model.save(model_path)
        model = RandomForestRegressionModel.load(model_path)
    scored_df = predict_probability(labelled_df, model, feature_columns, "fraud_score")
    return scored_df.selectExpr(
        "account_id", "is_fraud AS training_label", "fraud_score"
    )


def fraud_account_scores(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score every account from 0 to 1 by its similarity to confirmed fraudulent accounts.

    The model is saved to a new directory under ``location``.
    """
    model_path = (
        f"{location or get_scratch_dir(spark)}/{files.unique_name('fraud-model')}"
    )
    tables = read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS, REVIEWS)
    return score_accounts(*tables, model_path)
