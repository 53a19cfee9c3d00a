"""Forecast daily transaction counts per branch, backtested on the ledger's final weeks.

The forecast is the branch's exponentially weighted mean multiplied by a factor for each seasonal
effect. Each factor is the ratio of observed counts to those expected from the preceding steps,
shrunk towards 1 when data is sparse. Small branches therefore follow the bank-wide seasonality,
while large ones follow their own.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofmonth,
    explode,
    expr,
    lit,
    try_divide,
    weekday,
    when,
)

from tallyhouse.functions.dates import CALENDAR, Calendar
from tallyhouse.plans.reports.branches import enrich_partial_flows
from tallyhouse.schema import BRANCHES, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_tables

HALF_LIFE_DAYS = 56
# Pseudocount added to both observed and expected counts to shrink each factor towards 1.
PRIOR_TRANSACTIONS = 50
SEASONAL_EFFECT_KEYS = (
    ["weekday"],
    ["day_of_month"],
    ["branch_id", "weekday"],
    ["branch_id", "day_of_month"],
)


def backtest_forecast(
    transactions: DataFrame, branches: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Hold out the ledger's last ``horizon_days`` and forecast them using only earlier data.

    Each row includes the actual count and a seasonal naive baseline: the count on the same weekday
    in the last week before the holdout period.
    """
    daily_counts = materialize(
        enrich_partial_flows(transactions, branches)
        .groupBy("branch_id", "full_date")
        .agg(F.sum("total_transactions").alias("actual"))
    )
    first_day, last_day = daily_counts.agg(
        F.min("full_date"), F.max("full_date")
    ).first()
    if last_day is None:
        branches = branches.filter("false")
        first_day = CALENDAR.first
        last_day = CALENDAR.last
    holdout_start = last_day - timedelta(days=horizon_days - 1)
    calendar = Calendar(min(first_day, holdout_start - timedelta(days=7)), last_day)

    day = col("full_date")
    actual = col("actual")
    weight = col("weight")
    age_days = datediff(lit(holdout_start), day)
    decay = when(
        (age_days > 0) & (day >= first_day), F.pow(0.5, age_days / HALF_LIFE_DAYS)
    ).otherwise(0)
    daily_df = (
        branches.select("branch_id", explode(calendar.days()).alias("full_date"))
        .join(daily_counts, ["branch_id", "full_date"], "left")
        .fillna(0)
        .withColumns({"weekday": weekday(day), "day_of_month": dayofmonth(day)})
        .withColumn("weight", decay)
    )
    branch_window = Window.partitionBy("branch_id")
    level = try_divide(
        F.sum(weight * actual).over(branch_window), F.sum(weight).over(branch_window)
    )
    daily_df = materialize(daily_df.withColumn("expected", coalesce(level, lit(0.0))))
    observed, expected = (
        F.sum(weight * col(name)) + PRIOR_TRANSACTIONS
        for name in ("actual", "expected")
    )
    for effect_keys in SEASONAL_EFFECT_KEYS:
        factors = materialize(
            daily_df.groupBy(effect_keys).agg((observed / expected).alias("factor"))
        )
        daily_df = daily_df.join(factors, effect_keys).withColumn(
            "expected", expr("expected * factor")
        )
        daily_df = daily_df.drop("factor")

    last_week_count = F.max(when(age_days.between(1, 7), actual))
    return daily_df.select(
        "branch_id",
        "full_date",
        actual.alias("actual_transactions"),
        last_week_count.over(Window.partitionBy("branch_id", "weekday")).alias(
            "naive_transactions"
        ),
        F.round("expected", 4).alias("forecast_transactions"),
    ).filter(day >= holdout_start)


def branch_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each branch's daily transaction count for the ledger's last four weeks."""
    return backtest_forecast(*read_tables(spark, data_dir, TRANSACTIONS, BRANCHES))
