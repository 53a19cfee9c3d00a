"""Account balances by booking date, month and quarter.

The ledger is pre-aggregated to one row per account and day or month, so a window partition holds
at most one row per calendar day regardless of transaction volume. Inactive periods are
forward-filled by extending each row up to the next one, which avoids a join with the calendar.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    quarter,
    trunc,
    when,
    year,
)

from tallyhouse.functions.dates import CALENDAR, Calendar
from tallyhouse.functions.money import (
    deposit_amount,
    is_deposit,
    money_sum,
    coalesce_zero,
    signed_amount,
)
from tallyhouse.schema import MONEY_SUM, TRANSACTIONS
from tallyhouse.sources.tables import read_table


def get_booked_transactions(
    transactions: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the rows with an account ID and a booking date, adding that date as ``full_date``."""
    return calendar.booked(transactions.filter("account_id IS NOT NULL"))


def _max_booking_date(booked: DataFrame) -> Column:
    return lit(booked.agg(F.max("full_date")).first()[0]).cast("date")


def build_monthly_statements(
    transactions: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build each account's monthly statements, from its first active month to the ledger's last."""
    booked = get_booked_transactions(transactions, calendar)
    monthly_totals = booked.groupBy(
        "account_id", trunc("full_date", "month").alias("active_month")
    ).agg(
        count("*").alias("row_count"),
        money_sum(deposit_amount()).alias("credits"),
        money_sum(when(~is_deposit(), col("amount"))).alias("debits"),
    )
    account_window = Window.partitionBy("account_id").orderBy("active_month")
    fill_end_month = add_months(lead("active_month").over(account_window), -1)
    balance_intervals = monthly_totals.withColumns(
        {
            "closing": F.sum(expr("credits - debits")).over(account_window),
            "until": coalesce(
                fill_end_month, trunc(_max_booking_date(booked), "month")
            ),
        }
    )

    def zero_if_inactive(value_expr: str, data_type: str = MONEY_SUM) -> Column:
        return coalesce_zero(
            expr(f"CASE WHEN month_start = active_month THEN {value_expr} END"),
            data_type,
        )

    return balance_intervals.withColumn(
        "month_start", expr("explode(sequence(active_month, until, INTERVAL 1 MONTH))")
    ).select(
        "account_id",
        "month_start",
        zero_if_inactive("row_count", "bigint").alias("total_transactions"),
        (col("closing") - zero_if_inactive("credits - debits"))
        .cast(MONEY_SUM)
        .alias("opening_balance"),
        zero_if_inactive("credits").alias("credits"),
        zero_if_inactive("debits").alias("debits"),
        col("closing").cast(MONEY_SUM).alias("closing_balance"),
    )


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce monthly statements for every account, including months with no activity."""
    return build_monthly_statements(read_table(spark, data_dir, TRANSACTIONS))


def summarize_quarterly_balances(
    transactions: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Summarize end-of-day balances per account and quarter, through the ledger's last quarter.

    Every day of a quarter is included. The balance is 0 before the account's first transaction.
    """
    booked = get_booked_transactions(transactions, calendar)
    daily_totals = booked.groupBy("account_id", "full_date").agg(
        F.sum(signed_amount()).alias("change")
    )
    account_window = Window.partitionBy("account_id").orderBy("full_date")
    end_date_exclusive = add_months(trunc(_max_booking_date(booked), "quarter"), 3)
    balance_intervals = daily_totals.select(
        "account_id",
        F.sum("change").over(account_window).cast(MONEY_SUM).alias("balance"),
        col("full_date").alias("since"),
        coalesce(lead("full_date").over(account_window), end_date_exclusive).alias(
            "until"
        ),
    )
    quarters_expr = "sequence(trunc(since, 'quarter'), trunc(until - 1, 'quarter'), INTERVAL 3 MONTH)"
    next_quarter = add_months("quarter_start", 3)
    overlap_days = datediff(
        least("until", next_quarter), greatest("since", "quarter_start")
    )
    quarterly_totals = (
        balance_intervals.withColumn("quarter_start", explode(expr(quarters_expr)))
        .withColumn("days", overlap_days)
        .groupBy("account_id", "quarter_start")
        .agg(
            expr("sum(balance * days) AS balance_days"),
            expr("sum(days) AS days_since_first"),
            expr("min(balance) AS lowest"),
            expr("int(sum(if(balance < 0, days, 0))) AS days_overdrawn"),
        )
    )
    days_in_quarter = datediff(next_quarter, "quarter_start")
    initial_zero_balance = when(col("days_since_first") < days_in_quarter, 0)
    return quarterly_totals.select(
        "account_id",
        year("quarter_start").alias("year"),
        quarter("quarter_start").alias("quarter"),
        (col("balance_days").cast("double") / days_in_quarter).alias("average_balance"),
        least("lowest", initial_zero_balance).alias("lowest_balance"),
        "days_overdrawn",
    )


def average_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and minimum daily balances per account and quarter, for interest and fees."""
    return summarize_quarterly_balances(read_table(spark, data_dir, TRANSACTIONS))
