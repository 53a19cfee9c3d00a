"""Ledger-wide estimates computed with sketches and map-side partial aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tallyhouse.functions.dates import CALENDAR, Calendar, month_key
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import sketch_merge_salt, get_shuffle_task_count
from tallyhouse.schema import ACCOUNTS, MONEY, TRANSACTIONS, Table
from tallyhouse.sources.tables import read_table, read_tables, union_all
from tallyhouse.sources.warehouse import store_snapshot

# A HyperLogLog sketch with 2 ** 14 buckets takes up to 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

ACCOUNT_SKETCHES = Table.plain(
    "active_account_sketches",
    branch_id="bigint",
    month_id="int",
    total_transactions="bigint",
    accounts="binary",
)


def build_account_sketches(
    transactions: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the row count and a mergeable HLL sketch of account IDs per branch and month."""
    valid_rows = transactions.filter("account_id IS NOT NULL AND branch_id IS NOT NULL")
    return (
        calendar.booked(valid_rows)
        .select(
            "*",
            month_key(col("full_date")).alias("month_id"),
            sketch_merge_salt(valid_rows.sparkSession),
        )
        .groupBy("branch_id", "month_id", "lane")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("account_id", SKETCH_BITS).alias("part"),
        )
        .groupBy("branch_id", "month_id")
        .agg(
            F.sum("rows").alias("total_transactions"),
            hll_union_agg("part").alias("accounts"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per branch and month, with subtotals and a grand total."""
    aggregations = [
        coalesce_zero(F.sum("total_transactions"), "bigint").alias(
            "total_transactions"
        ),
        hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
    ]
    keys = ["branch_id", "month_id"]
    grouped_totals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *aggregations
    )
    return union_all([grouped_totals, sketches.agg(*aggregations)])


def approx_active_accounts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store active account sketches per branch and month, and roll them up into estimates."""
    sketches = build_account_sketches(read_table(spark, data_dir, TRANSACTIONS))
    return estimate_active_accounts(
        store_snapshot(sketches, ACCOUNT_SKETCHES, location)
    )


def estimate_amount_quantiles(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Estimate amount ``QUANTILES`` per account and transaction type, without interpolation."""
    amounts = transactions.selectExpr(
        "transaction_id",
        "account_id",
        "transaction_type",
        "bigint(amount * 100) AS cents",
    )
    estimates = percentile_approx("cents", list(QUANTILES.values()), QUANTILE_ACCURACY)
    enriched = lookup_join(
        amounts, accounts.select("account_id", "account_type"), "account_id", "left"
    )
    # Quantile summaries cannot be merged in two stages, so first repartition only the required
    # columns into fewer tasks.
    return (
        enriched.select("account_type", "transaction_type", "cents")
        .repartition(get_shuffle_task_count(enriched.sparkSession))
        .groupBy("account_type", "transaction_type")
        .agg(count("*").alias("total_transactions"), estimates.alias("cents"))
        .withColumns(
            {
                name: expr(f"CAST(cents[{index}] * 0.01 AS {MONEY})")
                for index, name in enumerate(QUANTILES)
            }
        )
        .drop("cents")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail amounts per account and transaction type, for setting limits."""
    return estimate_amount_quantiles(
        *read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    )


def find_frequent_amounts(
    transactions: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return the amounts that occur in more than ``1 / support_denominator`` of all rows.

    Amounts have low cardinality, so map-side partial aggregation is effective. No sketch is
    needed, and the counts are exact.
    """
    counts = transactions.groupBy("amount").agg(
        count("*").alias("estimated_transactions")
    )
    total_count = transactions.select(count("*")).scalar()
    return counts.filter(
        col("estimated_transactions") * support_denominator > total_count
    )


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent amounts, which can reveal salami slicing across many accounts."""
    return find_frequent_amounts(read_table(spark, data_dir, TRANSACTIONS))
