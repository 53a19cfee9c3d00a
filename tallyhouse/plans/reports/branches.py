"""Cash flow by branch and business day.

The reports pre-aggregate the ledger to a few rows per branch and day, using map-side aggregation.
Join and window inputs therefore scale with the number of branches rather than the ledger size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    quarter,
    row_number,
    year,
)

from tallyhouse.functions.dates import CALENDAR, Calendar, is_weekend
from tallyhouse.functions.money import (
    deposit_amount,
    is_outflow,
    money_sum,
    coalesce_zero,
    outflow_amount,
    safe_divide,
    signed_amount,
)
from tallyhouse.schema import BRANCHES, DATES, MONEY_SUM, TRANSACTIONS, Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshots import MaterializedReport
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import store_snapshot

BRANCH_ACTIVITY = Table.plain(
    "mvw_daily_branch_activity",
    full_date="date",
    branch_code="string",
    region="string",
    total_transactions="bigint",
    total_deposits=MONEY_SUM,
    total_outflows=MONEY_SUM,
    net_daily_flow=MONEY_SUM,
)
ACTIVITY_KEY = ("full_date", "branch_code", "region")


def compute_partial_flows(transactions: DataFrame) -> DataFrame:
    """Compute partial flow aggregates per ``branch_id``, ``date_id`` and transaction type.

    Net flow subtracts all non-deposit types, including fees, so it may differ from deposits minus
    outflows. Grouping by type needs one decimal sum per row instead of three, halving the cost.
    """
    totals_by_type = transactions.groupBy(
        "branch_id", "date_id", "transaction_type"
    ).agg(count("*").alias("total_transactions"), F.sum("amount").alias("amount"))
    return totals_by_type.withColumns(
        {
            "total_deposits": deposit_amount(),
            "total_outflows": outflow_amount(),
            "net_daily_flow": signed_amount(),
        }
    )


def flow_aggregations() -> list[Column]:
    """Return the aggregate expressions that sum the daily branch report's metrics."""
    amount_cols = ("total_deposits", "total_outflows", "net_daily_flow")
    transaction_count = F.sum("total_transactions").alias("total_transactions")
    return [transaction_count, *(money_sum(name).alias(name) for name in amount_cols)]


def _join_partial_flows(
    transactions: DataFrame, branches: DataFrame, dates: DataFrame
) -> DataFrame:
    """Join partial flows to branches and dates. Pre-aggregation avoids hot keys in both joins."""
    return (
        compute_partial_flows(transactions)
        .join(branches, "branch_id")
        .join(dates, "date_id")
    )


def enrich_partial_flows(
    transactions: DataFrame, branches: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Inner join the output of ``compute_partial_flows`` to the branch and date dimensions."""
    dates = calendar.table(transactions.sparkSession)
    return _join_partial_flows(transactions, branches, dates)


def build_dense_daily_flows(
    transactions: DataFrame, branches: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return flows for every branch and calendar day, zero-filling days without transactions."""
    join_keys = ["branch_id", "full_date"]
    flows = (
        calendar.booked(compute_partial_flows(transactions))
        .groupBy(join_keys)
        .agg(*flow_aggregations())
    )
    date_spine = branches.select(
        "branch_id", explode(calendar.days()).alias("full_date")
    )
    return date_spine.join(flows, join_keys, "left").fillna(0)


def branch_activity(
    transactions: DataFrame, branches: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the daily branch report, excluding rows with an unknown branch or date."""
    partial_flows = _join_partial_flows(transactions, branches, dates)
    return partial_flows.groupBy(*ACTIVITY_KEY).agg(*flow_aggregations())


BRANCH_REPORT = MaterializedReport(BRANCH_ACTIVITY, (BRANCHES, DATES), branch_activity)


def daily_branch_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish transaction counts, deposits, outflows and net flow per business day and branch."""
    return BRANCH_REPORT.publish(spark, data_dir, location)


def calendar_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the date dimension and return it with a transaction count for each day."""
    dates = store_snapshot(CALENDAR.table(spark), DATES, location)
    counts = read_table(spark, data_dir, TRANSACTIONS).groupBy("date_id").count()
    return dates.join(counts, "date_id", "left").select(
        *DATES.columns, coalesce_zero("count", "bigint").alias("total_transactions")
    )


def compute_flow_subtotals(
    transactions: DataFrame, branches: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Sum flows at every combination of location and time level. Rolled-up columns are null."""
    location_cols = ["region", "branch_code"]
    time_cols = ["year", "quarter", "month"]
    grouping_sets = [
        location_cols[:location_depth] + time_cols[:time_depth]
        for location_depth in range(len(location_cols) + 1)
        for time_depth in range(len(time_cols) + 1)
    ]
    partial_flows = enrich_partial_flows(transactions, branches, calendar)
    monthly_flows = partial_flows.groupBy(*location_cols, *time_cols).agg(
        *flow_aggregations()
    )
    subtotals = monthly_flows.groupingSets(
        grouping_sets, *location_cols, *time_cols
    ).agg(*flow_aggregations())
    return subtotals.withColumnRenamed("net_daily_flow", "net_flow")


def branch_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cash flow with subtotals by region and branch, and by year, quarter and month."""
    return compute_flow_subtotals(*read_tables(spark, data_dir, TRANSACTIONS, BRANCHES))


def compare_flows_year_over_year(
    transactions: DataFrame, branches: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare monthly flows per region year over year. Missing prior-year months yield nulls."""
    monthly_flows = (
        enrich_partial_flows(transactions, branches, calendar)
        .groupBy("region", "year", "month")
        .agg(
            money_sum("total_deposits").alias("total_deposits"),
            money_sum("net_daily_flow").alias("net_flow"),
        )
    )
    prior_year_window = (
        Window.partitionBy("region", "month").orderBy("year").rangeBetween(-1, -1)
    )
    prior_deposits = col("prior_deposits")
    return monthly_flows.select(
        "*",
        F.max("total_deposits").over(prior_year_window).alias("prior_deposits"),
        F.max("net_flow").over(prior_year_window).alias("prior_net_flow"),
    ).withColumn(
        "deposit_growth",
        safe_divide(col("total_deposits") - prior_deposits, prior_deposits),
    )


def year_over_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's monthly deposits and net flow with those of a year earlier."""
    return compare_flows_year_over_year(
        *read_tables(spark, data_dir, TRANSACTIONS, BRANCHES)
    )


def aggregate_volume_by_day_type(
    transactions: DataFrame, branches: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate each branch's volume into a weekend row and a weekday row.

    Rates are per calendar day in the ledger's business date range, including inactive days.
    """
    volumes = materialize(
        enrich_partial_flows(transactions, branches, calendar)
        .groupBy("branch_id", "is_weekend")
        .agg(
            F.sum("total_transactions").alias("transactions"),
            F.sum("amount").alias("amount"),
            F.min("full_date").alias("first_day"),
            F.max("full_date").alias("last_day"),
        )
    )
    date_spine = volumes.selectExpr(
        "explode(sequence(min(first_day), max(last_day))) AS day"
    )
    day_counts = date_spine.groupBy(is_weekend(col("day")).alias("is_weekend")).count()
    return (
        branches.selectExpr("branch_id", "explode(array(false, true)) AS is_weekend")
        .join(volumes, ["branch_id", "is_weekend"], "left")
        .join(broadcast(day_counts), "is_weekend", "left")
        .select(
            "branch_id",
            "is_weekend",
            coalesce_zero("count", "int").alias("calendar_days"),
            coalesce_zero("transactions", "bigint").alias("total_transactions"),
            coalesce_zero("amount").alias("total_amount"),
            safe_divide(coalesce_zero("transactions"), col("count")).alias(
                "transactions_per_day"
            ),
            safe_divide(coalesce_zero("amount"), col("count")).alias("amount_per_day"),
        )
    )


def weekend_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's weekend and weekday volume per calendar day."""
    return aggregate_volume_by_day_type(
        *read_tables(spark, data_dir, TRANSACTIONS, BRANCHES)
    )


def compute_cash_positions(
    transactions: DataFrame, branches: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute daily, cumulative and rolling 30-day net flow per branch and calendar day."""
    branch_window = Window.partitionBy("branch_id").orderBy("full_date")
    net_flow_sum = F.sum("net_daily_flow")
    return build_dense_daily_flows(transactions, branches, calendar).select(
        "branch_id",
        "full_date",
        "net_daily_flow",
        net_flow_sum.over(branch_window).cast(MONEY_SUM).alias("cash_position"),
        net_flow_sum.over(branch_window.rowsBetween(-29, 0))
        .cast(MONEY_SUM)
        .alias("net_flow_30d"),
    )


def branch_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch's daily cash position and 30-day net flow, including inactive days."""
    return compute_cash_positions(*read_tables(spark, data_dir, TRANSACTIONS, BRANCHES))


def rank_accounts_by_outflow(
    transactions: DataFrame,
    branches: DataFrame,
    top_n: int = 5,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return the top accounts by outflow per branch and quarter, with their share of the total.

    Spark keeps only each task's ``top_n`` accounts before the ranking shuffle, so a branch with
    most of the accounts does not cause partition skew. The totals are aggregated separately for
    the same reason.
    """
    group_keys = ["branch_id", "year", "quarter"]
    outflows = calendar.booked(
        transactions.filter(is_outflow()).filter("account_id IS NOT NULL")
    )
    quarter_cols = [
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
    ]
    account_outflows = outflows.groupBy("branch_id", *quarter_cols, "account_id").agg(
        money_sum("amount").alias("total_outflows")
    )
    totals = account_outflows.groupBy(*group_keys).agg(
        F.sum("total_outflows").alias("all_outflows")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("total_outflows"), "account_id"
    )
    ranked = account_outflows.withColumn("place", row_number().over(rank_window))
    share = safe_divide(col("total_outflows"), col("all_outflows")).alias(
        "outflow_share"
    )
    return (
        ranked.filter(col("place") <= top_n)
        .join(totals, group_keys)
        .join(branches, "branch_id", "left_semi")
        .select(*group_keys, "place", "account_id", "total_outflows", share)
    )


def top_accounts_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five accounts with the largest outflows in each branch and quarter."""
    return rank_accounts_by_outflow(
        *read_tables(spark, data_dir, TRANSACTIONS, BRANCHES)
    )
