"""Audit checks that reconcile the ledger's reports, balances, dates and accounts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.dates import CALENDAR, Calendar
from tallyhouse.functions.money import money_sum, signed_amount
from tallyhouse.operators.balances import (
    ARRIVAL_ORDER,
    group_by_arrival,
    group_by_execution,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.measures import running_sum, sum_through_ties
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.schema import ACCOUNTS, BRANCHES, CUSTOMERS, MONEY_SUM, TRANSACTIONS
from tallyhouse.sources.tables import read_table, read_tables


def compute_report_coverage(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Summarize the rows that the branch and balance reports include or exclude, by reason.

    Each report's outcomes sum to the ledger totals.
    """

    def aggregate_by(*keys: str) -> DataFrame:
        return transactions.groupBy(*keys).agg(
            count("*").alias("total_transactions"),
            F.sum("amount").alias("total_amount"),
            F.sum(signed_amount()).alias("net_flow"),
        )

    def summarize(totals: DataFrame, report: str, outcome: Column) -> DataFrame:
        return totals.groupBy(
            lit(report).alias("report"), outcome.otherwise("included").alias("outcome")
        ).agg(
            F.sum("total_transactions").alias("total_transactions"),
            money_sum("total_amount").alias("total_amount"),
            money_sum("net_flow").alias("net_flow"),
        )

    branch_lookup = branches.selectExpr("branch_id", "true AS has_branch")
    branch_coverage = summarize(
        aggregate_by("branch_id", "date_id").join(branch_lookup, "branch_id", "left"),
        "daily_branch_activity",
        when(isnull("has_branch"), "no_branch").when(
            calendar.day_of().isNull(), "no_day"
        ),
    )
    account_lookup = lookup_join(
        accounts.selectExpr("account_id", "customer_id", "true AS has_account"),
        customers.selectExpr("customer_id", "true AS has_owner"),
        "customer_id",
        "left",
    )
    balance_coverage = summarize(
        aggregate_by("account_id").join(account_lookup, "account_id", "left"),
        "rolling_balances",
        when(isnull("has_account"), "no_account").when(isnull("has_owner"), "no_owner"),
    )
    return branch_coverage.unionByName(balance_coverage)


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger row counts and amounts that each report includes or excludes, by reason."""
    tables = read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS, CUSTOMERS, BRANCHES)
    return compute_report_coverage(*tables)


def find_balance_mismatches(transactions: DataFrame) -> DataFrame:
    """Summarize mismatches between posted and rolling balances for each account."""
    entries = transactions.filter("account_id IS NOT NULL").select(
        "account_id",
        "execution_timestamp",
        *ARRIVAL_ORDER,
        signed_amount().alias("change"),
    )
    posted = group_by_arrival(entries).scan(entries, posted=running_sum("change"))
    balances = group_by_execution(entries).scan(
        posted.select(*entries.columns, "posted"),
        totals_from=entries,
        rolling=sum_through_ties("change"),
    )
    is_mismatch = expr("posted <> rolling")
    return balances.groupBy("account_id").agg(
        count("*").alias("total_transactions"),
        count_if(is_mismatch).alias("mismatches"),
        expr("max(abs(posted - rolling))").cast(MONEY_SUM).alias("largest_gap"),
        F.min(when(is_mismatch, col("seq"))).alias("first_mismatch_seq"),
        money_sum("change").alias("final_balance"),
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile balances posted in arrival order against balances in execution order."""
    return find_balance_mismatches(read_table(spark, data_dir, TRANSACTIONS))


def aggregate_lag_by_branch(
    transactions: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate all transactions by branch and ``lag_days``.

    The lag is the booking date minus the execution date, or null if either is missing.
    """
    with_dates = transactions.select(
        "branch_id",
        "amount",
        calendar.day_of().alias("booked"),
        col("execution_timestamp").cast("date").alias("executed"),
    )
    is_cross_month = trunc("booked", "month") != trunc("executed", "month")
    return with_dates.groupBy(
        "branch_id", datediff("booked", "executed").alias("lag_days")
    ).agg(
        count("*").alias("total_transactions"),
        money_sum("amount").alias("total_amount"),
        money_sum(when(is_cross_month, col("amount"))).alias("other_month_amount"),
    )


def booking_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from execution to booking, and the amount booked in a different month."""
    return aggregate_lag_by_branch(read_table(spark, data_dir, TRANSACTIONS))


def find_status_conflicts(
    transactions: DataFrame, accounts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the count and net amount of affected transactions per account and conflict type."""
    entries = transactions.select(
        "transaction_id", "account_id", "date_id", signed_amount().alias("change")
    )
    is_before_opening = calendar.day_of() < col("opened_date")
    account_totals = (
        lookup_join(
            entries,
            accounts.select("account_id", "opened_date", "is_active"),
            "account_id",
        )
        .filter(is_before_opening | expr("is_active IS false"))
        .groupBy("account_id", "opened_date", "is_active")
        .agg(
            struct(
                count_if(is_before_opening).alias("total_transactions"),
                money_sum(when(is_before_opening, col("change"))).alias("net_amount"),
            ).alias("early"),
            struct(
                count("*").alias("total_transactions"),
                money_sum("change").alias("net_amount"),
            ).alias("overall"),
        )
    )
    conflicts = {
        "before_opening": expr("if(early.total_transactions > 0, early, NULL)"),
        "closed_with_balance": expr(
            "if(NOT is_active AND overall.net_amount <> 0, overall, NULL)"
        ),
    }
    return (
        account_totals.withColumns(conflicts)
        .unpivot(["account_id", "opened_date"], list(conflicts), "conflict", "covered")
        .filter("covered IS NOT NULL")
        .select("account_id", "conflict", "opened_date", "covered.*")
    )


def account_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with bookings before their opening date, or closed with a nonzero balance."""
    return find_status_conflicts(*read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS))


def sample_by_monetary_unit(
    transactions: DataFrame, interval: Decimal = Decimal("25000.00")
) -> DataFrame:
    """Sample a row at every ``interval`` of the cumulative absolute amount, in arrival order.

    ``hits`` counts the sampling points that fall within a row. An amount of at least one interval
    is always selected.
    """

    def build_point_count_sql(total_expr: str) -> str:
        """Return a SQL expression that counts the sampling points up to ``total_expr``.

        Integer division on cents is much faster than decimal division, which is only the
        fallback for totals that overflow 64 bits.
        """
        bigint_expr = (
            f"try_cast(({total_expr}) * 100 AS bigint) div {int(interval * 100)}"
        )
        return f"coalesce({bigint_expr}, ({total_expr}) div {interval:f})"

    ordered_ledger = OrderedGroups(transactions, [], ARRIVAL_ORDER)
    return (
        ordered_ledger.scan(transactions, through=running_sum(F.abs("amount")))
        .selectExpr(
            "transaction_id",
            "account_id",
            "amount",
            f"CAST(through AS {MONEY_SUM}) AS cumulative_amount",
            f"{build_point_count_sql('through')} - {build_point_count_sql('through - abs(amount)')} AS hits",
        )
        .filter("hits > 0")
    )


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of transactions, weighted by absolute amount."""
    return sample_by_monetary_unit(read_table(spark, data_dir, TRANSACTIONS))
