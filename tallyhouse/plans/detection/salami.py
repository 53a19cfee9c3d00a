"""Detect salami slicing: automated, repeated skimming of the same amount.

An account's amounts are all equal if and only if the minimum equals the maximum. The rule checks
this rather than a standard deviation of 0, because Spark merges partial deviations as doubles.
The resulting floating-point error depends on partitioning and would cause missed alerts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

from tallyhouse.operators.balances import ARRIVAL_ORDER, group_by_arrival
from tallyhouse.operators.measures import lead_value, latest, lag_value
from tallyhouse.operators.star import mean_amount
from tallyhouse.plans.loads.steps import open_warehouse
from tallyhouse.schema import LEDGER, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import Commit, Warehouse

ALERT_VIEW = "vw_salami_slicing_alerts"
INPUT_ALERT_VIEW = "vw_input_salami_slicing_alerts"

# An alert requires strictly more than this many equal amounts.
MAX_ALLOWED_REPEATS = 3


def has_repeated_constant_amount(count_threshold: int = MAX_ALLOWED_REPEATS) -> Column:
    """Return the salami alert predicate for a row of ``compute_account_statistics``."""
    return expr(
        f"account_id IS NOT NULL AND row_count > {count_threshold:d} AND lowest_amount = highest_amount"
    )


def build_alert_query(
    ledger_table: str, count_threshold: int = MAX_ALLOWED_REPEATS
) -> str:
    """Build the alert SQL. A view stores this text and resolves ``ledger_table`` on each read."""
    return f"""
        SELECT account_id, count(*) AS total_transactions, 0D AS amount_variance
        FROM {ledger_table}
        WHERE account_id IS NOT NULL
        GROUP BY account_id
        HAVING count(*) > {count_threshold:d} AND min(amount) = max(amount)
        ORDER BY total_transactions DESC, account_id
    """


def find_constant_amount_accounts(
    transactions: DataFrame, count_threshold: int = MAX_ALLOWED_REPEATS
) -> DataFrame:
    """Return salami alerts for ``transactions``, regardless of type, timestamp or amount size."""
    return transactions.sparkSession.sql(
        build_alert_query("{ledger}", count_threshold), ledger=transactions
    )


def define_alert_view(commit: Commit) -> None:
    commit.define_view(ALERT_VIEW, build_alert_query(LEDGER.name), reads=[LEDGER.name])


def salami_slicing_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return accounts with more than three transactions, all of one amount, by descending count.

    Given a warehouse, this persists ``ALERT_VIEW`` over its ledger, available to any session that
    attaches the warehouse. Otherwise it creates the temporary view ``INPUT_ALERT_VIEW``, which
    also picks up input files added later.
    """
    warehouse = Warehouse(spark, data_dir)
    if location:
        warehouse = open_warehouse(spark, data_dir, location, [LEDGER])
    elif LEDGER.name not in warehouse.current().folders:
        path = table_path(data_dir, TRANSACTIONS).replace("`", "``")
        query = build_alert_query(f"parquet.`{path}`")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {INPUT_ALERT_VIEW} AS {query}")
        return spark.table(INPUT_ALERT_VIEW)
    if ALERT_VIEW not in warehouse.current().views:
        with warehouse.begin("define alert view") as commit:
            define_alert_view(commit)
    warehouse.attach()
    return spark.table(ALERT_VIEW)


def compute_amount_dispersion(transactions: DataFrame) -> DataFrame:
    """Compute each account's count, mean and sample standard deviation (as ``amount_variance``).

    Rows with a null account form one group with a transaction count of 0. The standard deviation
    uses exact decimal sums to preserve cent precision for very large amounts. It falls back to
    doubles only if those sums overflow 38 digits.
    """
    account_totals = transactions.groupBy("account_id").agg(
        F.count("account_id").alias("total_transactions"),
        F.count("*").alias("row_count"),
        F.sum("amount").alias("amount_sum"),
        expr("try_sum(amount * amount) AS square_sum"),
        expr("if(min(amount) = max(amount), 0D, var_samp(amount)) AS rough_variance"),
    )
    variance_numerator = try_subtract(
        try_multiply("square_sum", "row_count"),
        try_multiply("amount_sum", "amount_sum"),
    )
    count = col("row_count").cast("double")
    exact_variance = try_divide(variance_numerator.cast("double"), count * (count - 1))
    variance = coalesce(exact_variance, "rough_variance")
    return account_totals.select(
        "account_id",
        "total_transactions",
        mean_amount().alias("avg_transaction_size"),
        when(count > 1, sqrt(variance)).alias("amount_variance"),
    )


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-account count, mean amount and dispersion underlying both alert rules."""
    return compute_amount_dispersion(read_table(spark, data_dir, TRANSACTIONS))


def find_constant_amount_runs(
    transactions: DataFrame, count_threshold: int = MAX_ALLOWED_REPEATS
) -> DataFrame:
    """Find runs of equal amounts per account in arrival order. A run has at least two rows."""
    account_txns = transactions.filter("account_id IS NOT NULL")
    by_arrival = group_by_arrival(account_txns)
    amounts = account_txns.select("account_id", "amount", *ARRIVAL_ORDER)
    with_lag_lead = by_arrival.scan(
        amounts, before=lag_value("amount"), after=lead_value("amount")
    )
    run_rows = materialize(with_lag_lead.filter("amount = before OR amount = after"))
    run_start_id = expr("if(before IS DISTINCT FROM amount, transaction_id, NULL)")
    return (
        by_arrival.scan(run_rows, first_transaction_id=latest(run_start_id))
        .groupBy("first_transaction_id", "account_id", "amount")
        .agg(
            F.count("*").alias("run_length"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            expr("bool_or(before IS NULL) AND bool_or(after IS NULL) AS whole_account"),
        )
        .filter(col("run_length") > count_threshold)
    )


def salami_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of equal amounts, including those the account-level alert misses."""
    return find_constant_amount_runs(read_table(spark, data_dir, TRANSACTIONS))
