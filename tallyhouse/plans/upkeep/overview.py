"""Combined summary of a loaded warehouse's reports, with one row per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from tallyhouse.operators.joins import lookup_join, prefilter_by_batch_keys
from tallyhouse.plans.detection.anomalies import ANOMALIES
from tallyhouse.plans.detection.casework import customer_case_list
from tallyhouse.plans.detection.salami import ALERT_VIEW, define_alert_view
from tallyhouse.plans.loads.deliveries import (
    deliver_incremental_batches,
    deliver_history,
)
from tallyhouse.plans.reports.balances import ROLLING_BALANCES
from tallyhouse.plans.reports.statements import monthly_account_statements
from tallyhouse.plans.upkeep.deployment import refresh_stale_reports
from tallyhouse.schema import ACCOUNTS, LEDGER
from tallyhouse.sources.warehouse import Warehouse


def account_overview(spark: SparkSession, location: str) -> DataFrame:
    """Refresh a deployed warehouse's stale reports and summarize the results per account."""
    warehouse = Warehouse(spark, location)
    refresh_stale_reports(warehouse)
    warehouse.attach()

    ledger = warehouse.read(LEDGER).select(LEDGER.key, "account_id")
    flagged = warehouse.read(ANOMALIES)
    anomalies = prefilter_by_batch_keys(ledger, flagged, LEDGER.key).join(
        flagged, LEDGER.key, "left_semi"
    )
    balances = warehouse.read(ROLLING_BALANCES).groupBy("account_id")
    statements = monthly_account_statements(spark, location).groupBy("account_id")
    cases = customer_case_list(spark, location).select("customer_id", "priority")

    overview = lookup_join(warehouse.read(ACCOUNTS), cases, "customer_id", "left")
    for account_metrics in (
        ledger.groupBy("account_id").agg(count("*").alias("transactions")),
        anomalies.groupBy("account_id").agg(count("*").alias("anomalies")),
        balances.agg(F.min("calculated_rolling_balance").alias("lowest_balance")),
        statements.agg(
            max_by("closing_balance", "month_start").alias("closing_balance")
        ),
        spark.table(ALERT_VIEW).selectExpr("account_id", "true AS is_alerted"),
    ):
        overview = overview.join(account_metrics, "account_id", "left")
    return overview.selectExpr(
        "account_id",
        "coalesce(transactions, 0) AS total_transactions",
        "coalesce(anomalies, 0) AS anomalies",
        "lowest_balance",
        "closing_balance",
        "is_alerted IS NOT NULL AS salami_alert",
        "priority AS case_priority",
    )


def analyze_loaded_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the historical and incremental loads, then build the overview in a new session."""
    warehouse = deliver_history(spark, data_dir, location)
    refresh_stale_reports(warehouse)
    with warehouse.begin("define alert view") as commit:
        define_alert_view(commit)
    deliver_incremental_batches(spark, data_dir, warehouse.location)

    analysis_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if analysis_session.conf.get(name, None) != value:
            analysis_session.conf.set(name, value)
    return account_overview(analysis_session, warehouse.location)
