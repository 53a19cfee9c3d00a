"""Deploy and refresh warehouse objects: five tables, three materialized reports and the alert view.

A materialized report is a snapshot that does not reflect new loads until it is refreshed. The view
is computed on every read.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, isnull, lit, when

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.plans.detection.anomalies import ANOMALIES, ANOMALY_REPORT
from tallyhouse.plans.detection.salami import ALERT_VIEW, define_alert_view
from tallyhouse.plans.loads.steps import append_feed, open_warehouse
from tallyhouse.plans.reports.balances import BALANCE_REPORT, ROLLING_BALANCES
from tallyhouse.plans.reports.branches import BRANCH_ACTIVITY, BRANCH_REPORT
from tallyhouse.schema import (
    CONTROL_TOTAL,
    FEED,
    LEDGER,
    SOURCE_TABLES,
    WAREHOUSE_TABLES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.snapshots import MaterializedReport
from tallyhouse.sources.tables import read_table, union_all
from tallyhouse.sources.warehouse import Commit, Warehouse

STORED_REPORTS = (BRANCH_REPORT, ANOMALY_REPORT, BALANCE_REPORT)

# Maps each report to its warehouse object and the column summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    "daily_branch_activity": (BRANCH_ACTIVITY.name, "net_daily_flow"),
    "transaction_anomalies": (ANOMALIES.name, "amount"),
    "rolling_balances": (ROLLING_BALANCES.name, "calculated_rolling_balance"),
    "salami_slicing_alerts": (ALERT_VIEW, "total_transactions"),
}


def store_reports(
    commit: Commit, reports: Iterable[MaterializedReport] = STORED_REPORTS
) -> None:
    run_concurrently(
        commit.spark, (partial(report.store, commit) for report in reports)
    )


def refresh_reports(
    warehouse: Warehouse, reports: Iterable[MaterializedReport] = STORED_REPORTS
) -> None:
    """Fully refresh the reports in one atomic commit. If any refresh fails, none is published."""
    with warehouse.begin("refresh reports") as commit:
        store_reports(commit, reports)


def refresh_stale_reports(warehouse: Warehouse) -> None:
    """Refresh only the reports that are out of date with the warehouse tables."""
    if stale_reports := [
        report for report in STORED_REPORTS if not report.is_current(warehouse)
    ]:
        refresh_reports(warehouse, stale_reports)


def deploy(warehouse: Warehouse) -> None:
    """Drop all tables and their dependent objects, then recreate them empty."""
    with warehouse.begin("deploy") as commit:
        commit.start_afresh()
        for table in WAREHOUSE_TABLES:
            commit.create(table)
        store_reports(commit)
        define_alert_view(commit)


def _read_tables_and_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    version = warehouse.current()
    return {
        name: warehouse.spark.table(name) for name in (*version.folders, *version.views)
    }


def deploy_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Redeploy the warehouse at ``location``, and list each object with its dropped row count.

    A new location is first populated with the source tables to simulate a previous deployment.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.current().folders:
        with warehouse.begin("store existing tables") as commit:
            inputs = {
                table: read_table(spark, data_dir, table) for table in SOURCE_TABLES
            }
            run_concurrently(
                spark, (partial(commit.append, *pair) for pair in inputs.items())
            )
    warehouse.attach()
    previous_objects = _read_tables_and_views(warehouse)
    deploy(warehouse)

    object_types = {report.table.name: "snapshot" for report in STORED_REPORTS}
    object_types |= dict.fromkeys(warehouse.current().views, "view")

    def describe_object(name: str, df: DataFrame) -> DataFrame:
        snapshots = [df.selectExpr("true AS is_current")]
        if name in previous_objects:
            snapshots.append(previous_objects[name].selectExpr("false AS is_current"))
        return union_all(snapshots).select(
            lit(name).alias("object_name"),
            lit(object_types.get(name, "table")).alias("kind"),
            lit(",".join(df.columns)).alias("column_names"),
            expr("count_if(NOT is_current) AS rows_dropped"),
            expr("count_if(is_current) AS row_count"),
        )

    return union_all(
        describe_object(name, df)
        for name, df in _read_tables_and_views(warehouse).items()
    )


def load_and_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the ledger and its reports, append the feed, refresh, and return control totals.

    Each step is a single idempotent commit, so the job can be restarted at any point.
    """
    warehouse = open_warehouse(
        spark, data_dir, location, WAREHOUSE_TABLES, post_history=True
    )
    stale_reports = [
        report for report in STORED_REPORTS if not report.is_current(warehouse)
    ]
    with warehouse.begin("define reports") as commit:
        store_reports(commit, stale_reports)
        define_alert_view(commit)
    warehouse.attach()

    def read_reports(phase: str) -> DataFrame:
        """Read the reports. Files are listed eagerly, so later commits do not affect the result."""
        return union_all(
            spark.table(name).selectExpr(
                f"'{report}' AS report", f"{column} AS {phase}"
            )
            for report, (name, column) in CONTROL_TOTAL_COLUMNS.items()
        )

    before = read_reports("before")
    append_feed(warehouse, read_table(spark, data_dir, FEED))
    after_load = read_reports("after_load")
    refresh_stale_reports(warehouse)
    after_refresh = read_reports("after_refresh")

    report_names = spark.range(1).select(
        explode(lit(list(CONTROL_TOTAL_COLUMNS))).alias("report")
    )
    return (
        union_all([report_names, before, after_load, after_refresh])
        .groupBy("report")
        .agg(
            count("before").alias("rows_before"),
            count("after_load").alias("rows_after_load"),
            count("after_refresh").alias("rows_after_refresh"),
            coalesce_zero(F.sum("after_refresh"), CONTROL_TOTAL).alias("control_total"),
        )
    )


def live_view(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the feed, and show which alerts the view raises or withdraws without a refresh."""
    warehouse = open_warehouse(spark, data_dir, location, [LEDGER], post_history=True)
    with warehouse.begin("define alert view") as commit:
        define_alert_view(commit)
    warehouse.attach()

    def read_view(count_alias: str) -> DataFrame:
        """Read the view. Files are listed eagerly, so later commits do not affect the result."""
        return spark.table(ALERT_VIEW).selectExpr(
            "account_id", f"total_transactions AS {count_alias}"
        )

    before = read_view("transactions_before")
    append_feed(warehouse, read_table(spark, data_dir, FEED))
    after = read_view("transactions_after")
    change_type = (
        when(isnull("transactions_before"), "raised")
        .when(isnull("transactions_after"), "withdrawn")
        .otherwise("kept")
    )
    return before.join(after, "account_id", "full").withColumn("change", change_type)
