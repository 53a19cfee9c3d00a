"""Incrementally refresh materialized reports from ledger rows appended by any load.

Each ``update_*`` function stores the same result as a full recomputation and returns the changes.
If its inputs have changed other than by appends, it falls back to a full refresh and reports no
rows as changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyhouse.functions.money import (
    exceeds_mean,
    coalesce_zero,
    safe_divide,
    signed_amount,
)
from tallyhouse.operators.balances import group_by_execution
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.measures import sum_through_ties
from tallyhouse.operators.star import mean_amount, join_accounts_to_customers
from tallyhouse.plans.detection.anomalies import (
    ANOMALIES,
    ANOMALY_FACTOR,
    ANOMALY_REPORT,
    is_anomaly,
)
from tallyhouse.plans.loads.steps import append_feed, open_warehouse
from tallyhouse.plans.reports.balances import BALANCE_REPORT, ROLLING_BALANCES
from tallyhouse.plans.reports.branches import (
    ACTIVITY_KEY,
    BRANCH_ACTIVITY,
    BRANCH_REPORT,
    branch_activity,
    flow_aggregations,
)
from tallyhouse.plans.upkeep.deployment import refresh_reports
from tallyhouse.schema import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DATES,
    FEED,
    LEDGER,
    MONEY_SUM,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshots import MaterializedReport
from tallyhouse.sources.tables import read_table, union_all
from tallyhouse.sources.warehouse import Warehouse


def _split_ledger_increment(
    warehouse: Warehouse, report: MaterializedReport
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into rows the report has processed and new rows, flagged by ``is_added``."""
    backlog = report.backlog(warehouse)
    if backlog is None:
        refresh_reports(warehouse, [report])
        backlog = []
    ledger_folders = warehouse.current().folders.get(LEDGER.name, [])
    processed_folders = ledger_folders[: len(ledger_folders) - len(backlog)]
    return (
        warehouse.read_folders(LEDGER, processed_folders).withColumn(
            "is_added", lit(False)
        ),
        warehouse.read_folders(LEDGER, backlog).withColumn("is_added", lit(True)),
    )


def _join_account_owner(warehouse: Warehouse, account_metrics: DataFrame) -> DataFrame:
    owners = join_accounts_to_customers(
        warehouse.read(ACCOUNTS), warehouse.read(CUSTOMERS)
    )
    return account_metrics.join(
        owners.select("account_id", "account_type", "full_name"), "account_id"
    )


def _prepare_stale_warehouse(
    spark: SparkSession, data_dir: str, location: str | None, report: MaterializedReport
) -> Warehouse:
    """Open a warehouse, materialize the report if needed, then append the feed without a refresh."""
    warehouse = open_warehouse(spark, data_dir, location, [LEDGER, *report.dimensions])
    if report.backlog(warehouse) is None:
        refresh_reports(warehouse, [report])
    append_feed(warehouse, read_table(spark, data_dir, FEED))
    return warehouse


def update_branch_report(warehouse: Warehouse) -> DataFrame:
    """Merge aggregates of the new rows into the stored report without scanning older ledger rows."""
    _, new_rows = _split_ledger_increment(warehouse, BRANCH_REPORT)
    increments = branch_activity(
        new_rows, warehouse.read(BRANCHES), warehouse.read(DATES)
    )
    change_type = (
        when(count("is_stored") == 0, "inserted")
        .when(count("*") == 1, "unchanged")
        .otherwise("updated")
    )
    stored = warehouse.read(BRANCH_ACTIVITY).withColumn("is_stored", lit(True))
    merged = materialize(
        union_all([stored, increments])
        .groupBy(*ACTIVITY_KEY)
        .agg(*flow_aggregations(), change_type.alias("change"))
    )
    with warehouse.begin("update branch report") as commit:
        BRANCH_REPORT.store(commit, merged)
    return merged


def refresh_branch_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the stored daily branch report from the feed's new and late-arriving rows."""
    return update_branch_report(
        _prepare_stale_warehouse(spark, data_dir, location, BRANCH_REPORT)
    )


def update_anomaly_report(warehouse: Warehouse) -> DataFrame:
    """Re-evaluate accounts with new rows. A changed mean can set or clear flags on existing rows."""
    existing_rows, new_rows = _split_ledger_increment(warehouse, ANOMALY_REPORT)
    ledger = existing_rows.unionByName(new_rows).drop("branch_id", "date_id", "seq")
    account_totals = ledger.groupBy("account_id").agg(
        expr("count(*) AS row_count"),
        expr("sum(amount) AS amount_sum"),
        expr("count_if(NOT is_added) AS old_count"),
        expr("sum(if(is_added, 0, amount)) AS old_sum"),
    )
    affected = account_totals.join(
        new_rows.select("account_id").distinct(), "account_id", "left_semi"
    )
    old_sum = col("old_sum")
    old_count = col("old_count")
    exceeded_old_mean = exceeds_mean(col("amount"), old_sum, old_count, ANOMALY_FACTOR)
    anomaly_columns = {
        "was_flagged": ~col("is_added") & exceeded_old_mean,
        "is_flagged": is_anomaly(),
        "mean_before": safe_divide(old_sum, old_count),
        "avg_transaction_size": mean_amount(),
    }
    reevaluated = materialize(
        lookup_join(
            ledger, materialize(_join_account_owner(warehouse, affected)), "account_id"
        )
        .withColumns(anomaly_columns)
        .filter("was_flagged OR is_flagged")
    )
    with warehouse.begin("update anomaly report") as commit:
        unaffected = commit.read(ANOMALIES).join(
            reevaluated, "transaction_id", "left_anti"
        )
        ANOMALY_REPORT.store(
            commit, union_all([unaffected, reevaluated.filter("is_flagged")])
        )
    return reevaluated.filter("was_flagged <> is_flagged").selectExpr(
        "transaction_id",
        "account_id",
        "amount",
        "mean_before",
        "avg_transaction_size AS mean_after",
        "if(is_added, 'new', if(is_flagged, 'raised', 'withdrawn')) AS change",
    )


def refresh_anomalies(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the stored anomaly report from the feed and return the rows whose flag changed."""
    return update_anomaly_report(
        _prepare_stale_warehouse(spark, data_dir, location, ANOMALY_REPORT)
    )


def update_balance_report(warehouse: Warehouse) -> DataFrame:
    """Recompute each account's rolling balances from its earliest new timestamp onward.

    Earlier rows keep their stored balances and are only summed to get the opening balance. Rows
    with a null timestamp sort last, so they are always recomputed for affected accounts.
    """
    existing_rows, new_rows = _split_ledger_increment(warehouse, BALANCE_REPORT)
    earliest_new = new_rows.groupBy("account_id").agg(
        F.min("execution_timestamp").alias("since")
    )
    affected = materialize(
        _join_account_owner(warehouse, earliest_new).drop("account_type")
    )
    cutoffs = affected.selectExpr("account_id", "since", "true AS is_touched")
    is_restated = expr(
        "(is_touched AND (execution_timestamp IS NULL OR execution_timestamp >= since)) IS true"
    )
    ledger = existing_rows.unionByName(new_rows).drop("branch_id", "date_id", "seq")
    affected_rows = lookup_join(ledger, cutoffs, "account_id")
    delta = signed_amount()
    prior_totals = (
        affected_rows.filter(~is_restated)
        .groupBy("account_id")
        .agg(F.sum(delta).alias("opening"))
    )
    opening_balances, rows_to_restate = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(
                affected.drop("since").join(prior_totals, "account_id", "left")
            ),
            lambda: materialize(
                affected_rows.filter(is_restated).select(ledger.columns)
            ),
        ],
    )

    timeline = group_by_execution(rows_to_restate)
    running_totals = timeline.scan(
        rows_to_restate,
        old_movement=sum_through_ties(when(col("is_added"), 0).otherwise(delta)),
        movement=sum_through_ties(delta),
    )
    opening_balance = coalesce_zero("opening")
    old_balance = when(~col("is_added"), opening_balance + col("old_movement"))
    restated = materialize(
        timeline.attach(running_totals, opening_balances).select(
            *ledger.columns,
            "full_name",
            old_balance.cast(MONEY_SUM).alias("old_balance"),
            (opening_balance + col("movement")).cast(MONEY_SUM).alias("new_balance"),
        )
    )
    with warehouse.begin("update balance report") as commit:
        # The report has no primary key, so use a positional row ID to distinguish duplicate rows.
        report = commit.read(ROLLING_BALANCES).withColumn(
            "_row", monotonically_increasing_id()
        )
        stored = lookup_join(report, cutoffs, "account_id", "left")
        updated = restated.withColumnRenamed(
            "new_balance", "calculated_rolling_balance"
        )
        BALANCE_REPORT.store(commit, union_all([stored.filter(~is_restated), updated]))
    return restated.filter("old_balance IS DISTINCT FROM new_balance").select(
        "transaction_id",
        "account_id",
        "execution_timestamp",
        "old_balance",
        "new_balance",
    )


def restate_rolling_balances(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Restate the stored rolling balances from the feed and return the new or changed balances."""
    return update_balance_report(
        _prepare_stale_warehouse(spark, data_dir, location, BALANCE_REPORT)
    )
