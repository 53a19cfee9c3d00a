"""Check the scans and shuffles in the main jobs' physical plans."""

import re
from pathlib import Path

import pytest

from tallyhouse.plans.detection.salami import find_constant_amount_accounts, salami_runs
from tallyhouse.plans.detection.timing import clockwork_accounts
from tallyhouse.plans.quality.stored import approx_ledger_profile
from tallyhouse.plans.reports.balances import (
    balances_by_execution,
    post_transaction_balances,
)
from tallyhouse.plans.reports.branches import top_accounts_per_branch
from tallyhouse.plans.reports.estimates import (
    approx_active_accounts,
    approx_amount_quantiles,
)
from tallyhouse.plans.reports.reconciliation import balance_reconciliation
from tallyhouse.plans.upkeep.exports import export_wide_ledger
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.sources.tables import read_table, read_tables
from tests.plans import get_executed_plan, recorded_plans


def collect_query_plans(job, session, data_dir) -> str:
    with recorded_plans() as plans:
        result = job(session, data_dir)
    return "".join([*plans[session], get_executed_plan(result)])


@pytest.mark.parametrize("job, scans", [(salami_runs, 2), (balance_reconciliation, 3)])
def test_chained_scans_of_split_accounts_avoid_recomputation(
    huge, small_bank, job, scans
):
    lines = collect_query_plans(job, huge, small_bank).splitlines()
    assert sum("FileScan" in line and "sf0.001" in line for line in lines) == scans


@pytest.mark.parametrize(
    "job", [approx_active_accounts, approx_amount_quantiles, approx_ledger_profile]
)
def test_sketches_preserve_scan_parallelism(spark, small_bank, job):
    assert "Coalesce " not in collect_query_plans(job, spark, small_bank)


def test_export_writes_one_file_per_small_month_regardless_of_task_count(
    spark, small_bank
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    partition_dirs = [
        Path(path).parent
        for path in export_wide_ledger(session, small_bank).inputFiles()
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 30


def test_alert_uses_column_pruning_and_partial_aggregation(spark, bank):
    plan = get_executed_plan(
        find_constant_amount_accounts(read_table(spark, bank, TRANSACTIONS))
    )
    assert "ReadSchema: struct<account_id:bigint,amount:decimal(15,2)>" in plan
    assert "partial_min" in plan


def test_unskewed_accounts_need_one_scan_and_one_shuffle(spark, bank):
    for job in (post_transaction_balances, clockwork_accounts):
        plan = get_executed_plan(job(spark, bank))
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_account_filter_is_pushed_down(huge, bank):
    balances = post_transaction_balances(huge, bank).filter("account_id = 5")
    assert "EqualTo(account_id,5)" in get_executed_plan(balances)


def test_large_dimension_join_reuses_balance_partitioning(huge, bank):
    tables = read_tables(huge, bank, TRANSACTIONS, ACCOUNTS, CUSTOMERS)
    plan_above_window = get_executed_plan(balances_by_execution(*tables)).partition(
        "Window ["
    )[0]
    assert re.search(
        r"SortMergeJoin \[account_id#\d+L, _piece#\d+L\]", plan_above_window
    )
    assert "Exchange" not in plan_above_window


def test_rankings_apply_window_group_limit_before_shuffle(spark, bank):
    plan = get_executed_plan(top_accounts_per_branch(spark, bank))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_month_filter_prunes_export_partitions(spark, tiny):
    january = export_wide_ledger(spark, tiny).filter("year = 2024 AND month = 1")
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ = 1", get_executed_plan(january)
    )
    assert january.count() == 15
