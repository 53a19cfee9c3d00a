"""Seed a new warehouse with a synthetic ledger and injected fraud."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.operators.balances import with_running_balances
from tallyhouse.operators.constraints import (
    ConstraintViolation,
    apply_defaults,
    audit_table,
)
from tallyhouse.operators.keys import assign_uuids
from tallyhouse.plans.detection.salami import find_constant_amount_accounts
from tallyhouse.plans.synthetic.fraud import add_ghost_account, inject_salami_slices
from tallyhouse.plans.synthetic.generators import (
    build_synthetic_accounts,
    build_synthetic_branches,
    build_synthetic_customers,
    build_synthetic_transactions,
)
from tallyhouse.schema import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DATES,
    DEFAULT_LOAD_TIME,
    LEDGER,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_tables, union_all
from tallyhouse.sources.versions import Version
from tallyhouse.sources.warehouse import Commit, Warehouse


@dataclass(frozen=True)
class TableSizes:
    """Row counts to generate, excluding the ghost customer. Each customer gets one account."""

    branches: int = 5
    customers: int = 50
    transactions: int = 10_000


def seed_warehouse(
    warehouse: Warehouse,
    sizes: TableSizes = TableSizes(),
    seed: int = DEFAULT_SEED,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> Version:
    """Write all five tables, audit every constraint on the written files, and then publish.

    Idempotent for the same arguments. On a populated warehouse, different arguments cause key
    collisions and raise ``ConstraintViolation``, leaving the warehouse unchanged.
    """
    label = f"seed {seed} with {sizes} at {load_time}"
    if existing_version := warehouse.find(label):
        return existing_version
    spark = warehouse.spark
    commit = warehouse.begin(label)
    synthetic_customers = build_synthetic_customers(
        spark, sizes.customers, seed, load_time
    )
    branches, customers, _ = run_concurrently(
        spark,
        [
            lambda: commit.append(
                BRANCHES, build_synthetic_branches(spark, sizes.branches, seed)
            ),
            lambda: commit.append(CUSTOMERS, synthetic_customers),
            lambda: commit.append(DATES, CALENDAR.table(spark)),
        ],
    )
    # Sample only from these accounts, so the ghost account gets only the injected transactions.
    regular_accounts = commit.append(
        ACCOUNTS, build_synthetic_accounts(customers, seed, load_time)
    )
    ghost_account_id, transactions = run_concurrently(
        spark,
        [
            lambda: add_ghost_account(commit, commit.read(LEDGER), load_time),
            lambda: build_synthetic_transactions(
                regular_accounts, branches, sizes.transactions, seed
            ),
        ],
    )
    with_fraud = assign_uuids(
        inject_salami_slices(transactions, ghost_account_id, "seq"), "seq", seed
    )
    commit.append(
        LEDGER, apply_defaults(with_running_balances(with_fraud), LEDGER, load_time)
    )

    audit_results = _audit_constraints(commit)
    if failed_checks := [
        tuple(result) for result in audit_results if result.violations
    ]:
        raise ConstraintViolation(f"nothing was published: {failed_checks}")
    commit.version.notes["rule_violations"] = sum(
        result.violations for result in audit_results
    )
    return commit.publish()


def _audit_constraints(commit: Commit) -> list[Row]:
    """Audit the tables as they would be published, returning one row per constraint."""
    tables = {table: commit.read(table) for table in WAREHOUSE_TABLES}

    def run_audit(table: Table) -> list[Row]:
        return audit_table(table, tables).collect()

    results_per_table = run_concurrently(
        commit.spark, (partial(run_audit, table) for table in tables)
    )
    return [result for table_results in results_per_table for result in table_results]


def compute_seeding_metrics(warehouse: Warehouse, version: Version) -> DataFrame:
    """Return row counts, ghost account metrics and the violation count as ``(metric, value)``."""
    ghost_account_id = version.notes["ghost_account_id"]
    ghost_transactions = warehouse.read(LEDGER).filter(
        col("account_id") == ghost_account_id
    )
    final_balance_expr = "coalesce(max_by(post_transaction_balance, seq), 0)"
    metrics = {
        table.name: (warehouse.read(table), "count(*)") for table in WAREHOUSE_TABLES
    }
    metrics |= {
        "ghost_transactions": (ghost_transactions, "count(*)"),
        "ghost_balance_cents": (ghost_transactions, f"{final_balance_expr} * 100"),
        "ghost_alerts": (find_constant_amount_accounts(ghost_transactions), "count(*)"),
        "rule_violations": (warehouse.spark.range(1), version.notes["rule_violations"]),
    }
    return union_all(
        df.selectExpr(f"'{metric}' AS metric", f"bigint({value_expr}) AS value")
        for metric, (df, value_expr) in metrics.items()
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    seed: int = DEFAULT_SEED,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Build a synthetic warehouse sized to match the source data, and return seeding metrics."""
    customers, transactions = read_tables(spark, data_dir, CUSTOMERS, TRANSACTIONS)
    sizes = TableSizes(customers=customers.count(), transactions=transactions.count())
    warehouse = Warehouse(spark, location)
    return compute_seeding_metrics(
        warehouse, seed_warehouse(warehouse, sizes, seed, load_time)
    )
