"""Salami-slicing fraud injection, used as ground truth for the alert.

Every Nth transaction is replaced with a small withdrawal on a synthetic *ghost* account. The
account has no other activity, so it must trigger the alert once it has four transactions.
"""

import itertools
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators.balances import ARRIVAL_ORDER, with_running_balances
from tallyhouse.operators.constraints import apply_defaults
from tallyhouse.operators.keys import get_max_key
from tallyhouse.operators.ordered import with_row_numbers
from tallyhouse.operators.star import (
    compute_account_statistics,
    join_accounts_to_customers,
)
from tallyhouse.plans.detection.salami import has_repeated_constant_amount
from tallyhouse.plans.loads.steps import open_warehouse
from tallyhouse.schema import (
    ACCOUNTS,
    CUSTOMERS,
    DEFAULT_LOAD_TIME,
    LEDGER,
    TRANSACTIONS,
    WITHDRAWAL,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Commit

# The ghost account's owner name and type, and the row interval and amount of its withdrawals.
GHOST_NAME = "System Daemon"
GHOST_ACCOUNT_TYPE = "Checking"
SLICE_INTERVAL = 500
SLICE_AMOUNT = Decimal("0.02")


def _find_unused_email(customers: DataFrame) -> str:
    candidates = (f"ghost{attempt}@bank.example" for attempt in itertools.count(1))
    return next(
        email
        for email in candidates
        if customers.filter(col("email") == email).isEmpty()
    )


def add_ghost_account(
    commit: Commit, transactions: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME
) -> int:
    """Append the ghost customer and then its account, and return the account ID.

    Both IDs are greater than any in use, including orphaned foreign keys, so no existing account
    or transaction references the new rows.
    """
    spark = commit.spark
    customers = commit.read(CUSTOMERS)
    accounts = commit.read(ACCOUNTS)
    customer_id, account_id, email = run_concurrently(
        spark,
        [
            lambda: get_max_key("customer_id", customers, accounts) + 1,
            lambda: get_max_key("account_id", accounts, transactions) + 1,
            lambda: _find_unused_email(customers),
        ],
    )

    def insert_row(table: Table, **values: object) -> int:
        row_df = spark.range(1, numPartitions=1).withColumns(
            {column: lit(value) for column, value in values.items()}
        )
        return commit.append(table, apply_defaults(row_df, table, load_time)).first()[
            table.key
        ]

    ghost_customer_id = insert_row(
        CUSTOMERS, customer_id=customer_id, full_name=GHOST_NAME, email=email
    )
    ghost_account_id = insert_row(
        ACCOUNTS,
        account_id=account_id,
        customer_id=ghost_customer_id,
        account_type=GHOST_ACCOUNT_TYPE,
        opened_date=load_time.date(),
    )
    commit.version.notes["ghost_account_id"] = ghost_account_id
    return ghost_account_id


def inject_salami_slices(
    transactions: DataFrame,
    ghost_account_id: int,
    row_number_col: str,
    interval: int = SLICE_INTERVAL,
    amount: Decimal = SLICE_AMOUNT,
) -> DataFrame:
    """Replace every ``interval``-th row with a ghost account withdrawal flagged as ``planted``.

    ``row_number_col`` must hold consecutive row numbers with no gaps.
    """
    is_injected = col(row_number_col) % interval == 0
    overrides = {
        "account_id": ghost_account_id,
        "transaction_type": WITHDRAWAL,
        "amount": amount,
    }
    return transactions.withColumn("planted", is_injected).withColumns(
        {
            name: when(is_injected, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def inject_salami(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every 500th transaction with a small withdrawal on an unused account ID."""
    transactions, accounts = read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    ghost_account_id = get_max_key("account_id", accounts, transactions) + 1
    numbered = with_row_numbers(transactions, ARRIVAL_ORDER, "arrival_no")
    return inject_salami_slices(numbered, ghost_account_id, "arrival_no").select(
        "transaction_id",
        "arrival_no",
        "account_id",
        "branch_id",
        "date_id",
        "transaction_type",
        "amount",
        "execution_timestamp",
        "planted",
    )


def planted_fraud_drill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Inject fraud into a copy of the source ledger and return alerts with an ``is_ghost`` flag.

    The copy needs its own location. Raises ``ValueError`` if it already holds another ledger.
    """
    warehouse = open_warehouse(spark, data_dir, location, [CUSTOMERS, ACCOUNTS])
    label = "plant fraud"
    version = warehouse.find(label)
    if not version:
        if warehouse.is_filled(LEDGER):
            raise ValueError(f"{warehouse.location} already holds a ledger")
        transactions = read_table(spark, data_dir, TRANSACTIONS)
        commit = warehouse.begin(label)
        ghost_account_id = add_ghost_account(commit, transactions, load_time)
        numbered = with_row_numbers(transactions, ARRIVAL_ORDER, "arrival_no")
        with_fraud = materialize(
            inject_salami_slices(numbered, ghost_account_id, "arrival_no")
        )
        commit.append(LEDGER, with_running_balances(with_fraud))
        version = commit.publish()

    alerts = compute_account_statistics(warehouse.read(LEDGER)).filter(
        has_repeated_constant_amount()
    )
    owners = join_accounts_to_customers(
        warehouse.read(ACCOUNTS), warehouse.read(CUSTOMERS), "left"
    )
    return alerts.join(owners, "account_id", "left").select(
        "account_id",
        "customer_id",
        "full_name",
        "account_type",
        col("row_count").alias("total_transactions"),
        col("lowest_amount").alias("amount"),
        col("balance").alias("final_balance"),
        (col("account_id") == version.notes["ghost_account_id"]).alias("is_ghost"),
    )
