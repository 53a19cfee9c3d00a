"""Incremental warehouse loads, and replay of rows quarantined by earlier runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.operators.constraints import LOADED, ORPHAN
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_row_numbers
from tallyhouse.plans.loads.steps import (
    APPEND_FEED,
    LEDGER_AND_PARENTS,
    INITIAL_LOAD,
    append_accepted,
    append_feed,
    validate_lines,
    open_warehouse,
)
from tallyhouse.plans.loads.transactions import (
    QUARANTINED_TRANSACTIONS,
    load_transactions,
)
from tallyhouse.schema import (
    ACCOUNTS,
    DEFAULT_LOAD_TIME,
    FEED,
    LEDGER,
    MONEY_SUM,
    WAREHOUSE_TABLES,
    Table,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, union_all
from tallyhouse.sources.warehouse import Commit, Warehouse

PLACEHOLDER_TYPE = "Unknown"
LAST_REPLAY = Table.plain(
    "last_quarantine_replay",
    line_id="bigint",
    first_status="string",
    status="string",
    transaction_id="string",
    account_id="bigint",
    is_placeholder="boolean",
    post_transaction_balance=MONEY_SUM,
)


def deliver_history(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    """Load the dimensions and the historical ledger, with a running balance on each ledger row."""
    return open_warehouse(
        spark, data_dir, location, WAREHOUSE_TABLES, post_history=True
    )


def deliver_incremental_batches(
    spark: SparkSession, data_dir: str, location: str
) -> None:
    """Append the feed, then load the staged transactions. The runs share only persisted state."""
    append_feed(Warehouse(spark, location), read_table(spark, data_dir, FEED))
    load_transactions(spark, data_dir, location)


def load_successive_deliveries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the history, feed and staged transactions in separate runs, and return the ledger.

    The last two loads are idempotent and run twice to simulate at-least-once delivery.
    ``delivery_no`` is 1 for the historical ledger, 2 for the feed and 3 for validated staged rows.
    """
    warehouse = deliver_history(spark, data_dir, location)
    for _ in range(2):
        deliver_incremental_batches(spark, data_dir, warehouse.location)

    ledger_folders = set(warehouse.current().folders[LEDGER.name])
    history_folders = ledger_folders.intersection(
        warehouse.written_under(INITIAL_LOAD, LEDGER)
    )
    feed_folders = ledger_folders.intersection(
        warehouse.written_under(APPEND_FEED, LEDGER)
    )
    deliveries = (
        warehouse.read_folders(LEDGER, sorted(folders)).withColumn(
            "delivery_no", lit(delivery_no)
        )
        for delivery_no, folders in enumerate(
            [
                history_folders,
                feed_folders,
                ledger_folders - history_folders - feed_folders,
            ],
            start=1,
        )
    )
    return union_all(deliveries).select(
        "transaction_id",
        "delivery_no",
        "account_id",
        "amount",
        "post_transaction_balance",
    )


def _add_placeholder_accounts(
    commit: Commit, quarantined: DataFrame, opened_date: date
) -> DataFrame:
    """Insert a placeholder account with no customer for each missing id in the orphaned rows."""
    orphan_account_ids = (
        quarantined.filter(col("first_status") == ORPHAN)
        .select("account_id")
        .dropna()
        .distinct()
    )
    defaults = {
        "customer_id": None,
        "account_type": PLACEHOLDER_TYPE,
        "is_active": True,
        "opened_date": opened_date,
    }
    missing_accounts = orphan_account_ids.join(
        commit.read(ACCOUNTS), "account_id", "left_anti"
    )
    placeholders = missing_accounts.withColumns(
        {name: lit(value) for name, value in defaults.items()}
    )
    return commit.append(ACCOUNTS, placeholders)


def recover_quarantined(
    warehouse: Warehouse, opened_date: date = DEFAULT_LOAD_TIME.date()
) -> DataFrame:
    """Add the missing accounts and revalidate quarantined transactions in a single commit.

    Valid rows move to the ledger, and the rest stay in quarantine with their new status. Returns
    each row's outcome, or the previous result if no input has changed since the last replay.
    """
    source_tables = [QUARANTINED_TRANSACTIONS, *LEDGER_AND_PARENTS]
    if all(warehouse.backlog(LAST_REPLAY, table) == [] for table in source_tables):
        return warehouse.read(LAST_REPLAY)

    with warehouse.begin("replay quarantine") as commit:
        quarantined = commit.read(QUARANTINED_TRANSACTIONS).withColumnRenamed(
            "status", "first_status"
        )
        placeholders = _add_placeholder_accounts(commit, quarantined, opened_date)
        # Line ids can collide across batches, so assign unique ones for validation.
        original_rows = quarantined.withColumnRenamed("line_id", "sent_as")
        renumbered_rows = materialize(
            with_row_numbers(
                original_rows, ["sent_as", xxhash64(*original_rows.columns)], "line_id"
            )
        )
        validated = validate_lines(commit, renumbered_rows, LEDGER).withColumn(
            "line_id", col("sent_as")
        )

        is_valid = col("status") == LOADED
        recovered = append_accepted(commit, LEDGER, validated.filter(is_valid))
        commit.replace(QUARANTINED_TRANSACTIONS, validated.filter(~is_valid))
        balances = recovered.select("transaction_id", "post_transaction_balance")
        posted = validated.filter(is_valid).join(balances, "transaction_id")
        placeholder_flags = placeholders.selectExpr(
            "account_id", "true AS is_placeholder"
        )
        outcomes = union_all([posted, validated.filter(~is_valid)])
        outcomes = lookup_join(
            outcomes, placeholder_flags, "account_id", "left", like=validated
        )
        result = commit.replace(LAST_REPLAY, outcomes.fillna({"is_placeholder": False}))
        commit.record_inputs(LAST_REPLAY, source_tables)
    return result


def replay_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the staged transactions, then recover those quarantined for an unknown account."""
    location = Warehouse(spark, location).location
    load_transactions(spark, data_dir, location)
    return recover_quarantined(Warehouse(spark, location))
