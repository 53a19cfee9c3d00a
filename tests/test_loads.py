"""Tests for warehouse load results, idempotency and failure recovery."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.operators.balances import with_running_balances
from tallyhouse.operators.constraints import ConstraintViolation, audit_tables
from tallyhouse.plans.loads import steps, transactions
from tallyhouse.plans.loads.dimensions import bulk_append, upsert_customers
from tallyhouse.plans.loads.history import MonthlyLedger, ResumableLoad, surrogate_keys
from tallyhouse.plans.loads.postings import (
    MALFORMED_LINES,
    POSTINGS,
    parse_posting_lines,
)
from tallyhouse.plans.loads.steps import (
    append_feed,
    insert,
    open_warehouse,
    build_quarantine_table,
)
from tallyhouse.plans.loads.transactions import load_warehouse, validated_load
from tallyhouse.schema import (
    ACCOUNTS,
    CUSTOMERS,
    FEED,
    LEDGER,
    POSTING_LINES,
    STAGED_CUSTOMERS,
    STAGED_TRANSACTIONS,
    TARGETS,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
)
from tallyhouse.sources.tables import conform_to_schema, read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse
from tests import tiny_bank
from tests.compare import assert_same_table
from tests.rows import get_file_mtimes, create_df, movement, values, write_tables


def assert_balances_follow_arrival_order(ledger_df):
    recomputed_df = with_running_balances(ledger_df.drop("post_transaction_balance"))
    assert_same_table(ledger_df, conform_to_schema(recomputed_df, LEDGER))


def test_full_load_is_atomic_and_idempotent(spark, tiny, location, monkeypatch):
    def simulate_failure(*args):
        raise RuntimeError("stopped after the dimensions were written")

    input_mtimes = get_file_mtimes(tiny)
    warehouse = Warehouse(spark, location)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(transactions, "store_lines", simulate_failure)
        load_warehouse(spark, tiny, location)
    assert [warehouse.read(table).count() for table in TARGETS.values()] == [
        2,
        2,
        4,
        19,
    ]

    counts = values(load_warehouse(spark, tiny, location))
    assert counts == [
        ("dim_accounts", 4, 1, 1, 0, 5),
        ("dim_branches", 2, 1, 0, 1, 3),
        ("dim_customers", 2, 1, 1, 1, 3),
        ("fact_transactions", 19, 2, 2, 1, 21),
    ]
    new_customer = (3, "Owner C", "c@mail.example", None, datetime(2027, 1, 1))
    assert values(warehouse.read(CUSTOMERS))[-1] == new_customer
    assert values(warehouse.read(ACCOUNTS))[-1] == (
        15,
        3,
        "Checking",
        None,
        date(2023, 1, 1),
    )
    rejected_df = warehouse.read(build_quarantine_table(STAGED_TRANSACTIONS))
    assert values(rejected_df, "line_id", "status", "amount") == [
        (3, "orphan", 3),
        (4, "duplicate", 4),
        (5, "overflow", Decimal("9999999999999.995")),
    ]
    assert_balances_follow_arrival_order(warehouse.read(LEDGER))
    audit_df = audit_tables(
        {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    )
    assert set(values(audit_df, "violations")) == {0}

    snapshot = warehouse.current()
    reordered_tables = {table: rows[::-1] for table, rows in tiny_bank.TABLES.items()}
    replay_dir = write_tables(Path(tiny).with_name("again"), reordered_tables)
    assert values(load_warehouse(spark, replay_dir, location)) == counts
    assert warehouse.current() == snapshot
    assert get_file_mtimes(tiny) == input_mtimes


def test_single_invalid_row_rejects_entire_batch(spark, tiny, location):
    report_df = validated_load(spark, tiny, location)
    assert values(report_df, "batch_id", "published") == [
        (1, True),
        (2, False),
        (3, False),
    ]
    warehouse = Warehouse(spark, location)
    inserted_df = warehouse.read(LEDGER).filter("seq > 19")
    assert values(inserted_df, "transaction_id", "post_transaction_balance") == [
        ("new-1", Decimal("71.01"))
    ]
    rejected_df = warehouse.read(build_quarantine_table(STAGED_TRANSACTIONS)).filter(
        "batch_id = 2"
    )
    assert values(rejected_df, "status") == ["batch_rejected", "orphan"]


def test_overlapping_batch_appends_only_new_customers(spark, tiny, location):
    assert values(bulk_append(spark, tiny, location), "customer_id") == [1, 2, 3]
    new_customers = [(4, "Owner E", "e@mail.example", "Low", tiny_bank.RECEIVED_AT)]
    write_tables(Path(tiny), {STAGED_CUSTOMERS: new_customers}, files=1)
    customers_df = bulk_append(spark, tiny, location)
    assert values(customers_df, "customer_id", "full_name")[2:] == [
        (3, "Owner C"),
        (4, "Owner E"),
    ]


def test_customer_upsert_is_idempotent(spark, tiny, location):
    first_df = upsert_customers(spark, tiny, location)
    second_df = upsert_customers(spark, tiny, location)
    assert [row[-1] for row in values(first_df)] == ["updated", "unchanged", "inserted"]
    assert values(second_df) == [(*row[:-1], "unchanged") for row in values(first_df)]
    rejected_df = Warehouse(spark, location).read(
        build_quarantine_table(STAGED_CUSTOMERS)
    )
    assert values(rejected_df, "line_id", "status") == [(3, "missing")]


def test_insert_applies_defaults_and_returns_generated_keys(spark, tiny, location):
    warehouse = open_warehouse(
        spark, tiny, location, WAREHOUSE_TABLES, post_history=True
    )
    with warehouse.begin("new customer") as commit:
        customer_df = insert(
            commit, CUSTOMERS, spark.sql("SELECT 'Owner F' full_name, 'f@x' email")
        )
        input_df = customer_df.selectExpr(
            "customer_id", "'Credit' account_type", "created_at opened_date"
        )
        account_df = insert(commit, ACCOUNTS, input_df)
        deposit_df = account_df.selectExpr(
            "account_id", "'Deposit' transaction_type", "1.005 amount"
        )
        insert(commit, LEDGER, deposit_df)
        second_deposit_df = insert(commit, LEDGER, deposit_df)
    assert values(customer_df) == [(3, "Owner F", "f@x", "Low", datetime(2027, 1, 1))]
    assert values(account_df) == [(15, 3, "Credit", True, date(2027, 1, 1))]
    assert values(
        second_deposit_df, "branch_id", "post_transaction_balance", "seq"
    ) == [(None, Decimal("2.02"), 21)]
    assert_balances_follow_arrival_order(warehouse.read(LEDGER))


@pytest.mark.parametrize(
    "table, columns, fault",
    [
        (CUSTOMERS, "'Owner F' full_name", "missing"),
        (CUSTOMERS, "1 customer_id, 'Owner F' full_name, 'f@x' email", "duplicate"),
        (
            ACCOUNTS,
            "9 customer_id, 'Credit' account_type, DATE'2027-01-01' opened_date",
            "orphan",
        ),
    ],
)
def test_insert_raises_on_constraint_violation(
    spark, tiny, location, table, columns, fault
):
    warehouse = open_warehouse(spark, tiny, location, [CUSTOMERS, ACCOUNTS])
    with pytest.raises(ConstraintViolation, match=fault), warehouse.begin(
        "bad"
    ) as commit:
        insert(commit, table, spark.sql(f"SELECT {columns}"))
    assert not warehouse.find("bad")


def test_malformed_postings_are_quarantined_with_raw_text(spark, tmp_path, location):
    # The second line is intentionally malformed.
    lines = [(1, "11,,20240229,Deposit,1.005"), (2, "11,1,20250229,Deposit,$1")]
    data_dir = write_tables(tmp_path / "input", {POSTING_LINES: lines})
    for _ in range(2):
        parse_posting_lines(spark, data_dir, location)
    warehouse = Warehouse(spark, location)
    assert values(warehouse.read(POSTINGS)) == [
        (1, 11, None, 20240229, "Deposit", Decimal("1.01"))
    ]
    assert values(warehouse.read(MALFORMED_LINES)) == [(*lines[1], "bad_date")]


def test_balances_carry_forward_across_incremental_loads(
    spark, tiny, location, monkeypatch
):
    monkeypatch.setattr(steps, "LOADS_BETWEEN_TOTALS", 1)
    warehouse = open_warehouse(spark, tiny, location, [LEDGER], post_history=True)
    for seq in range(20, 28, 2):
        rows = [movement(seq, 11, seq), movement(seq + 1, None, seq, "Deposit")]
        append_feed(warehouse, create_df(spark, FEED, rows))
    assert warehouse.read(LEDGER).count() == 27
    assert_balances_follow_arrival_order(warehouse.read(LEDGER))


def test_resumed_load_processes_only_uncommitted_parts(spark, tiny, location):
    source_df = read_table(spark, tiny, TRANSACTIONS)
    interrupted_load = ResumableLoad(Warehouse(spark, location), source_df, parts=3)
    run = interrupted_load.start_run()
    first_part = interrupted_load.write(1, run).publish()
    interrupted_load.write(2, run)

    warehouse = Warehouse(spark, location)
    assert values(warehouse.read(LEDGER), "seq") == [1, 2, 3, 4, 5, 6]
    resumed_load = ResumableLoad(warehouse, source_df, parts=3)
    assert resumed_load.remaining() == [2, 3]
    resumed_load.finish()
    assert resumed_load.completed()[1] == first_part
    assert values(warehouse.read(LEDGER), "seq") == list(range(1, 20))
    assert_balances_follow_arrival_order(warehouse.read(LEDGER))


def test_surrogate_keys_are_stable_across_runs(spark, tiny, location):
    keys = values(surrogate_keys(spark, tiny, location))
    assert [key for *_, key in keys] == list(range(1, 24))
    assert values(surrogate_keys(spark, tiny, location)) == keys


def test_merge_writes_only_to_month_partitions_with_new_rows(spark, tiny, location):
    history_df, feed_df = read_tables(spark, tiny, TRANSACTIONS, FEED)
    ledger = MonthlyLedger(spark, location)
    ledger.create(history_df)
    old_files = get_file_mtimes(location)

    assert ledger.merge(feed_df).count() == 4
    all_files = get_file_mtimes(location)
    assert old_files.items() < all_files.items()
    assert {path.parent.name for path in all_files.keys() - old_files.keys()} == {
        "month_id=202402"
    }

    assert ledger.merge(feed_df).isEmpty()
    assert get_file_mtimes(location) == all_files
