"""Check that synthetic data is uniform, deterministic and valid, and injected fraud is detected."""

import math
import re
import uuid
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.detection.salami import find_constant_amount_accounts
from tallyhouse.plans.loads.postings import transaction_uuids
from tallyhouse.plans.synthetic.fraud import planted_fraud_drill
from tallyhouse.plans.synthetic.generators import (
    generate_accounts,
    generate_customers,
    generate_transactions,
    build_synthetic_accounts,
    build_synthetic_transactions,
)
from tallyhouse.plans.synthetic.seeding import (
    TableSizes,
    build_warehouse,
    seed_warehouse,
)
from tallyhouse.schema import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    LEDGER,
    RISK_TIERS,
    TRANSACTION_TYPES,
    TRANSACTIONS,
)
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse
from tests.rows import values


def assert_uniform(sample, population):
    """Assert that each value's count is within six standard deviations of its expected count."""
    counts = Counter(sample)
    weights = Counter(population)
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        expected = counts.total() * weight / weights.total()
        assert abs(counts[value] - expected) <= 6 * math.sqrt(expected) + 6, value


def test_customers_have_unique_emails_and_uniform_tiers(spark, bank):
    customer_ids, names, emails, tiers, timestamps = zip(
        *values(generate_customers(spark, bank))
    )
    assert list(customer_ids) == list(
        range(1, read_table(spark, bank, CUSTOMERS).count() + 1)
    )
    assert all(names) and all(email.count("@") == 1 for email in emails)
    assert len(set(emails)) == len(customer_ids)
    assert set(timestamps) == {datetime(2027, 1, 1)}
    assert_uniform(tiers, RISK_TIERS)
    assert [row[3] for row in values(generate_customers(spark, bank, seed=1))] != list(
        tiers
    )


def test_accounts_do_not_depend_on_customer_partitioning(spark, huge, bank):
    rows = values(generate_accounts(spark, bank))
    customers = read_table(huge, bank, CUSTOMERS)
    assert values(build_synthetic_accounts(customers.repartition(7))) == rows
    account_ids, customer_ids, types, active_flags, open_dates = zip(*rows)
    assert list(account_ids) == list(range(1, len(rows) + 1))
    assert list(customer_ids) == values(customers, "customer_id") and all(active_flags)
    assert_uniform(types, ACCOUNT_TYPES)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(1_097)]
    assert set(open_dates) <= set(days)
    assert_uniform(
        (day.replace(day=1) for day in open_dates), (day.replace(day=1) for day in days)
    )


def test_transactions_sample_foreign_keys_uniformly_and_independently(
    spark, huge, bank
):
    rows = values(generate_transactions(spark, bank))
    assert values(generate_transactions(huge, bank)) == rows
    sequence_numbers, accounts, branches, date_ids, types, amounts = zip(*rows)
    assert list(sequence_numbers) == list(
        range(1, read_table(spark, bank, TRANSACTIONS).count() + 1)
    )
    branch_ids = values(read_table(spark, bank, BRANCHES), "branch_id")
    assert_uniform(accounts, values(read_table(spark, bank, ACCOUNTS), "account_id"))
    assert_uniform(date_ids, values(CALENDAR.table(spark), "date_id"))
    pairs = [(branch, type_) for branch in branch_ids for type_ in TRANSACTION_TYPES]
    assert_uniform(zip(branches, types), pairs)
    assert 10 <= min(amounts) and max(amounts) <= 5_000
    assert_uniform(
        (int((amount - 10) / Decimal("499.001")) for amount in amounts), range(10)
    )


def test_sampling_keys_from_empty_table_raises(spark, tiny):
    accounts, branches = read_tables(spark, tiny, ACCOUNTS, BRANCHES)
    with pytest.raises(ValueError, match="account_id"):
        build_synthetic_transactions(accounts.filter("false"), branches, 10)


def test_uuids_are_unique_and_depend_only_on_line_and_seed(spark, huge, awkward):
    rows = values(transaction_uuids(spark, awkward), "line_id", "transaction_id")
    ids = {key for _, key in rows}
    assert len(ids) == len(rows) and all(str(uuid.UUID(key)) == key for key in ids)
    assert values(transaction_uuids(huge, awkward), "line_id", "transaction_id") == rows
    assert ids.isdisjoint(
        values(transaction_uuids(spark, awkward, seed=7), "transaction_id")
    )


def test_seeded_warehouse_alerts_only_on_injected_fraud_account(
    spark, small_bank, location
):
    customer_count, transaction_count = (
        df.count() for df in read_tables(spark, small_bank, CUSTOMERS, TRANSACTIONS)
    )
    fraud_count = transaction_count // 500
    assert dict(values(build_warehouse(spark, small_bank, location))) == {
        "dim_branches": 5,
        "dim_customers": customer_count + 1,
        "dim_accounts": customer_count + 1,
        "dim_date": 1_096,
        "fact_transactions": transaction_count,
        "ghost_transactions": fraud_count,
        "ghost_balance_cents": -2 * fraud_count,
        "ghost_alerts": 1,
        "rule_violations": 0,
    }
    warehouse = Warehouse(spark, location)
    assert values(find_constant_amount_accounts(warehouse.read(LEDGER))) == [
        (customer_count + 1, fraud_count, 0)
    ]
    codes = values(warehouse.read(BRANCHES), "branch_code")
    assert all(re.fullmatch(r"BR-\d{4}", code) for code in codes)

    seeded_version = warehouse.current()
    build_warehouse(spark, small_bank, location)
    with pytest.raises(ConstraintViolation, match="primary_key"):
        seed_warehouse(warehouse, TableSizes(customers=3, transactions=10))
    assert warehouse.current() == seeded_version


def test_injected_fraud_customer_avoids_email_collision(spark, tiny, location):
    alerts = planted_fraud_drill(spark, tiny, location)
    assert values(alerts, "account_id", "is_ghost") == [(13, False)]
    warehouse = Warehouse(spark, location)
    fraud_customer = (
        3,
        "System Daemon",
        "ghost2@bank.example",
        "Low",
        datetime(2027, 1, 1),
    )
    assert values(warehouse.read(CUSTOMERS))[-1] == fraud_customer
    assert values(warehouse.read(ACCOUNTS))[-1] == (
        15,
        3,
        "Checking",
        True,
        date(2027, 1, 1),
    )
