"""Synthetic branches, customers, accounts and transactions, generated on the executors.

Values are derived from a hash of the seed and the row number, so output is deterministic per seed.
"""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, format_string, lit, lower

from tallyhouse.functions.dates import CALENDAR, Calendar, date_key
from tallyhouse.functions.draws import DEFAULT_SEED, SeededRandom
from tallyhouse.operators.constraints import apply_defaults
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_row_numbers
from tallyhouse.schema import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DEFAULT_LOAD_TIME,
    RISK_TIERS,
    TRANSACTION_TYPES,
    TRANSACTIONS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import conform_to_schema, read_table, read_tables

# The amount range for regular transactions, and the maximum account age.
LOWEST_AMOUNT = Decimal("10.00")
HIGHEST_AMOUNT = Decimal("5000.00")
ACCOUNT_AGE_YEARS = 3

# Fictional names and locations.
GIVEN_NAMES = (
    "Aldra Benno Cerys Dovan Elsin Faro Gwena Halvar Isme Joren Kaia Lorne".split()
)
FAMILY_NAMES = (
    "Ashvane Birchel Corrow Dunmere Eastoll Fennick Garrod Holloway Ivesk".split()
)
REGIONS = "Northmarch Southmere Eastfold Westreach Midvale".split()
CITIES = (
    "Amberton Brackwell Caldmoor Dunhaven Elmstead Foxbridge Greywick Highcombe".split()
)

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000


def generate_sequence(spark: SparkSession, count: int, column_name: str) -> DataFrame:
    """Generate the integers 1 to ``count``, scaling the partition count to the number of rows."""
    parallelism = min(count // MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism)
    num_partitions = max(count // MAX_ROWS_PER_TASK, parallelism, 1)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(column_name)


def build_synthetic_branches(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate branches with unique ``BR-####`` codes derived from the branch ID."""
    rng = SeededRandom("branch_id", seed)
    return generate_sequence(spark, count, "branch_id").withColumns(
        {
            "branch_code": format_string("BR-%04d", "branch_id"),
            "region": rng.choice("region", REGIONS),
            "city": rng.choice("city", CITIES),
        }
    )


def build_synthetic_customers(
    spark: SparkSession,
    count: int,
    seed: int = DEFAULT_SEED,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Generate customers with uniformly sampled risk tiers and emails made unique by their ID."""
    rng = SeededRandom("customer_id", seed)
    name_parts = [
        rng.choice("given_name", GIVEN_NAMES),
        rng.choice("family_name", FAMILY_NAMES),
    ]
    email_local_part = lower(concat_ws(".", *name_parts, "customer_id"))
    customers = generate_sequence(spark, count, "customer_id").withColumns(
        {
            "full_name": concat_ws(" ", *name_parts),
            "email": concat(email_local_part, lit("@bank.example")),
            "risk_tier": rng.choice("risk_tier", RISK_TIERS),
        }
    )
    return apply_defaults(customers, CUSTOMERS, load_time)


def _subtract_years(day: date, years: int) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - years, day=28 if is_leap_day else day.day)


def build_synthetic_accounts(
    customers: DataFrame,
    seed: int = DEFAULT_SEED,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Generate one active account per customer, numbered from 1 in customer ID order."""
    rng = SeededRandom("customer_id", seed)
    load_date = load_time.date()
    numbered = with_row_numbers(
        customers.select("customer_id"), ["customer_id"], "account_id"
    )
    accounts = numbered.withColumns(
        {
            "account_type": rng.choice("account_type", ACCOUNT_TYPES),
            "opened_date": rng.day(
                "opened_date", _subtract_years(load_date, ACCOUNT_AGE_YEARS), load_date
            ),
        }
    )
    return conform_to_schema(apply_defaults(accounts, ACCOUNTS, load_time), ACCOUNTS)


def sample_foreign_keys(
    df: DataFrame, rng: SeededRandom, **parents: DataFrame
) -> DataFrame:
    """Add foreign keys sampled uniformly with replacement from their parent tables.

    Keys are sampled by row index, so gaps between keys do not bias the sample and the parent
    table need not fit in memory. Each keyword argument names a parent table's key column.
    """

    def build_key_lookup(key: str) -> tuple[DataFrame, int]:
        key_lookup = materialize(
            with_row_numbers(parents[key].select(key), [key], "_place", after=-1)
        )
        return key_lookup, key_lookup.count()

    result = df
    key_lookups = run_concurrently(
        df.sparkSession, (partial(build_key_lookup, key) for key in parents)
    )
    for key, (key_lookup, key_count) in zip(parents, key_lookups):
        if not key_count and not df.isEmpty():
            raise ValueError(f"there is no {key} to draw from")
        index = rng.index(key, max(key_count, 1))
        indexed_result = result.withColumn("_place", index)
        indexed_input = df.withColumn("_place", index)
        result = lookup_join(
            indexed_result, key_lookup, "_place", like=indexed_input
        ).drop("_place")
    return result


def build_synthetic_transactions(
    accounts: DataFrame,
    branches: DataFrame,
    count: int,
    seed: int = DEFAULT_SEED,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Generate transactions with ``seq`` from 1 to ``count``.

    Foreign keys, date, type and amount are sampled independently and uniformly.
    """
    rng = SeededRandom("seq", seed)
    sequence_df = generate_sequence(accounts.sparkSession, count, "seq")
    return sample_foreign_keys(
        sequence_df, rng, account_id=accounts, branch_id=branches
    ).select(
        "seq",
        "account_id",
        "branch_id",
        date_key(rng.day("day", calendar.first, calendar.last)).alias("date_id"),
        rng.choice("transaction_type", TRANSACTION_TYPES).alias("transaction_type"),
        rng.amount("amount", LOWEST_AMOUNT, HIGHEST_AMOUNT).alias("amount"),
    )


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic customers matching the source row count, without copying any values."""
    return build_synthetic_customers(
        spark, read_table(spark, data_dir, CUSTOMERS).count(), seed
    )


def generate_accounts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one synthetic active account per customer, opened within the last three years."""
    return build_synthetic_accounts(read_table(spark, data_dir, CUSTOMERS), seed)


def generate_transactions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic ledger using the source row count, accounts and branches."""
    ledger, accounts, branches = read_tables(
        spark, data_dir, TRANSACTIONS, ACCOUNTS, BRANCHES
    )
    return build_synthetic_transactions(accounts, branches, ledger.count(), seed)
