"""Load the customer and account dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from tallyhouse.operators.constraints import (
    LOADED,
    apply_defaults,
    conform_to_schema,
    validate_rows,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keys import assign_surrogate_keys
from tallyhouse.plans.loads.steps import (
    append_accounts,
    append_lines,
    load_once,
    open_warehouse,
    build_quarantine_table,
    with_lineage_columns,
)
from tallyhouse.schema import (
    ACCOUNTS,
    CUSTOMERS,
    DEFAULT_LOAD_TIME,
    STAGED_ACCOUNTS,
    STAGED_CUSTOMERS,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, read_tables, union_all
from tallyhouse.sources.warehouse import Commit


def bulk_append(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Validate and append staged customers, then return the full customers table.

    If several valid rows share a new email, only the first is loaded.
    """
    warehouse = open_warehouse(spark, data_dir, location, [CUSTOMERS])
    staged_customers = read_table(spark, data_dir, STAGED_CUSTOMERS)
    load_once(
        warehouse,
        "append customers",
        [staged_customers],
        lambda commit: append_lines(
            commit, STAGED_CUSTOMERS, staged_customers, load_time
        ),
    )
    return warehouse.read(CUSTOMERS)


def append_returning_keys(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Insert new customers and then their accounts, and return each account's surrogate keys."""
    warehouse = open_warehouse(spark, data_dir, location, [CUSTOMERS, ACCOUNTS])
    staged_customers, staged_accounts = read_tables(
        spark, data_dir, STAGED_CUSTOMERS, STAGED_ACCOUNTS
    )

    def append_dimensions(commit: Commit) -> None:
        append_lines(commit, STAGED_CUSTOMERS, staged_customers, load_time)
        append_accounts(commit, staged_accounts, load_time)

    version = load_once(
        warehouse,
        "append customers and accounts",
        [staged_customers, staged_accounts],
        append_dimensions,
    )
    first_new_key = (
        warehouse.written_by(version, CUSTOMERS).select(F.min("customer_id")).scalar()
    )
    is_new = coalesce(col("customer_id") >= first_new_key, lit(False))
    return warehouse.written_by(version, with_lineage_columns(ACCOUNTS)).select(
        "line_id",
        "account_id",
        "customer_id",
        is_new.alias("new_customer"),
        "account_type",
        "is_active",
        "opened_date",
    )


def merge_customers(
    commit: Commit, staged_customers: DataFrame, load_time: datetime
) -> None:
    """Upsert customers by email, using the last valid staged row for each email."""
    existing = commit.read(CUSTOMERS)
    updatable_cols = ("full_name", "risk_tier")
    validated = validate_rows(staged_customers, CUSTOMERS)
    is_valid = col("status") == LOADED
    latest_per_email = (
        conform_to_schema(validated.filter(is_valid), CUSTOMERS)
        .groupBy("email")
        .agg(F.max(struct("line_id", *updatable_cols)).alias("sent"))
    )
    existing_with_updates = lookup_join(
        existing, latest_per_email, "email", "left"
    ).withColumns(
        {
            name: expr(f"if(sent IS NULL, {name}, sent.{name})")
            for name in updatable_cols
        }
    )
    unmatched = latest_per_email.join(
        existing.select("email").distinct(), "email", "left_anti"
    )
    inserts = materialize(unmatched.select("email", "sent.*"))
    new_customers = assign_surrogate_keys(inserts, CUSTOMERS.key, ["line_id"], existing)
    commit.replace(
        CUSTOMERS,
        union_all(
            [existing_with_updates, apply_defaults(new_customers, CUSTOMERS, load_time)]
        ),
    )
    commit.append(build_quarantine_table(STAGED_CUSTOMERS), validated.filter(~is_valid))


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Upsert staged customers by email, and return every customer with its merge ``action``."""
    warehouse = open_warehouse(spark, data_dir, location, [CUSTOMERS])
    staged_customers = read_table(spark, data_dir, STAGED_CUSTOMERS)
    previous_values = warehouse.read(CUSTOMERS).selectExpr(
        "customer_id", "(full_name, risk_tier) AS was"
    )
    load_once(
        warehouse,
        "merge customers",
        [staged_customers],
        lambda commit: merge_customers(commit, staged_customers, load_time),
    )
    action = (
        when(isnull("was"), "inserted")
        .when(expr("was <=> (full_name, risk_tier)"), "unchanged")
        .otherwise("updated")
    )
    with_previous_values = warehouse.read(CUSTOMERS).join(
        previous_values, "customer_id", "left"
    )
    return with_previous_values.select(*CUSTOMERS.columns, action.alias("action"))
