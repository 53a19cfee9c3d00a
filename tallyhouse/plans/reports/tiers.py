"""Customer risk tier history (SCD Type 2) for point-in-time analysis of past activity.

A staged row whose email matches a stored customer is a tier update, effective from
``received_at``. Tiers are compared with exact, null-safe equality, and null is a valid tier.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, isnull, struct

from tallyhouse.functions.money import money_sum, signed_amount
from tallyhouse.operators.balances import filter_timeline_rows
from tallyhouse.operators.joins import many_to_many_join
from tallyhouse.operators.measures import lead_value, latest, lag_value, row_number
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.star import with_owner
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, FEED, STAGED_CUSTOMERS, Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import conform_to_schema, read_tables, union_all
from tallyhouse.sources.warehouse import store_snapshot

TIER_HISTORY = Table.plain(
    "risk_tier_history",
    customer_id="bigint",
    version="int",
    risk_tier="string",
    valid_from="timestamp_ntz",
    valid_to="timestamp_ntz",
    is_current="boolean",
)


def build_tier_history(customers: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each customer's stored tier as version 1, followed by one version per tier change."""
    tier_updates = staged.selectExpr(
        "email", "risk_tier", "received_at AS valid_from", "line_id"
    )
    matched_updates = many_to_many_join(
        tier_updates, customers.select("email", "customer_id"), ["email"]
    )
    tier_records = materialize(
        union_all(
            [
                customers.select("customer_id", "risk_tier"),
                matched_updates.drop("email"),
            ]
        )
    )
    history = OrderedGroups(tier_records, ["customer_id"], ["valid_from", "line_id"])
    changes = history.scan(tier_records, earlier=lag_value(struct("risk_tier"))).filter(
        "earlier IS NULL OR earlier.risk_tier IS DISTINCT FROM risk_tier"
    )
    versions = history.scan(
        changes, version=row_number(), valid_to=lead_value("valid_from")
    )
    return conform_to_schema(
        versions.withColumn("is_current", isnull("valid_to")), TIER_HISTORY
    )


def risk_tier_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store each customer's risk tier history as SCD Type 2 records."""
    history = build_tier_history(
        *read_tables(spark, data_dir, CUSTOMERS, STAGED_CUSTOMERS)
    )
    return store_snapshot(history, TIER_HISTORY, location)


def aggregate_flows_by_tier(
    feed: DataFrame, accounts: DataFrame, customers: DataFrame, staged: DataFrame
) -> DataFrame:
    """Aggregate flows by the owner's stored tier and their tier as of execution time.

    The as-of join unions tier updates and transactions into one timeline per email and
    forward-fills the latest update. This avoids joining each transaction to all of its owner's
    updates.
    """
    entries = filter_timeline_rows(feed).select(
        "transaction_id",
        "account_id",
        "execution_timestamp",
        signed_amount().alias("change"),
    )
    enriched_entries = with_owner(
        entries.distinct(),
        accounts.select("account_id", "customer_id"),
        customers.selectExpr("customer_id", "email", "risk_tier AS stored_tier"),
        like=entries,
    ).withColumnRenamed("execution_timestamp", "at")
    tier_updates = staged.filter("email IS NOT NULL").selectExpr(
        "email", "received_at AS at", "line_id", "struct(risk_tier) AS report"
    )
    events = materialize(union_all([enriched_entries, tier_updates]))
    # Updates have a null transaction_id, so they sort before transactions with the same timestamp.
    timeline = OrderedGroups(events, ["email"], ["at", "transaction_id", "line_id"])
    return (
        timeline.scan(events, in_force=latest("report"))
        .filter("transaction_id IS NOT NULL")
        .withColumn(
            "tier_at_time",
            expr("if(in_force IS NULL, stored_tier, in_force.risk_tier)"),
        )
        .groupBy("stored_tier", "tier_at_time")
        .agg(
            count("*").alias("total_transactions"),
            count_distinct("customer_id").alias("customers"),
            money_sum("change").alias("net_flow"),
        )
    )


def flow_by_tier_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute feed transactions to the account owner's risk tier as of execution time."""
    return aggregate_flows_by_tier(
        *read_tables(spark, data_dir, FEED, ACCOUNTS, CUSTOMERS, STAGED_CUSTOMERS)
    )
