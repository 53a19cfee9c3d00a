"""Holdings by customer and by risk tier.

Data is pre-aggregated by account before the first join and by customer before the next, so neither
a high-volume account nor a customer with many accounts creates a hot join key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tallyhouse.functions.money import money_sum, coalesce_zero, signed_amount
from tallyhouse.operators.balances import compute_account_balances
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyhouse.sources.tables import read_tables


def aggregate_exposure_by_tier(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate balances by risk tier and account type where ``is_active`` is true or null."""
    holdings = (
        accounts.filter("is_active IS NOT false")
        .join(compute_account_balances(transactions), "account_id", "left")
        .groupBy("customer_id", "account_type")
        .agg(
            count("*").alias("accounts"),
            expr("count_if(balance < 0) AS overdrawn_accounts"),
            F.sum("balance").alias("total_balance"),
            expr("sum(if(balance < 0, -balance, 0)) AS overdrawn_amount"),
        )
    )
    tiers = customers.selectExpr("customer_id", "risk_tier", "true AS is_known")
    return (
        holdings.join(tiers, "customer_id", "left")
        .groupBy("risk_tier", "account_type")
        .agg(
            F.sum("accounts").alias("accounts"),
            count("is_known").alias("customers"),
            F.sum("overdrawn_accounts").alias("overdrawn_accounts"),
            money_sum("total_balance").alias("total_balance"),
            money_sum("overdrawn_amount").alias("overdrawn_amount"),
        )
    )


def risk_tier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum balances and overdrafts of open accounts by the owner's risk tier and account type."""
    return aggregate_exposure_by_tier(
        *read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS, CUSTOMERS)
    )


def positions(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per customer. The main branch has the most transactions (ties: lowest id)."""
    account_branch_totals = transactions.groupBy("account_id", "branch_id").agg(
        count("*").alias("row_count"),
        F.sum(signed_amount()).alias("balance"),
        F.max("execution_timestamp").alias("last_executed_at"),
    )
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        F.sum("balance").alias("balance"),
        F.max("last_executed_at").alias("last_executed_at"),
    ]
    main_branch = F.min(
        expr("if(branch_id IS NULL, NULL, struct(-row_count, branch_id))")
    )
    owners = accounts.select("account_id", "customer_id")
    activity = (
        lookup_join(account_branch_totals, owners, "account_id", like=transactions)
        .groupBy("customer_id", "branch_id")
        .agg(*agg_exprs)
        .groupBy("customer_id")
        .agg(*agg_exprs, main_branch["branch_id"].alias("main_branch_id"))
    )
    holdings = accounts.groupBy("customer_id").agg(
        count("*").alias("accounts"), count_if("is_active").alias("active_accounts")
    )
    return (
        customers.join(holdings, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            coalesce_zero("accounts", "bigint").alias("accounts"),
            coalesce_zero("active_accounts", "bigint").alias("active_accounts"),
            coalesce_zero("row_count", "bigint").alias("total_transactions"),
            coalesce_zero("balance").alias("total_balance"),
            "last_executed_at",
            "main_branch_id",
        )
    )


def customer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's holdings, activity and main branch across all their accounts."""
    return positions(*read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS, CUSTOMERS))
