"""Infer counterparties by matching transfers to deposits, since the ledger records no payee.

Transfers and deposits with an account and a timestamp are *legs*. A *link* is a timestamp and
amount shared by exactly one transfer and one deposit, on different accounts. Legs are aggregated
by timestamp and amount rather than self-joined, so a batch of identical legs produces no pairs.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from tallyhouse.functions.money import is_deposit, money_sum
from tallyhouse.operators.balances import filter_timeline_rows
from tallyhouse.operators.graph import connected_components, find_earliest_arrivals
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import compute_account_statistics
from tallyhouse.plans.detection.salami import (
    MAX_ALLOWED_REPEATS,
    has_repeated_constant_amount,
)
from tallyhouse.schema import DEPOSIT, TRANSACTIONS, TRANSFER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

IS_LINK = "transfers = 1 AND deposits = 1 AND source <> target"


def _aggregate_transfer_legs(transactions: DataFrame) -> DataFrame:
    legs = filter_timeline_rows(transactions).filter(
        col("transaction_type").isin(TRANSFER, DEPOSIT)
    )
    is_deposit_leg = is_deposit()
    account_id = col("account_id")
    return legs.groupBy("execution_timestamp", "amount").agg(
        count_if(~is_deposit_leg).alias("transfers"),
        count_if(is_deposit_leg).alias("deposits"),
        F.max(when(~is_deposit_leg, account_id)).alias("source"),
        F.max(when(is_deposit_leg, account_id)).alias("target"),
        F.max(when(is_deposit_leg, col("transaction_id"))).alias("deposit_id"),
    )


def build_transfer_links(transactions: DataFrame) -> DataFrame:
    """Return matched transfer-deposit pairs as ``(source, target, at, amount)``."""
    links = _aggregate_transfer_legs(transactions).filter(IS_LINK)
    return links.selectExpr("source", "target", "execution_timestamp AS at", "amount")


def with_counterparty(transactions: DataFrame) -> DataFrame:
    """Label each transfer as matched (with its payee), unmatched (no deposit) or ambiguous."""
    join_keys = ["execution_timestamp", "amount"]
    transfers = transactions.filter(col("transaction_type") == TRANSFER).select(
        "transaction_id", "account_id", *join_keys
    )
    candidates = _aggregate_transfer_legs(transactions).filter(
        "transfers > 0 AND deposits > 0"
    )
    status = (
        when(expr("account_id IS NULL OR deposits IS NULL"), "unmatched")
        .when(expr(IS_LINK), "matched")
        .otherwise("ambiguous")
    )
    return (
        lookup_join(transfers, candidates, join_keys, "left")
        .withColumn("status", status)
        .selectExpr(
            "transaction_id",
            "account_id",
            "amount",
            "status",
            "if(status = 'matched', deposit_id, NULL) AS deposit_id",
            "if(status = 'matched', target, NULL) AS to_account_id",
        )
    )


def match_transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each transfer's payee from the deposit with the same timestamp and amount."""
    return with_counterparty(read_table(spark, data_dir, TRANSACTIONS))


def find_salami_collectors(
    transactions: DataFrame,
    amount_threshold: Decimal = Decimal("1.00"),
    count_threshold: int = MAX_ALLOWED_REPEATS,
) -> DataFrame:
    """Find accounts with many incoming links of a positive amount under ``amount_threshold``."""
    micro_transfers = build_transfer_links(
        transactions.filter((col("amount") > 0) & (col("amount") < amount_threshold))
    )
    return (
        micro_transfers.groupBy(col("target").alias("account_id"))
        .agg(
            count("*").alias("slices"),
            count_distinct("source").alias("payers"),
            money_sum("amount").alias("collected"),
            F.min("at").alias("first_slice_at"),
            F.max("at").alias("last_slice_at"),
        )
        .filter(col("slices") > count_threshold)
    )


def salami_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salami-slicing recipients: accounts that receive more than three transfers under 1.00.

    The salami alert misses these when the amounts vary or the account has other activity.
    """
    return find_salami_collectors(read_table(spark, data_dir, TRANSACTIONS))


def find_account_networks(transactions: DataFrame) -> DataFrame:
    """Return each linked account with its network, identified by the network's lowest account id."""
    links = materialize(build_transfer_links(transactions))
    components = connected_components(links)
    outgoing_totals = links.groupBy(col("source").alias("node")).agg(
        count("*").alias("links"), F.sum("amount").alias("amount")
    )
    network_stats = (
        components.join(outgoing_totals, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("network_id"),
            count("*").alias("network_accounts"),
            F.sum("links").alias("network_links"),
            money_sum("amount").alias("network_amount"),
        )
    )
    account_networks = lookup_join(components, network_stats, "component").drop(
        "component"
    )
    return account_networks.withColumnRenamed("node", "account_id")


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components of the transfer graph to help scope a case."""
    return find_account_networks(read_table(spark, data_dir, TRANSACTIONS))


def trace_funds_from(transactions: DataFrame, suspects: DataFrame) -> DataFrame:
    """Find other accounts reachable from ``suspects``, with the earliest time funds could arrive.

    A path follows links with non-decreasing timestamps. ``direct`` is true if the account is one
    hop from a suspect.
    """
    links = materialize(build_transfer_links(transactions))
    source_nodes = materialize(suspects.selectExpr("account_id AS node").distinct())
    first_hops = lookup_join(
        links, source_nodes.withColumnRenamed("node", "source"), "source", "left_semi"
    )
    direct_payees = first_hops.selectExpr("target AS node", "true AS direct").distinct()
    return (
        find_earliest_arrivals(links, source_nodes)
        .join(direct_payees, "node", "left")
        .selectExpr("node AS account_id", "reached_at", "direct IS NOT NULL AS direct")
    )


def money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace transfers forward in time from accounts with a salami alert."""
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    return trace_funds_from(
        transactions,
        compute_account_statistics(transactions).filter(has_repeated_constant_amount()),
    )
