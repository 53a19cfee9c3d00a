"""Detect anomalies masked by larger ones by iteratively applying the rule to unflagged rows.

The ledger is not rescanned for each iteration. A *level* is one of an account's distinct amounts.
The unflagged rows are always those at or below some level, so one running sum over the levels
gives the mean for every possible iteration. Flagging stops at the highest level that is not an
anomaly among the amounts at or below it. Only the levels above that cutoff are then scanned, in
descending order, to find where each iteration starts.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    element_at,
    expr,
    inline,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.money import exceeds_mean, safe_divide
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.measures import group_sum, latest, row_number, running_sum
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.detection.anomalies import ANOMALY_FACTOR, is_anomaly
from tallyhouse.schema import MONEY_SUM, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, union_all

LEVELS_PER_PASS = 10_000


def find_iterative_anomalies(
    transactions: DataFrame,
    factor: int | Decimal = ANOMALY_FACTOR,
    levels_per_walk: int = LEVELS_PER_PASS,
) -> DataFrame:
    """Return the rows flagged in any iteration, with ``round_no`` and the mean each exceeded."""
    account_txns = transactions.filter("account_id IS NOT NULL").select(
        "transaction_id", "account_id", "amount"
    )
    levels = materialize(_find_flagged_levels(account_txns, factor))
    iteration_starts = _find_iteration_starts(levels, factor, levels_per_walk)
    levels_with_starts = materialize(
        levels.join(iteration_starts, ["account_id", "amount"], "left")
    )
    iterations = OrderedGroups(
        levels_with_starts, ["account_id"], [-col("amount")]
    ).scan(
        levels_with_starts,
        round_no=running_sum(isnotnull("mean").cast("int")),
        round_mean=latest("mean"),
    )
    iterations = iterations.select(
        "account_id", "amount", col("round_no").cast("int"), "round_mean"
    )
    flagged_txns = lookup_join(
        account_txns, materialize(iterations), ["account_id", "amount"]
    )
    return flagged_txns.select(*account_txns.columns, "round_no", "round_mean")


def _is_flagged(start_level: Column, amount: Column, factor: int | Decimal) -> Column:
    """Check whether the iteration starting at ``start_level`` flags ``amount``."""
    return exceeds_mean(
        amount, start_level["amount_sum"], start_level["row_count"], factor
    )


def _find_flagged_levels(transactions: DataFrame, factor: int | Decimal) -> DataFrame:
    """Return the distinct amounts flagged in any iteration, with their cumulative count and sum."""
    by_amount = OrderedGroups(transactions, ["account_id"], ["amount"])
    distinct_amounts = by_amount.merge_ties(
        transactions, count("*").alias("repeats"), F.sum("amount").alias("subtotal")
    )
    running_totals = {
        "row_count": running_sum("repeats"),
        "amount_sum": running_sum("subtotal"),
    }
    levels = materialize(
        by_amount.scan(distinct_amounts, **running_totals).drop("repeats", "subtotal")
    )
    stop_flag = (~is_anomaly(factor)).cast("int")
    return (
        by_amount.scan(
            levels, stops_so_far=running_sum(stop_flag), stops=group_sum(stop_flag)
        )
        .filter(is_anomaly(factor) & expr("stops_so_far = stops"))
        .select("account_id", "amount", "row_count", col("amount_sum").cast(MONEY_SUM))
    )


def _find_iteration_starts(
    levels: DataFrame, factor: int | Decimal, levels_per_walk: int
) -> DataFrame:
    """Return one row per account and iteration, with its highest ``amount`` and initial ``mean``.

    Each pass collects an account's top ``levels_per_walk`` levels into one task. If more remain,
    those flagged by the last iteration are filtered out in parallel and the next pass processes
    the rest.
    """

    def accumulate_starts(starts: Column, level: Column) -> Column:
        already_flagged = _is_flagged(element_at(starts, -1), level["amount"], factor)
        return when(already_flagged, starts).otherwise(array_append(starts, level))

    levels_desc = sort_array(
        collect_list(struct("amount", "row_count", "amount_sum")), False
    )
    starts_per_pass = []
    while True:
        by_amount_desc = OrderedGroups(levels, ["account_id"], [-col("amount")])
        pass_result = materialize(
            by_amount_desc.scan(levels, place=row_number())
            .filter(col("place") <= levels_per_walk)
            .groupBy("account_id")
            .agg(levels_desc.alias("levels"))
            .select(
                "account_id",
                aggregate("levels", F.slice("levels", 1, 1), accumulate_starts).alias(
                    "starts"
                ),
                (size("levels") == levels_per_walk).alias("may_go_on"),
            )
        )
        starts_per_pass.append(pass_result.select("account_id", inline("starts")))
        last_start = element_at("starts", -1).alias("last")
        pending_accounts = pass_result.filter("may_go_on").select(
            "account_id", last_start
        )
        if pending_accounts.isEmpty():
            break
        pending_levels = lookup_join(levels, pending_accounts, "account_id")
        unflagged_levels = pending_levels.filter(
            ~_is_flagged(col("last"), col("amount"), factor)
        )
        levels = materialize(unflagged_levels.drop("last"))
    mean = safe_divide(col("amount_sum"), col("row_count")).alias("mean")
    return union_all(starts_per_pass).select("account_id", "amount", mean)


def iterated_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the three-times-mean rule to unflagged rows until no new anomalies are found."""
    return find_iterative_anomalies(read_table(spark, data_dir, TRANSACTIONS))
