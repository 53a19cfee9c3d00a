"""Unsupervised outlier scoring of transactions against their account's history.

Four features are used: amount, time of day, branch, and time since the previous transaction. Each
is compared with leave-one-out account statistics, so an outlier cannot skew its own baseline.
Accounts with little history are smoothed towards their peers, all accounts of the same type. Each
feature yields a surprisal (negative log-probability) in nats, so they sum to a joint score.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, lit, log1p, struct

from tallyhouse.operators.balances import ARRIVAL_ORDER
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.measures import lag_value
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.schema import ACCOUNTS, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_tables

# Weight of the peer prior, as an equivalent number of the account's own transactions.
PEER_WEIGHT = 3
HOURS_PER_TIME_BUCKET = 4
TIME_BUCKETS = range(24 // HOURS_PER_TIME_BUCKET)
# Log amounts and log time gaps are scored under a t distribution with these degrees of freedom.
# The variance floor prevents extreme scores for small changes in accounts with constant values.
DEGREES_OF_FREEDOM = 8
VARIANCE_FLOOR = 0.05


def _extract_features(transactions: DataFrame) -> DataFrame:
    """Extract features per transaction. ``account`` is a struct to make the join key null-safe."""
    ordered_groups = OrderedGroups(
        transactions, ["account_id"], ["execution_timestamp", *ARRIVAL_ORDER]
    )
    return ordered_groups.scan(
        transactions, before=lag_value(struct("execution_timestamp"))
    ).selectExpr(
        "transaction_id",
        "struct(account_id) AS account",
        "branch_id",
        "log1p(abs(amount)) AS size",
        "log1p(bigint(execution_timestamp - before.execution_timestamp)) AS pause",
        f"int(hour(execution_timestamp) div {HOURS_PER_TIME_BUCKET}) AS shift",
    )


def _aggregate_feature_stats(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute additive feature statistics per account (``own``) and account type (``peers``)."""
    agg_exprs = {"branch_n": "count(branch_id)", "shift_n": "count(shift)"}
    agg_exprs |= {
        f"shift_{bucket}": f"count_if(shift = {bucket})" for bucket in TIME_BUCKETS
    }
    for feature in ("size", "pause"):
        agg_exprs[f"{feature}_n"] = f"count({feature})"
        agg_exprs[f"{feature}_sum"] = f"sum({feature})"
        agg_exprs[f"{feature}_squares"] = f"sum({feature} * {feature})"
    account_types = accounts.selectExpr("struct(account_id) AS account", "account_type")
    account_stats = materialize(
        features.groupBy("account")
        .agg(
            struct(*(expr(sql).alias(name) for name, sql in agg_exprs.items())).alias(
                "own"
            )
        )
        .join(account_types, "account", "left")
        .selectExpr("account", "own", "struct(account_type) AS kind")
    )
    peer_totals = struct(*(F.sum(f"own.{name}").alias(name) for name in agg_exprs))
    return lookup_join(
        account_stats,
        account_stats.groupBy("kind").agg(peer_totals.alias("peers")),
        "kind",
    ).drop("kind")


def _z_score(feature: str) -> Column:
    """Return the feature's leave-one-out z-score, smoothed with the peer prior."""

    def smoothed_moment(sum_field: str, row_term: str) -> str:
        prior = f"{PEER_WEIGHT} * peers.{sum_field} / peers.{feature}_n"
        return f"(own.{sum_field} - {row_term} + {prior}) / (own.{feature}_n - 1 + {PEER_WEIGHT})"

    mean = smoothed_moment(f"{feature}_sum", feature)
    variance = f"{smoothed_moment(f'{feature}_squares', f'{feature} * {feature}')} - pow({mean}, 2)"
    z_score = f"({feature} - {mean}) / sqrt(greatest({variance}, {VARIANCE_FLOOR}))"
    return expr(f"if({feature} IS NULL, 0, {z_score})")


def _student_t_surprisal(z_score: Column) -> Column:
    return log1p(F.pow(z_score, 2) / DEGREES_OF_FREEDOM) * (
        (DEGREES_OF_FREEDOM + 1) / 2
    )


def _time_bucket_surprisal() -> Column:
    def bucket_count_sql(stats_col: str) -> str:
        return f"array({', '.join(f'{stats_col}.shift_{bucket}' for bucket in TIME_BUCKETS)})[shift]"

    peer_probability = (
        f"({bucket_count_sql('peers')} / (peers.shift_n - 1 + {len(TIME_BUCKETS)}))"
    )
    smoothed_count = (
        f"{bucket_count_sql('own')} - 1 + {PEER_WEIGHT} * {peer_probability}"
    )
    return expr(
        f"if(shift IS NULL, 0, ln((own.shift_n - 1 + {PEER_WEIGHT}) / ({smoothed_count})))"
    )


def compute_outlier_scores(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each transaction's four surprisals, their sum ``outlier_score``, and the top feature.

    Null features contribute 0. A time gap contributes only if it is shorter than usual.
    """
    features = materialize(_extract_features(transactions))
    branch_counts = features.groupBy("account", "branch_id").agg(
        count("*").alias("visits")
    )
    enriched = lookup_join(features, branch_counts, ["account", "branch_id"], "left")
    enriched = lookup_join(
        enriched,
        materialize(_aggregate_feature_stats(features, accounts)),
        "account",
        like=features,
    )
    surprisals = {
        "amount": _student_t_surprisal(_z_score("size")),
        "hour": _time_bucket_surprisal(),
        "branch": expr("if(branch_id IS NULL, 0, ln(own.branch_n / visits))"),
        "pace": _student_t_surprisal(least(_z_score("pause"), lit(0.0))),
    }
    top_feature = greatest(
        *(
            expr(f"struct({name}_surprise AS surprise, '{name}' AS name)")
            for name in surprisals
        )
    )
    total_score = expr(" + ".join(f"{name}_surprise" for name in surprisals))
    return enriched.select(
        "transaction_id",
        "account.account_id",
        *(
            F.round(value, 4).alias(f"{name}_surprise")
            for name, value in surprisals.items()
        ),
    ).withColumns(
        {"outlier_score": F.round(total_score, 4), "main_reason": top_feature["name"]}
    )


def transaction_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's outlier score from its amount, hour, branch and time gap."""
    return compute_outlier_scores(*read_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS))
