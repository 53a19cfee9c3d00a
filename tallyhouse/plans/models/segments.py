"""Behavioral segmentation of accounts into peer groups using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    ln,
    log1p,
    struct,
)

from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.functions.money import is_deposit
from tallyhouse.plans.models.learning import (
    repartition_deterministically,
    assemble_features,
)
from tallyhouse.schema import TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

FEATURES = ("log_transactions", "log_size", "deposit_share")
SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)

Point = Sequence[float]


def _round_for_determinism(value: float) -> float:
    """Round to 9 significant digits, as floating-point sums vary with task completion order."""
    return float(f"{value:.9g}")


def _scale_features(accounts: DataFrame) -> DataFrame:
    """Add feature columns scaled to unit standard deviation. Constant features become 0."""
    stddevs = accounts.selectExpr(
        *(
            f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
            for name in FEATURES
        )
    ).first()
    return accounts.withColumns(
        {
            scaled_col: (
                col(name) / _round_for_determinism(stddev) if stddev else lit(0.0)
            )
            for scaled_col, name, stddev in zip(SCALED_FEATURES, FEATURES, stddevs)
        }
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""

    def distance_struct_sql(segment: int, centroid: Point) -> str:
        squared_diffs = (
            f"pow({scaled_col} - ({coord:.17e}), 2)"
            for scaled_col, coord in zip(SCALED_FEATURES, centroid)
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"

    candidates = ", ".join(
        distance_struct_sql(*indexed_centroid)
        for indexed_centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({candidates}))")


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> list[Point]:
    """Fit centroids to distinct weighted points, reinitializing any empty clusters."""
    num_points = points.count()
    if num_points <= num_segments:
        return sorted(points.select(*SCALED_FEATURES).collect()) or [
            (0.0,) * len(SCALED_FEATURES)
        ]
    k_means = KMeans(k=num_segments, weightCol="count", tol=0.01, maxIter=50, seed=seed)
    model = k_means.fit(
        assemble_features(
            repartition_deterministically(points, num_points, SCALED_FEATURES),
            SCALED_FEATURES,
        )
    )
    centroids = sorted(
        [_round_for_determinism(coord) for coord in centroid]
        for centroid in model.clusterCenters()
    )
    while True:
        assignments = points.select(
            *SCALED_FEATURES, _nearest_centroid(centroids).alias("nearest")
        )
        non_empty_segments, farthest_point = assignments.agg(
            collect_set("nearest.segment"),
            F.max(struct("nearest.distance", *SCALED_FEATURES)),
        ).first()
        centroids = [centroids[segment] for segment in sorted(non_empty_segments)]
        if len(centroids) == num_segments:
            return centroids
        centroids.append(farthest_point[1:])


def cluster_accounts(
    transactions: DataFrame, num_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each account's log count, log mean amount, deposit share and 0-based ``segment``."""
    transaction_count = count("*")
    account_features = materialize(
        transactions.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            ln(transaction_count).alias("log_transactions"),
            log1p(F.sum(F.abs("amount")) / transaction_count).alias("log_size"),
            (count_if(is_deposit()) / transaction_count).alias("deposit_share"),
        )
    )
    scaled = _scale_features(account_features)
    centroids = _fit_centroids(
        materialize(scaled.groupBy(*SCALED_FEATURES).count()), num_segments, seed
    )
    return scaled.select(
        *account_features.columns,
        _nearest_centroid(centroids)["segment"].alias("segment"),
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five behavioral segments to use as peer groups for monitoring."""
    return cluster_accounts(read_table(spark, data_dir, TRANSACTIONS))
