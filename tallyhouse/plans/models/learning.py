"""Helpers for reproducible model training with MLlib."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

EXAMPLES_PER_TASK = 50_000


def assemble_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(df)


def repartition_deterministically(
    df: DataFrame, row_count: int, key_columns: Sequence[str]
) -> DataFrame:
    """Repartition and sort by a unique key, deriving the partition count from ``row_count``.

    MLlib samples by partition and row position, so a seed is only reproducible on the same layout.
    """
    return df.repartition(
        math.ceil(row_count / EXAMPLES_PER_TASK), *key_columns
    ).sortWithinPartitions(*key_columns)


def train_probability_model(
    training_df: DataFrame,
    key_columns: Sequence[str],
    feature_columns: Sequence[str],
    label_column: str,
    seed: int,
) -> RandomForestRegressionModel | None:
    """Fit a model of the probability that ``label_column`` is true. Return None for empty input.

    A random forest regressor on 0/1 labels predicts the positive rate among similar examples and,
    unlike a classifier, handles single-class training data. Trees differ by feature subsampling
    only: bootstrapping is disabled because resampling a tiny dataset can yield an empty sample.
    """
    row_count = training_df.count()
    if not row_count:
        return None
    label = col(label_column).cast("double")
    labelled_df = repartition_deterministically(
        training_df, row_count, key_columns
    ).withColumn("label", label)
    regressor = RandomForestRegressor(
        numTrees=30, maxDepth=6, minInstancesPerNode=3, bootstrap=False, seed=seed
    )
    return regressor.fit(assemble_features(labelled_df, feature_columns))


def predict_probability(
    df: DataFrame,
    model: RandomForestRegressionModel | None,
    feature_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add the predicted probability as ``output_column``, defaulting to 0.5 if ``model`` is None."""
    if model is None:
        return df.withColumn(output_column, lit(0.5))
    predictions_df = model.transform(assemble_features(df, feature_columns))
    return predictions_df.select(
        *df.columns, F.round("prediction", 9).alias(output_column)
    )
