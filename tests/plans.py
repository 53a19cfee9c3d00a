"""Helpers for inspecting a job's physical plans, including those of intermediate writes."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the maximum number of rows written by any shuffle in its plan."""

    def visit(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if name.endswith("QueryStage"):
            return visit(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        children = node.children()
        return max(
            [written, *(visit(children.apply(i)) for i in range(children.size()))]
        )

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Record the physical plan of every Parquet write in the block, grouped by session."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans[writer._df.sparkSession].append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
