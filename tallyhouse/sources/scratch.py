"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar(
    "short_lived"
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory, which is shared by all executors and survives executor loss.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory for a job with no explicit output location."""
    return f"{get_scratch_dir(spark)}/{files.unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives Spark accurate size statistics for join planning. It is kept until
    the application or the enclosing ``short_lived_scratch`` block exits.
    """
    spark = df.sparkSession
    folder = files.TemporaryFolder(spark, get_scratch_dir(spark))
    _scoped_temp_folders.get([]).append(folder)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Required for long-running streams."""
    folders: list[files.TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()
