"""Exactly-once micro-batch processing, and replay of a table as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schema import Table
from tallyhouse.session import session_settings
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Commit, Warehouse

BatchHandler = Callable[[Commit, DataFrame], object]

REPLAY_DELIVERIES = 3
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files under ``path`` recursively as a stream."""
    return spark.readStream.schema(table.ddl).parquet(path, recursiveFileLookup=True)


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
    unique: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, with one warehouse commit per micro-batch.

    The query stops after processing all available input unless given a trigger interval, such as
    ``every="1 minute"``. If it stops between a commit and Spark's checkpoint, Spark redelivers the
    batch, which is skipped based on the committed batch id. A new deployment restarts the stream
    from the beginning.

    If ``unique`` is set, rows are deduplicated on that column across all batches. Keys are kept in
    RocksDB without a watermark, so a batch only incurs the cost of its own lookups.
    """
    last_commit = warehouse.find(_commit_label(name))
    last_batch_id = last_commit.notes["batch"] if last_commit else -1

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            # Evaluating the batch updates Spark's state store, so do it once even when skipping.
            df = materialize(batch) if unique else batch
            if batch_id > last_batch_id:
                with warehouse.begin(_commit_label(name)) as commit:
                    commit.version.notes["batch"] = batch_id
                    handler(commit, df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(stream.sparkSession, STATE_SETTINGS):
        return (
            (stream.dropDuplicates([unique]) if unique else stream)
            .writeStream.foreachBatch(commit_batch)
            .option(
                "checkpointLocation",
                f"{get_checkpoint_dir(warehouse, name)}/checkpoint",
            )
            .trigger(**trigger)
            .start()
        )


def get_checkpoint_dir(warehouse: Warehouse, name: str) -> str:
    """Return the stream's checkpoint directory for the warehouse's current deployment."""
    return f"{warehouse.location}/streams/{name}-{warehouse.current().deployment}"


def read_rows_appended_by_stream(
    warehouse: Warehouse, name: str, table: Table
) -> DataFrame:
    """Read only the rows that the stream ``name`` appended to a table shared with other writers."""
    return warehouse.read_folders(
        table, warehouse.written_under(_commit_label(name), table)
    )


def _commit_label(name: str) -> str:
    return f"stream {name}"


def replay(
    warehouse: Warehouse,
    data_dir: str,
    table: Table,
    name: str,
    handler: BatchHandler,
    order: str = "seq",
    num_deliveries: int = REPLAY_DELIVERIES,
    unique: str | None = None,
) -> None:
    """Replay an input table as a stream, split into deliveries by ascending ``order``.

    The stream resumes from its checkpoint for each delivery. A rerun continues where the previous
    run stopped, then delivers any rows added to the table since. Raises ``ValueError`` if an added
    row does not sort after all rows already delivered.
    """
    spark = warehouse.spark
    checkpoint_dir = get_checkpoint_dir(warehouse, name)
    outbox = f"{checkpoint_dir}/outbox"
    inbox = f"{checkpoint_dir}/inbox"
    df = read_table(spark, data_dir, table)
    staging_dir = files.unique_name(f"{outbox}.draft")
    is_rerun = files.exists(spark, outbox)
    if not is_rerun:
        _write_deliveries(df, order, num_deliveries, staging_dir)
        files.move(spark, staging_dir, outbox)

    def process_available() -> None:
        stream = read_file_stream(spark, inbox, table)
        start_stream(stream, warehouse, name, handler, unique=unique).awaitTermination()

    if files.exists(spark, inbox):
        process_available()
    pending = [
        int(folder.removeprefix("delivery="))
        for folder in files.list_names(spark, outbox)
    ]
    for delivery in sorted(pending):
        files.move(
            spark, f"{outbox}/delivery={delivery}", f"{inbox}/delivery-{delivery}"
        )
        process_available()
    if is_rerun and not (new_rows := _get_undelivered_rows(df, inbox, order)).isEmpty():
        new_rows.write.parquet(staging_dir)
        files.move(spark, staging_dir, files.unique_name(f"{inbox}/addition"))
        process_available()


def _get_undelivered_rows(df: DataFrame, inbox: str, order: str) -> DataFrame:
    spark = df.sparkSession
    if not files.exists(spark, inbox):
        return df
    delivered = spark.read.schema(df.schema).parquet(inbox, recursiveFileLookup=True)
    new_rows = materialize(df.subtract(delivered))
    if not new_rows.filter(
        col(order) <= delivered.agg(F.max(order)).first()[0]
    ).isEmpty():
        raise ValueError(
            f"rows were added whose {order} is not after all that were delivered"
        )
    return new_rows


def _write_deliveries(
    df: DataFrame, order: str, num_deliveries: int, path: str
) -> None:
    """Write rows partitioned by quantiles of ``order``, without a shuffle. Ties stay together."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    bounds = (
        df.agg(percentile_approx(order, quantiles, 100 * num_deliveries)).first()[0]
        or []
    )
    delivery = coalesce(
        *(
            when(col(order) <= upper_bound, i)
            for i, upper_bound in enumerate(bounds[:-1])
        ),
        lit(num_deliveries - 1),
    )
    df.withColumn("delivery", delivery).write.parquet(path, partitionBy="delivery")
