"""Shared streaming utilities for file sources, triggers, checkpoints and state stores."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vitalake.storage.versions import VersionedTables

CHECKPOINT = "_checkpoint"
DEFAULT_FILES_PER_BATCH = 1000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream Parquet files from `folder`, reading at most `files_per_batch` per micro-batch."""
    limits = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _UNLIMITED_FILE_AGE}
    return spark.readStream.schema(schema).options(**limits, **options).parquet(folder)


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in `output_dir` if one exists.

    With a trigger interval such as '1 minute', the query runs indefinitely. Otherwise, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/{CHECKPOINT}"
    )


def start_snapshot_query(
    aggregated_df: DataFrame,
    output_dir: str,
    table_name: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply `transform` to a small streaming aggregate and commit a full snapshot per batch."""
    store = VersionedTables(aggregated_df.sparkSession, output_dir)
    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: store.commit({table_name: transform(batch_df)})
    )
    return start(writer, output_dir, interval)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless configured otherwise.

    The default store keeps all state on the JVM heap, so it is only suitable for bounded state.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
