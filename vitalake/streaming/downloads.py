"""Streaming ingestion of downloads into bronze files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalake.plans.landing import (
    BRONZE,
    REJECTS,
    REPORT,
    REPORT_SCHEMA,
    landing,
    get_latest_downloads,
    rejected_downloads,
)
from vitalake.storage.datasets import overwrite_dataset
from vitalake.storage.workspace import new_scratch_path
from vitalake.streaming.replay import replay
from vitalake.streaming.runtime import start

CLAIMS = "file_claims"


def start_landing(
    downloads: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start the bronze landing query. Late-arriving downloads never overwrite newer ones.

    Each micro-batch writes its own report and rejects partitions, and looks up existing claims
    only for its own file names. Reprocessing a batch after a restart is idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with landing(
            batch_df, f"{output_dir}/{BRONZE}", f"{output_dir}/{CLAIMS}"
        ) as pending_df:
            report_df = overwrite_dataset(
                pending_df, f"{output_dir}/{REPORT}/batch={batch_id}"
            )
        overwrite_dataset(
            rejected_downloads(report_df), f"{output_dir}/{REJECTS}/batch={batch_id}"
        )

    return start(
        downloads.writeStream.foreachBatch(process_batch), output_dir, interval
    )


def read_landed_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the name, download ID, size and SHA-256 checksum of each bronze file."""
    report_df = spark.read.schema(REPORT_SCHEMA).parquet(f"{output_dir}/{REPORT}")
    latest_df = get_latest_downloads(report_df.filter("status = 'landed'"))
    return latest_df.select(
        "file_name", "download_id", "content_bytes", "content_sha256"
    )


def stream_archive_landing(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay stored downloads into a bronze directory and return the landed file metadata."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    replay(spark, tables_dir, ["downloads"], start_landing, output_dir)
    return read_landed_files(spark, output_dir)
