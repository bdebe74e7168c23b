"""Land downloaded payloads as dated bronze files.

The task that reads a payload extracts it once, in chunks, to a staging folder. Only small metadata
rows are shuffled to select the latest download for each file name. The selected files are then
committed by renaming, so readers never see a partial file.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.columns import require_columns
from vitalake.operators.python_rows import flat_map_rows
from vitalake.operators.reshape import latest_per_key
from vitalake.sources.archives import IS_ARCHIVE, UnusableDownload, open_content
from vitalake.sources.bronze import snapshot_file_name
from vitalake.sources.folders import encode_file_name
from vitalake.sources.schemas import DOWNLOADS
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import overwrite_dataset
from vitalake.storage.files import absolute_uri, staging_folder
from vitalake.storage.workspace import checkpointed, new_scratch_path

BRONZE = "bronze"
REPORT = "landing_report"
REJECTS = "rejected_downloads"

REPORT_SCHEMA = (
    "download_id bigint, file_name string, fetched_at timestamp_ntz, status string, "
    "member string, content_bytes bigint, content_sha256 string"
)

# Downloads with the same file name share a date, so they are ordered by time of day, then by ID.
_CLAIM_VERSION_SQL = (
    "concat_ws('_', date_format(fetched_at, 'HHmmssSSSSSS'), download_id)"
)


@contextmanager
def landing(
    downloads: DataFrame, bronze_dir: str, claims_dir: str | None = None
) -> Iterator[DataFrame]:
    """Stage the downloads and yield a lazily evaluated status report.

    Write the report inside the `with` block: evaluating it is what commits the staged files.

    The latest valid download for each file name is 'landed', unless a newer download claimed that
    name in `claims_dir` during an earlier call. The other valid downloads are 'replaced'.
    Invalid downloads are 'empty', 'corrupt' or 'no_member'.
    """
    require_columns(downloads, DOWNLOADS.names, "downloads")
    spark = downloads.sparkSession
    named_downloads = downloads.select(
        "download_id",
        snapshot_file_name("source_name", "fetched_at").alias("file_name"),
        F.expr("cast(fetched_at AS timestamp_ntz) AS fetched_at"),
        F.expr(f"{IS_ARCHIVE} AS is_archive"),
        "payload",
    )
    with staging_folder(spark, bronze_dir) as staging_dir:
        stage_download = partial(
            _stage_download, *_resolve_arrow_path(spark, staging_dir)
        )
        staged = checkpointed(
            flat_map_rows(
                named_downloads, stage_download, f"{REPORT_SCHEMA}, staged_path string"
            )
        )

        valid_downloads = staged.filter("staged_path IS NOT NULL")
        latest_downloads = get_latest_downloads(valid_downloads).selectExpr(
            "staged_path", "file_name", f"{_CLAIM_VERSION_SQL} AS claim"
        )
        # On an object store a rename is a copy, so commit with the same parallelism as staging.
        num_partitions = max(staged.rdd.getNumPartitions(), 1)
        claims = claims_dir and _resolve_arrow_path(spark, claims_dir)
        commit_file = partial(
            _commit_staged_file, *_resolve_arrow_path(spark, bronze_dir), claims=claims
        )
        files_to_commit = latest_downloads.repartition(num_partitions, "file_name")
        committed_files = flat_map_rows(
            files_to_commit, commit_file, "staged_path string, outcome string"
        )

        with_outcome = valid_downloads.join(committed_files, "staged_path", "left")
        with_status = with_outcome.withColumn(
            "status", F.expr("coalesce(outcome, 'replaced')")
        )
        rejected = staged.filter("staged_path IS NULL")
        yield rejected.unionByName(with_status.drop("outcome")).drop("staged_path")


def get_latest_downloads(valid_downloads: DataFrame) -> DataFrame:
    """Return the latest download for each file name, breaking ties by highest ID."""
    return latest_per_key(valid_downloads, ["file_name"], ["fetched_at", "download_id"])


def rejected_downloads(report: DataFrame) -> DataFrame:
    """Return the downloads in a report that had no usable data, with the rejection reason."""
    rejected = report.filter("status NOT IN ('landed', 'replaced')")
    return rejected.selectExpr("download_id", "file_name", "status AS reason")


def land_downloads(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Write the bronze files, the rejects and a per-download report, and return the report."""
    with landing(downloads, f"{output_dir}/{BRONZE}") as pending_report:
        report = overwrite_dataset(pending_report, f"{output_dir}/{REPORT}")
    overwrite_dataset(rejected_downloads(report), f"{output_dir}/{REJECTS}")
    return report


def archive_landing(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract downloads to dated bronze files and return the status of each download."""
    downloads = read_table(spark, tables_dir, "downloads")
    return land_downloads(
        downloads, output_dir or new_scratch_path(spark, "landing")
    ).drop("fetched_at")


def _resolve_arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path for use in tasks.

    PyArrow uses the `s3` scheme where Hadoop uses `s3a` or `s3n`.
    """
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", absolute_uri(spark, path)))


def _stage_download(
    file_system: fs.FileSystem,
    folder: str,
    payload: bytes | None,
    is_archive: bool,
    **row,
) -> Iterator[dict]:
    """Extract a download to staging. Each attempt uses a unique path, so retries can't collide."""
    path = f"{folder}/{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    size = 0
    try:
        member, chunks = open_content(payload, is_archive)
        with file_system.open_output_stream(path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
                digest.update(chunk)
                size += len(chunk)
    except UnusableDownload as error:
        yield row | {"status": error.reason}
    else:
        content_metadata = {
            "member": member,
            "content_bytes": size,
            "content_sha256": digest.hexdigest(),
        }
        yield row | content_metadata | {"staged_path": path}


def _try_claim_file_name(
    file_system: fs.FileSystem, folder: str, file_name: str, claim: str
) -> bool:
    """Write an empty marker file for `claim` and return whether it is the latest for `file_name`."""
    marker_dir = f"{folder}/{encode_file_name(file_name)}"
    file_system.create_dir(marker_dir)
    file_system.open_output_stream(f"{marker_dir}/{claim}").close()
    existing_claims = (
        entry.base_name
        for entry in file_system.get_file_info(fs.FileSelector(marker_dir))
    )
    return claim == max(
        existing_claims, key=lambda name: [int(part) for part in name.split("_")]
    )


def _commit_staged_file(
    file_system: fs.FileSystem,
    folder: str,
    staged_path: str,
    file_name: str,
    claim: str = "",
    claims: tuple[fs.FileSystem, str] | None = None,
) -> Iterator[dict]:
    """Move a staged file to its final path unless a newer claim exists. Idempotent on retry."""
    if claims and not _try_claim_file_name(*claims, file_name, claim):
        return
    target_path = f"{folder}/{encode_file_name(file_name)}"
    try:
        file_system.move(staged_path, target_path)
    except OSError:
        staged_info, target_info = file_system.get_file_info([staged_path, target_path])
        if staged_info.is_file or not target_info.is_file:
            raise
    yield {"staged_path": staged_path, "outcome": "landed"}
