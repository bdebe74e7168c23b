"""Read folders of raw files into the input schemas that the jobs expect."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.lookup import broadcast_if_small
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import checkpointed, stored_meanwhile

# Characters that allow path traversal, hide a file from Spark, or break Hadoop paths.
_UNSAFE_IN_NAME = re.compile(r"^[._]|[/\\:%\x00-\x1f]")

_MAX_LINE_NO = 2**63 - 1


def encode_file_name(file_name: str) -> str:
    """Percent-encode unsafe characters in a file name; this module's readers decode them."""
    return _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", file_name)


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's files as bronze lines, split on line feeds, with a null `line_no`.

    No data is copied. Large files are read in parallel, `block` holds the start offset of each
    line's file split, and a filter on `file_name` prunes other files without opening them.
    """
    return spark.read.text(folder, lineSep="\n").select(
        _decode_file_name("_metadata.file_name").alias("file_name"),
        F.expr("bigint(NULL) AS line_no"),
        F.expr("binary(value) AS raw_line"),
        F.expr("_metadata.file_block_start AS block"),
    )


def list_scanned_files(scan: DataFrame) -> DataFrame:
    """Return the `file_name` of every input file of a scan, including zero-byte files."""
    uri_names = pa.array(
        [uri.rpartition("/")[2] for uri in scan.inputFiles()], pa.string()
    )
    files_df = scan.sparkSession.createDataFrame(pa.table({"uri_name": uri_names}))
    return files_df.select(_decode_file_name("uri_name").alias("file_name"))


def assign_header_line_numbers(scan: DataFrame, files_df: DataFrame) -> DataFrame:
    """Assign provisional line numbers, guaranteeing only that each file's header has the lowest.

    An empty sentinel line is appended to each file in `files_df` so that empty files still appear.
    The numbers are non-deterministic and valid for a single pass only.
    """
    line_no_sql = "if(block = 0, monotonically_increasing_id(), NULL) AS line_no"
    sentinel_df = files_df.selectExpr("file_name", f"{_MAX_LINE_NO}", "binary('')")
    return scan.selectExpr("file_name", line_no_sql, "raw_line").union(sentinel_df)


@contextmanager
def numbered_lines(scan: DataFrame) -> Iterator[DataFrame]:
    """Yield the scanned lines with an exact 1-based `line_no`; an empty file gets one empty line.

    The lines are materialized until the context exits. Line numbers are offset by the cumulative
    line count of the file's preceding blocks.
    """
    row_id = F.monotonically_increasing_id()
    with stored_meanwhile(
        scan.drop("line_no").withColumn("serial", row_id)
    ) as materialized_df:
        blocks_df = aggregate_by(
            materialized_df,
            ["file_name", "block"],
            lines="count(*)",
            last="max(serial)",
        )
        offset_sql = (
            "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - last AS shift"
        )
        offsets_df = broadcast_if_small(
            checkpointed(blocks_df.selectExpr("file_name", "block", offset_sql))
        )
        lines_df = materialized_df.join(offsets_df, ["file_name", "block"])
        empty_files_df = list_scanned_files(scan).join(offsets_df, "file_name", "anti")
        yield lines_df.selectExpr(
            "file_name", "serial + shift AS line_no", "raw_line"
        ).union(empty_files_df.selectExpr("file_name", "1", "binary('')"))


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file in the folder as `file_name`, `modified` time and `content`."""
    files_df = spark.read.format("binaryFile").load(folder)
    return files_df.select(
        _decode_file_name("_metadata.file_name").alias("file_name"),
        F.expr("cast(modificationTime AS timestamp_ntz) AS modified"),
        "content",
    )


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of `<source>.zip` or `<source>.csv` files as download records.

    `fetched_at` is the file's modification time, or the current time for a zero-byte file.
    """
    files_df = read_whole_files(spark, folder)
    empty_files_df = list_scanned_files(files_df).join(files_df, "file_name", "anti")
    return files_df.union(
        empty_files_df.selectExpr("file_name", "localtimestamp()", "NULL")
    ).selectExpr(
        "xxhash64(file_name, modified) AS download_id",
        "regexp_replace(file_name, '[.][^.]*$', '') AS source_name",
        "file_name AS url",
        "modified AS fetched_at",
        "content AS payload",
    )


def _decode_file_name(uri_name_col: str) -> Column:
    """Decode the file name's URI escapes, then any escapes added by `encode_file_name`."""
    encoded_plus = quote("+")
    disk_name_sql = f"url_decode(replace({uri_name_col}, '+', '{encoded_plus}'))"
    original_name_sql = f"coalesce(try_url_decode(replace({disk_name_sql}, '+', '{encoded_plus}')), {disk_name_sql})"
    return F.expr(
        f"if(contains({uri_name_col}, '%'), {original_name_sql}, {uri_name_col})"
    )
