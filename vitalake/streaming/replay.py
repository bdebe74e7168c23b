"""Replay stored tables as streaming sources to backfill a new query.

Table files are read in place, and files added later are picked up by the next run. If a new query
has too few input files for several micro-batches, the initial files are split into smaller ones
and read from an inbox under the output directory.
"""

import math
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitalake.operators.columns import require_columns
from vitalake.sources.schemas import STREAMED_TABLES
from vitalake.sources.tables import read_table, table_path
from vitalake.storage.files import create_marker, exists, list_names
from vitalake.streaming.runtime import CHECKPOINT, DEFAULT_FILES_PER_BATCH, read_inbox

INBOX = "inbox"
MIN_BATCHES = 3

_SPLIT_FILES = "_split_files"
_MAX_ROWS_PER_FILE = 250_000
_GLOB_SYNTAX = re.compile(r"[\\{}\[\],*?]")

# Inbox files are read only once, so dictionary encoding isn't worth the overhead.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


class ReplaySource(NamedTuple):
    """A Parquet `table` and the `files` to replay. Data in `split` files is read from `inbox`."""

    table: str
    inbox: str
    schema: StructType
    split: Sequence[str]
    files: Sequence[str]

    def first_batch(self, spark: SparkSession) -> DataFrame:
        """Return a stream limited to the first batch of files."""
        batch_size = _get_batch_size(len(self.files) // MIN_BATCHES)
        return self._read(
            spark,
            batch_size,
            pathGlobFilter=_build_glob_pattern(self.files[:batch_size]),
        )

    def all_batches(self, spark: SparkSession) -> DataFrame:
        """Return a stream of all files; the checkpoint tracks which are already processed."""
        return self._read(
            spark, _get_batch_size(math.ceil(len(self.files) / MIN_BATCHES))
        )

    def _read(self, spark: SparkSession, batch_size: int, **options: str) -> DataFrame:
        # Use a glob to support single-file tables, since a plain path must be a directory.
        parent, _, name = self.table.rpartition("/")
        table_df = read_inbox(
            spark,
            f"{parent}/{_build_glob_pattern([name])}",
            self.schema,
            batch_size,
            **options,
        )
        if not self.split:
            return table_df
        unsplit_df = table_df.filter(
            ~F.col("_metadata.file_name").isin(list(self.split))
        )
        return unsplit_df.union(
            read_inbox(spark, self.inbox, self.schema, batch_size, **options)
        )


def replay(
    spark: SparkSession,
    tables_dir: str,
    tables: Sequence[str],
    start: Callable[..., StreamingQuery],
    output_dir: str,
) -> None:
    """Run `start(*streams, output_dir=output_dir)` until it has read all of the tables.

    A new query is stopped and restarted after its first batch to verify checkpoint recovery
    before spending hours on the remaining data.
    """
    is_new = not exists(spark, f"{output_dir}/{CHECKPOINT}")
    sources = [
        _prepare_replay_source(spark, tables_dir, table, output_dir, is_new)
        for table in tables
    ]
    for read_stream in (
        (ReplaySource.first_batch, ReplaySource.all_batches)
        if is_new
        else (ReplaySource.all_batches,)
    ):
        start(
            *(read_stream(source, spark) for source in sources), output_dir=output_dir
        ).awaitTermination()


def _get_batch_size(num_files: int) -> int:
    return min(max(num_files, 1), DEFAULT_FILES_PER_BATCH)


def _build_glob_pattern(names: Sequence[str]) -> str:
    return "{" + ",".join(_GLOB_SYNTAX.sub(r"\\\g<0>", name) for name in names) + "}"


def _prepare_replay_source(
    spark: SparkSession, tables_dir: str, table: str, output_dir: str, is_new: bool
) -> ReplaySource:
    schema = STREAMED_TABLES[table]
    inbox = f"{output_dir}/{INBOX}/{table}"
    table_df = read_table(spark, tables_dir, table)
    require_columns(table_df, schema.names, table)
    file_names = sorted(uri.rpartition("/")[2] for uri in table_df.inputFiles())
    # An inbox without a checkpoint was left by an interrupted run and may be incomplete.
    if is_new and (len(file_names) < MIN_BATCHES or exists(spark, inbox)):
        rows_per_file = min(
            math.ceil(table_df.count() / MIN_BATCHES), _MAX_ROWS_PER_FILE
        )
        writer = table_df.to(schema).write.options(
            maxRecordsPerFile=rows_per_file, **_PLAIN_ENCODING
        )
        writer.parquet(inbox, "overwrite")
        for name in file_names:
            create_marker(spark, f"{inbox}/{_SPLIT_FILES}/{name}")
    split_files = list_names(spark, f"{inbox}/{_SPLIT_FILES}")
    inbox_files = [
        name for name in list_names(spark, inbox) if name.endswith(".parquet")
    ]
    unsplit_files = [unquote(name) for name in file_names if name not in split_files]
    return ReplaySource(
        table_path(tables_dir, table),
        inbox,
        schema,
        split_files,
        [*inbox_files, *unsplit_files],
    )
