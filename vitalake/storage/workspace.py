"""Intermediate results, kept in the cluster's shared folder so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from vitalake.storage.datasets import overwrite_dataset
from vitalake.storage.files import staging_folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; a local session may do without the setting."""
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    if context.getCheckpointDir() is None:
        if not configured and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="vitalake-"))
    return configured or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder."""
    return f"{_scratch_folder.get() or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows computed once and cut from their lineage; meant for aggregates used repeatedly."""
    get_shared_folder(rows.sparkSession)
    saved = rows.checkpoint()
    # A result small enough to have ended up in one partition is declared as such, which spares
    # every later aggregation or sort of it a shuffle.
    return saved.coalesce(1) if saved.rdd.getNumPartitions() == 1 else saved


def materialize_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written once as Parquet; meant for large tables that are scanned repeatedly."""
    return overwrite_dataset(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stored`, but the copy is removed on leaving the block."""
    spark = rows.sparkSession
    with staging_folder(spark, get_shared_folder(spark)) as folder:
        yield overwrite_dataset(rows, f"{folder}/rows")


def stores_only_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a step store its result, and then remove every table that it `stored` on the way."""

    @wraps(step)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        inputs = (
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        spark = next(inputs).sparkSession
        result_folder = new_scratch_path(spark, step.__name__.strip("_"))
        with staging_folder(spark, get_shared_folder(spark)) as scratch:
            outer = _scratch_folder.set(scratch)
            try:
                return overwrite_dataset(step(*args, **kwargs), result_folder)
            finally:
                _scratch_folder.reset(outer)

    return run
