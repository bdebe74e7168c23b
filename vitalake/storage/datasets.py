"""Read and write Parquet output datasets.

Dataset writers return a DataFrame backed by the written files. Outputs derived from it read a few
Parquet columns instead of recomputing the cleaning steps, and are guaranteed to be consistent
with it.
"""

from collections.abc import Callable, Container
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalake.storage.files import list_names

# Writes a DataFrame as the named dataset and returns the written data.
Publish = Callable[[DataFrame, str], DataFrame]

# A large partition is distributed round-robin, in chunks of this many rows, across this many tasks.
_ROWS_PER_CHUNK = 100_000
_TASKS_PER_PARTITION = 16

# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def make_publisher(output_dir: str) -> Publish:
    """Return a publisher that overwrites the Parquet dataset at `<output_dir>/<name>`."""
    return lambda df, name: overwrite_dataset(df, f"{output_dir}/{name}")


def overwrite_dataset(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset at `path` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    keep_others: bool = True,
    split_by: str | None = None,
) -> None:
    """Overwrite the partitions present in `df`, by default leaving all others untouched.

    A small partition is written as one file. A large one is salted using `split_by`, a row number
    column, and the rebalance hint splits any bucket that is still too large.
    """
    salt_sql = (
        f"{split_by} DIV {_ROWS_PER_CHUNK} % {_TASKS_PER_PARTITION}"
        if split_by
        else "0"
    )
    (
        df.withColumn("_share", F.expr(salt_sql))
        .hint("rebalance", partition_col, "_share")
        .drop("_share")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def list_partition_folders(
    spark: SparkSession, path: str, partition_col: str
) -> dict[str, str]:
    """Map each string partition value written by `overwrite_partitions` to its folder."""
    names = (
        name for name in list_names(spark, path) if name.startswith(f"{partition_col}=")
    )
    folders = {unquote(name.partition("=")[2]): f"{path}/{name}" for name in names}
    return {
        "" if value == _HIVE_DEFAULT_PARTITION else value: folder
        for value, folder in folders.items()
    }


def truncate_partitions(
    template_df: DataFrame, path: str, partition_col: str, values: Container[str]
) -> None:
    """Empty the given partitions, which a dynamic partition overwrite cannot do."""
    for value, folder in list_partition_folders(
        template_df.sparkSession, path, partition_col
    ).items():
        if value in values:
            template_df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                folder
            )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str, partition_col: str
) -> DataFrame:
    """Read a dataset written by `overwrite_partitions` with a non-null string partition column.

    Spark writes empty strings to the null partition, so nulls are converted back to empty strings.
    """
    return spark.read.schema(schema).parquet(path).fillna("", [partition_col])
