"""Input tables, stored in one directory as `<name>.parquet` files or folders."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.columns import normalize_names


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{tables_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table without imposing a schema, so that jobs can detect missing columns."""
    return normalize_names(spark.read.parquet(table_path(tables_dir, table_name)))
