"""Business key and precedence rules for deduplicating hospital stays across snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.numbers import parse_integer
from vitalake.operators.columns import require_columns, with_columns_once
from vitalake.sources.schemas import DISCHARGES, STAY_CONTENT_COLUMNS
from vitalake.sources.tables import read_table

# The id comes first because sorting is fastest with a high-cardinality leading key.
STAY_KEY = ("id", "source_name")

# Prefer the latest snapshot, then the initial load over a reload, then the highest line number.
PRECEDENCE_COLUMNS = ("snapshot_date", "first_load", "line_no")

CONTENT_STRUCT_SQL = f"struct({', '.join(STAY_CONTENT_COLUMNS)})"


def with_origin(records: DataFrame, first_load: bool) -> DataFrame:
    """Flag hospital records as coming from the initial load or from a reload."""
    require_columns(records, DISCHARGES.names, "discharge records")
    return records.withColumn("first_load", F.lit(first_load))


def read_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and union the initial load and the reloads, flagging each record with its origin."""
    initial_load = with_origin(
        read_table(spark, tables_dir, "discharges"), first_load=True
    )
    reloads = with_origin(
        read_table(spark, tables_dir, "discharge_reloads"), first_load=False
    )
    return initial_load.unionByName(reloads)


def get_valid_id_records(records: DataFrame) -> DataFrame:
    """Return the records with a parseable id, casting it to an integer."""
    return with_columns_once(records, {"id": parse_integer("id")}).filter(
        "id IS NOT NULL"
    )


def get_invalid_id_records(records: DataFrame) -> DataFrame:
    """Return the unmodified records whose id is unparseable and so matches no stay."""
    return records.filter(parse_integer("id").isNull())
