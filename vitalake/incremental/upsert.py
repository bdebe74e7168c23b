"""Maintain a table with the latest record for each hospital stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import first_matching_condition
from vitalake.incremental.stays import (
    CONTENT_STRUCT_SQL,
    PRECEDENCE_COLUMNS,
    STAY_KEY,
    get_valid_id_records,
    get_invalid_id_records,
    with_origin,
)
from vitalake.operators.lookup import filter_by_values
from vitalake.operators.reshape import get_latest_records, aggregate_by
from vitalake.session import run_concurrently
from vitalake.sources.schemas import STAY_CONTENT_COLUMNS
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import overwrite_dataset
from vitalake.storage.versions import VersionedPartitions
from vitalake.storage.workspace import checkpointed, new_scratch_path

STAYS_TABLE = "current_stays"
QUARANTINE_TABLE = "unidentified_records"

_CONTENT_SCHEMA = ", ".join(f"{name} string" for name in STAY_CONTENT_COLUMNS)

# `original` holds the content from the initial load, stored only while the current content differs.
_SCHEMA = (
    "source_name string, id int, snapshot_date date, first_load boolean, line_no bigint, "
    f"change string, {_CONTENT_SCHEMA}, original struct<{_CONTENT_SCHEMA}>"
)

_CHANGE_CONDITIONS = {
    "inserted": "original IS NULL",
    "unchanged": "current.content = original",
}


def initialize_stays(records: DataFrame, output_dir: str) -> None:
    """Create the table from the initial load, quarantining records without a valid id."""
    records = with_origin(records, first_load=True)
    latest_records = get_latest_records(
        get_valid_id_records(records), STAY_KEY, PRECEDENCE_COLUMNS
    )
    stays = latest_records.withColumn("change", F.lit("unchanged"))
    overwrite_dataset(
        get_invalid_id_records(records), f"{output_dir}/{QUARANTINE_TABLE}"
    )
    _get_stays_table(records.sparkSession, output_dir).commit(stays, split_by="line_no")


def upsert_stays(reloads: DataFrame, output_dir: str) -> None:
    """Upsert additional snapshots into the table. The merge is idempotent and order-independent.

    Only source partitions that receive a newer record are rewritten, and they are committed
    atomically as a new version.
    """
    reloads = with_origin(reloads, first_load=False)
    run_concurrently(
        reloads.sparkSession,
        lambda: _merge(
            get_valid_id_records(reloads),
            _get_stays_table(reloads.sparkSession, output_dir),
        ),
        lambda: _add_to_quarantine(
            get_invalid_id_records(reloads), f"{output_dir}/{QUARANTINE_TABLE}"
        ),
    )


def read_current_stays(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current stays table; `change` is each stay's status relative to the initial load."""
    return _get_stays_table(spark, output_dir).read()


def discharge_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per stay, then upsert corrected and late-arriving records from the reloads.

    If the table already exists in `output_dir`, the reloads are merged into it.
    """
    output_dir = output_dir or new_scratch_path(spark, "stays")
    if not _get_stays_table(spark, output_dir).exists():
        initialize_stays(read_table(spark, tables_dir, "discharges"), output_dir)
    upsert_stays(read_table(spark, tables_dir, "discharge_reloads"), output_dir)
    stays = read_current_stays(spark, output_dir)
    return stays.select(
        "source_name", "id", "snapshot_date", "change", *STAY_CONTENT_COLUMNS
    )


def _get_stays_table(spark: SparkSession, output_dir: str) -> VersionedPartitions:
    return VersionedPartitions(
        spark, f"{output_dir}/{STAYS_TABLE}", _SCHEMA, "source_name"
    )


def _find_updated_sources(records: DataFrame, stays: DataFrame) -> DataFrame:
    precedence_sql = f"struct({', '.join(PRECEDENCE_COLUMNS)})"
    incoming = aggregate_by(records, STAY_KEY, offered=f"max({precedence_sql})")
    existing = filter_by_values(stays, "source_name", records).selectExpr(
        *STAY_KEY, f"{precedence_sql} AS held"
    )
    upserts = incoming.join(existing, list(STAY_KEY), "left").filter(
        "held IS NULL OR offered > held"
    )
    return upserts.select("source_name").distinct()


def _merge(records: DataFrame, table: VersionedPartitions) -> None:
    stays = table.read()
    updated_sources = checkpointed(_find_updated_sources(records, stays))
    if updated_sources.isEmpty():
        return
    version_sql = (
        f"struct({', '.join(PRECEDENCE_COLUMNS)}, {CONTENT_STRUCT_SQL} AS content)"
    )
    latest_records = get_latest_records(
        filter_by_values(records, "source_name", updated_sources),
        STAY_KEY,
        PRECEDENCE_COLUMNS,
    )
    incoming = latest_records.selectExpr(*STAY_KEY, f"{version_sql} AS offered")
    existing = filter_by_values(stays, "source_name", updated_sources).selectExpr(
        *STAY_KEY,
        f"{version_sql} AS held",
        f"if(change = 'unchanged', {CONTENT_STRUCT_SQL}, original) AS original",
    )
    merged = (
        existing.join(incoming, list(STAY_KEY), "full")
        .withColumn("current", F.greatest("held", "offered"))
        .withColumn("change", first_matching_condition(_CHANGE_CONDITIONS, "updated"))
        .selectExpr(
            *STAY_KEY,
            *(f"current.{name}" for name in PRECEDENCE_COLUMNS),
            "current.content.*",
            "change",
            "if(change = 'updated', original, NULL) AS original",
        )
    )
    table.commit(merged, split_by="line_no")


def _add_to_quarantine(records: DataFrame, path: str) -> None:
    existing = (
        records.sparkSession.read.schema(records.schema)
        .parquet(path)
        .filter("NOT first_load")
    )
    new_records = records.join(
        existing, ["line_no", "source_name", "snapshot_date"], "anti"
    )
    if not new_records.isEmpty():
        new_records.write.mode("append").parquet(path)
