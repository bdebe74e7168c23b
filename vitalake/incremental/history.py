"""Version history (SCD Type 2) of hospital stays, so that earlier figures can be reproduced."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalake.incremental.stays import (
    CONTENT_STRUCT_SQL,
    PRECEDENCE_COLUMNS,
    STAY_KEY,
    read_all_snapshots,
    get_valid_id_records,
)
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import get_latest_records
from vitalake.storage.datasets import make_publisher
from vitalake.storage.workspace import checkpointed, new_scratch_path

HISTORY_TABLE = "stay_history"


def build_stay_versions(records: DataFrame) -> DataFrame:
    """Return one row for each run of consecutive snapshots in which a stay is unchanged.

    A version is valid from `valid_from` until the snapshot at `valid_to` corrects or withdraws it.
    The current version has a null `valid_to`. Each stay is deduplicated to one row per snapshot
    before its rows are compared, and both steps share a single shuffle on the stay key.
    """
    snapshot_key = ["source_name", "snapshot_date"]
    next_date_sql = (
        "lead(snapshot_date) OVER (PARTITION BY source_name ORDER BY snapshot_date)"
    )
    snapshots = (
        records.select(*snapshot_key)
        .distinct()
        .selectExpr("*", f"{next_date_sql} AS superseded")
    )
    latest = get_latest_records(
        get_valid_id_records(records),
        STAY_KEY,
        PRECEDENCE_COLUMNS,
        per=["snapshot_date"],
    )
    packed = latest.selectExpr(
        *STAY_KEY, "snapshot_date", f"{CONTENT_STRUCT_SQL} AS content"
    )
    stay_snapshots = lookup_join(packed, checkpointed(snapshots), snapshot_key)

    window = f"PARTITION BY {', '.join(STAY_KEY)} ORDER BY snapshot_date"
    windowed = stay_snapshots.selectExpr(
        "*",
        f"lag(content) OVER ({window}) <=> content AS is_same",
        f"lag(superseded) OVER ({window}) AS previous_end",
        f"last(superseded) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) "
        "AS final_end",
    )
    return windowed.filter("NOT (is_same AND previous_end = snapshot_date)").selectExpr(
        "source_name",
        "id",
        "snapshot_date AS valid_from",
        f"coalesce(lead(previous_end) OVER ({window}), final_end) AS valid_to",
        "content.*",
    )


def get_stays_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the stay versions that were valid on the given date, as input for `clean_stays`."""
    return history.filter(
        f"valid_from <= DATE'{as_of}' AND (valid_to > DATE'{as_of}') IS NOT FALSE"
    )


def discharge_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of every stay with its validity interval."""
    publish = make_publisher(output_dir or new_scratch_path(spark, "history"))
    return publish(
        build_stay_versions(read_all_snapshots(spark, tables_dir)), HISTORY_TABLE
    )
