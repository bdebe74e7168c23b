"""Detect changes between consecutive snapshots of a source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import first_matching_condition
from vitalake.functions.delimited import LATIN_1
from vitalake.incremental.stays import (
    STAY_KEY,
    read_all_snapshots,
    get_valid_id_records,
)
from vitalake.operators.lookup import lookup_join, prune_scan
from vitalake.operators.reshape import aggregate_by
from vitalake.sources.schemas import STAY_CONTENT_COLUMNS
from vitalake.storage.workspace import checkpointed

_CHANGE_CONDITIONS = {
    "added": "before IS NULL",
    "withdrawn": "after IS NULL",
    "corrected": "before.content != after.content",
}

# Use the two lowest code points so that serialization preserves column-by-column sort order.
_SEPARATOR, _ESCAPE = r"\u0000", r"\u0001"


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the stays and columns that differ between consecutive snapshots of a source.

    Each record is joined to the one or two snapshot pairs it belongs to, so sources with a single
    snapshot are pruned from the scan and the rest are shuffled once. Content is serialized to one
    string for the shuffle, because each separate value takes at least 16 bytes in a row.
    """
    snapshot_key = ["source_name", "snapshot_date"]
    previous_date_sql = (
        "lag(snapshot_date) OVER (PARTITION BY source_name ORDER BY snapshot_date)"
    )
    snapshot_pairs = checkpointed(
        records.select(*snapshot_key)
        .distinct()
        .selectExpr(
            "source_name",
            f"{previous_date_sql} AS old_date",
            "snapshot_date AS new_date",
        )
        .filter("old_date IS NOT NULL")
        .withColumn("snapshot_date", F.explode(F.array("old_date", "new_date")))
    )
    joined = lookup_join(
        prune_scan(records, "source_name", snapshot_pairs), snapshot_pairs, snapshot_key
    )
    latest_record_sql = "max(struct(first_load, line_no, content))"
    paired = aggregate_by(
        get_valid_id_records(joined).withColumn(
            "content", _serialize_columns(STAY_CONTENT_COLUMNS)
        ),
        [*STAY_KEY, "old_date", "new_date"],
        before=f"{latest_record_sql} FILTER (WHERE snapshot_date = old_date)",
        after=f"{latest_record_sql} FILTER (WHERE snapshot_date = new_date)",
    )
    changed_columns_sql = ", ".join(
        f"if(old_fields[{index}] = new_fields[{index}], NULL, '{name}')"
        for index, name in enumerate(STAY_CONTENT_COLUMNS)
    )
    return (
        paired.withColumn("change", first_matching_condition(_CHANGE_CONDITIONS))
        .filter("change IS NOT NULL")
        .withColumn("old_fields", _fields("before.content"))
        .withColumn("new_fields", _fields("after.content"))
        .selectExpr(
            "source_name",
            "old_date",
            "new_date",
            "id",
            "change",
            f"if(change = 'corrected', concat_ws(';', {changed_columns_sql}), NULL) AS changed_columns",
        )
    )


def discharge_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show the stays that were added, withdrawn or corrected between snapshots of a source."""
    return diff_snapshots(read_all_snapshots(spark, tables_dir))


def _serialize_columns(columns: Sequence[str]) -> Column:
    """Serialize string columns losslessly: null as an empty field, '' as one escape character."""
    fields = (f"""CASE
            WHEN {name} IS NULL THEN ''
            WHEN {name} = '' THEN '{_ESCAPE}'
            ELSE replace(replace({name}, '{_ESCAPE}', '{_ESCAPE}1'), '{_SEPARATOR}', '{_ESCAPE}0')
        END""" for name in columns)
    return F.expr(f"concat_ws('{_SEPARATOR}', {', '.join(fields)})")


def _fields(serialized: str) -> Column:
    """Split serialized fields for comparison only. Latin-1 keeps invalid UTF-8 bytes distinct."""
    return F.expr(f"split(decode(binary({serialized}), '{LATIN_1}'), '{_SEPARATOR}')")
