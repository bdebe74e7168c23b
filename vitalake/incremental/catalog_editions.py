"""Upsert a new edition of the code catalogs into the current one."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.codes import first_matching_condition
from vitalake.plans.catalog_files import (
    CATALOGS,
    filter_accepted_entries,
    parse_catalogs,
)
from vitalake.sources.catalogs import read_catalog_entries, require_unique_codes
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import overwrite_partitions
from vitalake.storage.workspace import checkpointed, new_scratch_path

_ACTION_CONDITIONS = {
    "not_refreshed": "count(is_new) OVER (PARTITION BY catalogo) = 0",
    "withdrawn": "is_new IS NULL",
    "added": "is_old IS NULL",
    "relabelled": "new_label IS DISTINCT FROM old_label",
}


def merge_editions(current_edition: DataFrame, new_edition: DataFrame) -> DataFrame:
    """Return every code in either edition with its old label, merged label and merge action.

    Withdrawn codes are retained so that historical records keep their labels.
    """
    join_keys = ["catalogo", "code"]
    old = current_edition.selectExpr(*join_keys, "label AS old_label", "true AS is_old")
    new = new_edition.selectExpr(*join_keys, "label AS new_label", "true AS is_new")
    return (
        old.join(new, join_keys, "full")
        .withColumn("action", first_matching_condition(_ACTION_CONDITIONS, "unchanged"))
        .selectExpr(
            *join_keys,
            "old_label",
            "if(is_new, new_label, old_label) AS label",
            "action",
        )
    )


def catalog_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current catalogs merged with their new edition, unless it is rejected."""
    output_dir = output_dir or new_scratch_path(spark, "catalogs")
    new_edition = filter_accepted_entries(
        parse_catalogs(read_table(spark, tables_dir, "catalog_files"))
    )
    merged = checkpointed(
        merge_editions(read_catalog_entries(spark, tables_dir), new_edition)
    )
    entries = merged.select("catalogo", "code", "label")
    require_unique_codes(entries)
    overwrite_partitions(entries, f"{output_dir}/{CATALOGS}", "catalogo")
    return merged
