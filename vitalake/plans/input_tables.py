"""Import folders of raw files into the input tables used by all reports, indicators and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.plans.catalog_files import parse_catalogs, read_catalog_folder
from vitalake.plans.from_files import get_valid_layouts
from vitalake.sources import schemas
from vitalake.sources.bronze import (
    DISCHARGES,
    KIND_RULES,
    MORTALITY,
    POPULATION,
    detect_layouts,
    read_records,
    with_snapshot_metadata,
)
from vitalake.sources.catalogs import CAUSES, ENTITIES, require_unique_codes
from vitalake.sources.folders import numbered_lines, scan_lines
from vitalake.sources.tables import table_path
from vitalake.storage.datasets import overwrite_dataset
from vitalake.storage.workspace import checkpointed

# Used when a file name has no date; sorts before any real snapshot date.
DEFAULT_SNAPSHOT_DATE = "1970-01-01"

_LINEAGE_COLUMNS = ("source_name", "snapshot_date", "line_no")

# Maps each record table to its file kind, snapshot filter, schema and lineage columns.
_RECORD_TABLES = {
    "deaths": (MORTALITY, "is_newest", schemas.DEATHS, ()),
    "population": (POPULATION, "is_newest", schemas.POPULATION, ()),
    "discharges": (DISCHARGES, "is_newest", schemas.DISCHARGE_FILE, _LINEAGE_COLUMNS),
    "discharge_reloads": (
        DISCHARGES,
        "NOT is_newest",
        schemas.DISCHARGE_FILE,
        _LINEAGE_COLUMNS,
    ),
}


def import_bronze(spark: SparkSession, bronze_dir: str, tables_dir: str) -> None:
    """Write `bronze_lines` and the four record tables, typed but not cleaned or filtered."""
    with numbered_lines(scan_lines(spark, bronze_dir)) as numbered:
        lines = _write(numbered, tables_dir, "bronze_lines")
    snapshot_date = F.expr(f"coalesce(snapshot_date, DATE'{DEFAULT_SNAPSHOT_DATE}')")
    files = checkpointed(
        with_snapshot_metadata(detect_layouts(lines)).withColumn(
            "snapshot_date", snapshot_date
        )
    )
    for table, (
        kind,
        snapshot_filter,
        schema,
        lineage_columns,
    ) in _RECORD_TABLES.items():
        layouts = get_valid_layouts(files.filter(snapshot_filter), kind)
        records = read_records(
            lines.filter(KIND_RULES[kind]), layouts, schema, lineage_columns
        )
        _write(records, tables_dir, table)


def import_catalogs(spark: SparkSession, catalogs_dir: str, tables_dir: str) -> None:
    """Write `catalog_files` and the three catalog tables; fails before writing on duplicate codes.

    Causes include their chapter and group if their file has the CAPITULO and GRUPO columns.
    """
    files = read_catalog_folder(spark, catalogs_dir)
    parsed = parse_catalogs(files, ["abrev", "capitulo", "grupo"])
    entries = checkpointed(parsed.filter("code IS NOT NULL"))
    require_unique_codes(entries)
    tables = {
        "catalog_files": files,
        "cat_entities": entries.filter(f"catalogo = '{ENTITIES}'").selectExpr(
            "int(code) AS edo", "label AS descrip", "abrev"
        ),
        "cat_causes": entries.filter(f"catalogo = '{CAUSES}'").selectExpr(
            "code AS clave", "label AS nombre", "capitulo", "grupo"
        ),
        "cat_codes": entries.filter(
            f"catalogo NOT IN ('{ENTITIES}', '{CAUSES}')"
        ).selectExpr("catalogo", "int(code) AS cve", "label AS descrip"),
    }
    for table, df in tables.items():
        _write(df, tables_dir, table)


def _write(df: DataFrame, tables_dir: str, table: str) -> DataFrame:
    return overwrite_dataset(df, table_path(tables_dir, table))
