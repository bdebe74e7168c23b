"""Reports on raw files and archives: inventory, file layouts and malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import first_matching_condition
from vitalake.functions.delimited import count_fields, has_unclosed_quote
from vitalake.operators.columns import with_columns_once
from vitalake.operators.reshape import aggregate_by
from vitalake.plans.discharges import REQUIRED_COLUMNS
from vitalake.sources.archives import list_members
from vitalake.sources.bronze import (
    DISCHARGES,
    KIND_RULES,
    decode_data_lines,
    detect_layouts,
    missing_columns,
    with_snapshot_metadata,
)
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import make_publisher
from vitalake.storage.workspace import checkpointed, new_scratch_path

MALFORMED_LINES = "malformed_lines"

_LINE_VALIDATION_RULES = {
    "empty_line": "found_fields = 0",
    "open_quote": "has_open_quote",
    "too_few_fields": "found_fields < expected_fields",
    "too_many_fields": "found_fields > expected_fields",
}


def bronze_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List bronze files with their job, source and size, flagging the latest for each source."""
    file_stats = aggregate_by(
        read_table(spark, tables_dir, "bronze_lines"),
        ["file_name"],
        line_count="count(*)",
        byte_count="sum(length(raw_line))",
    )
    return with_snapshot_metadata(file_stats).select(
        "file_name",
        "source_name",
        "snapshot_date",
        "kind",
        "is_newest",
        "line_count",
        "byte_count",
    )


def bronze_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each bronze file's encoding, separator, columns and missing discharge columns."""
    layouts = detect_layouts(read_table(spark, tables_dir, "bronze_lines"))
    return layouts.withColumn("missing", missing_columns(REQUIRED_COLUMNS)).selectExpr(
        "file_name",
        "encoding",
        "if(status = 'empty', NULL, separator) AS separator",
        "if(status = 'empty', NULL, array_join(columns, ';')) AS column_names",
        "if(status = 'empty', 0, size(columns)) AS column_count",
        "status",
        f"if(status = 'ok' AND {KIND_RULES[DISCHARGES]}, missing, NULL) AS missing_columns",
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that don't conform to their header, with raw bytes and the failed rule."""
    data_lines = lines.filter(" OR ".join(KIND_RULES.values()))
    layouts = (
        detect_layouts(data_lines)
        .filter("status = 'ok'")
        .withColumn("expected_fields", F.size("columns"))
        .drop("header", "columns", "status")
    )
    line_stats = with_columns_once(
        decode_data_lines(data_lines, checkpointed(layouts)),
        {
            "found_fields": count_fields("text", "separator"),
            "has_open_quote": has_unclosed_quote("text"),
        },
    )
    return (
        line_stats.withColumn(
            "problem", first_matching_condition(_LINE_VALIDATION_RULES)
        )
        .filter("problem IS NOT NULL")
        .select(
            "file_name",
            "line_no",
            "problem",
            "expected_fields",
            "found_fields",
            "raw_line",
        )
    )


def bronze_malformed_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that lenient parsing would silently pad or truncate."""
    publish = make_publisher(output_dir or new_scratch_path(spark, "quarantine"))
    malformed = find_malformed_lines(read_table(spark, tables_dir, "bronze_lines"))
    return publish(malformed, MALFORMED_LINES).drop("raw_line")


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the members of each downloaded archive and why ingestion selects or skips them."""
    return list_members(read_table(spark, tables_dir, "downloads"))
