"""Checks on hospital records: date formats, invalid integers, lengths of stay and duplicate IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import first_matching_condition
from vitalake.functions.dates import (
    DAY_FIRST_FORMATS,
    MONTH_FIRST_FORMATS,
    detect_date_format,
    parse_date,
    parse_matched_date,
)
from vitalake.functions.fingerprints import FINGERPRINT_COLUMNS, compute_fingerprint
from vitalake.functions.numbers import matches_integer_pattern, parse_integer
from vitalake.functions.sqltext import to_sql_literals
from vitalake.operators.columns import with_columns_once
from vitalake.operators.lookup import prefilter
from vitalake.operators.reshape import profile_columns, aggregate_by, wide_to_long
from vitalake.operators.sampling import stratified_sample
from vitalake.plans.discharges import clean_stays, label_stays, read_stays
from vitalake.sources.catalogs import load_catalogs
from vitalake.sources.schemas import STAY_CONTENT_COLUMNS
from vitalake.sources.tables import read_table
from vitalake.storage.workspace import checkpointed

# Hospital file columns that are expected to contain integers.
AUDITED_INTEGERS = (
    "id",
    "dias_esta",
    "cveedad",
    "edad",
    "entidad",
    "vez",
    "mes_estadistico",
)

_LENGTH_VALIDATION_RULES = {
    "ends_before_start": "nights < 0",
    "length_unreadable": "dias_esta IS NULL",
    "length_differs": "dias_esta != nights",
}


def discharge_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each source's date formats and how many dates have an ambiguous day/month order."""
    records = read_table(spark, tables_dir, "discharges").select(
        "source_name", "egreso", "ingre"
    )
    raw_dates = wide_to_long(records, ["source_name"], "column_name", "text")
    with_format = with_columns_once(raw_dates, {"fit": detect_date_format("text")})
    parsed_dates = with_format.withColumn("date", parse_matched_date("text", "fit"))
    date_format = F.expr("coalesce(fit, if(text IS NULL, 'missing', 'unreadable'))")
    is_ambiguous = "day(date) <= 12 AND day(date) != month(date)"
    return aggregate_by(
        parsed_dates.withColumn("date_format", date_format),
        ["source_name", "column_name", "date_format"],
        value_count="count(*)",
        ambiguous_count=f"count_if(fit IN ({to_sql_literals(DAY_FIRST_FORMATS)}) AND {is_ambiguous})",
        first_date="min(date)",
        last_date="max(date)",
    )


def discharge_integer_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the values that lenient integer parsing accepts or nullifies, per source and column."""
    records = read_table(spark, tables_dir, "discharges")
    parsed = with_columns_once(
        records, {f"{name}_value": parse_integer(name) for name in AUDITED_INTEGERS}
    )
    flagged = parsed.withColumns(
        {
            f"{name}_overflows": F.isnull(f"{name}_value")
            & matches_integer_pattern(name)
            for name in AUDITED_INTEGERS
        }
    )
    return profile_columns(
        flagged,
        ["source_name"],
        AUDITED_INTEGERS,
        null_count="count(*) - count({column})",
        readable_count="count({column}_value)",
        overflow_count="count_if({column}_overflows)",
        malformed_count="count({column}) - count({column}_value) - count_if({column}_overflows)",
        min_value="min({column}_value)",
        max_value="max({column}_value)",
    )


def stay_length_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stays whose length and dates disagree, flagging those that month-first parsing fixes."""
    records = read_table(spark, tables_dir, "discharges")
    stays = clean_stays(
        records.selectExpr("*", "ingre AS raw_ingre", "egreso AS raw_egreso")
    )
    mismatches = (
        stays.withColumn("nights", F.datediff("egreso", "ingre"))
        .withColumn("problem", first_matching_condition(_LENGTH_VALIDATION_RULES))
        .filter("problem IS NOT NULL")
    )
    month_first_nights = F.datediff(
        F.coalesce(parse_date("raw_egreso", MONTH_FIRST_FORMATS), "egreso"),
        F.coalesce(parse_date("raw_ingre", MONTH_FIRST_FORMATS), "ingre"),
    )
    return mismatches.withColumn("reread_nights", month_first_nights).selectExpr(
        "source_name",
        "line_no",
        "ingre",
        "egreso",
        "dias_esta",
        "nights",
        "problem",
        "(dias_esta >= 0 AND dias_esta = reread_nights) IS TRUE AS month_first_fits",
    )


def discharge_repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate IDs within each source; a `version_count` of 1 means exact duplicates.

    Duplicates are rare, so they are detected from the IDs alone. Rows are compared by fingerprint
    and partially aggregated per task, so a skewed ID with millions of rows can't overload one task.
    """
    keys = ["source_name", "id"]
    records = read_table(spark, tables_dir, "discharges")
    with_id = with_columns_once(records, {"id": parse_integer("id")}).filter(
        "id IS NOT NULL"
    )
    duplicate_keys = checkpointed(
        aggregate_by(with_id, keys, uses="count(*)").filter("uses > 1").drop("uses")
    )
    versions = aggregate_by(
        prefilter(with_id, duplicate_keys).withColumns(
            compute_fingerprint(STAY_CONTENT_COLUMNS)
        ),
        [*keys, *FINGERPRINT_COLUMNS],
        copies="count(*)",
        first_line="min(line_no)",
        last_line="max(line_no)",
    )
    return aggregate_by(
        versions,
        keys,
        row_count="sum(copies)",
        version_count="count(*)",
        first_line="min(first_line)",
        last_line="max(last_line)",
    ).filter("row_count > 1")


def discharge_audit_sample(
    spark: SparkSession, tables_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible weighted sample (default 2%) per entity and year for chart review."""
    stays = read_stays(spark, tables_dir).select(
        "source_name", "line_no", "entidad", "anio", "sexo", "afecprin"
    )
    sample = stratified_sample(
        stays, ["entidad", "anio"], ["source_name", "line_no"], one_in, seed
    )
    labelled = label_stays(sample, load_catalogs(spark, tables_dir, "sexo"), ["sexo"])
    return labelled.select(sample.columns)
