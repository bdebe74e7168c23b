"""Validate and deduplicate hospital stays for building patient histories."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitalake.domain import CIRCULATORY_PREFIX, DIED_IN_HOSPITAL, TRANSFERRED
from vitalake.functions.codes import first_matching_condition
from vitalake.functions.dates import parse_date
from vitalake.operators.cleaning import cast_to_integers
from vitalake.operators.columns import with_columns_once
from vitalake.operators.reshape import get_latest_records
from vitalake.sources.tables import read_table

# Rejection reasons and their conditions, in order of precedence. Hospitals use 1900-01-01 as a
# sentinel for an unknown admission date.
_VALIDATION_RULES = {
    "no_patient": "paciente IS NULL",
    "no_hospital": "unidad IS NULL",
    "date_unreadable": "admitted IS NULL OR discharged IS NULL",
    "admission_unknown": "admitted <= DATE'1900-01-01'",
    "discharged_before_admission": "discharged < admitted",
}


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their original columns and a `reason`."""
    return (
        _with_rejection_reason(records)
        .filter("reason IS NOT NULL")
        .select(*records.columns, "reason")
    )


def deduplicate_stays(records: DataFrame) -> DataFrame:
    """Return one valid stay per patient, hospital, admission date and discharge date.

    Among duplicates, the last record by source name and line number is kept. The output is
    partitioned by patient and sorted by admission date, except for skewed keys (IDs shared by many
    people), which are flagged `crowded` and remain spread across partitions. See
    `transform_per_patient`.
    """
    valid_stays = cast_to_integers(
        _with_rejection_reason(records).filter("reason IS NULL"), ["motegre"]
    ).selectExpr(
        "paciente",
        "unidad",
        "admitted AS ingre",
        "discharged AS egreso",
        "afecprin",
        f"startswith(afecprin, '{CIRCULATORY_PREFIX}') IS true AS circulatory",
        f"motegre <=> {TRANSFERRED} AS transferred",
        f"motegre <=> {DIED_IN_HOSPITAL} AS died",
        "source_name",
        "line_no",
    )
    order_columns = ["source_name", "line_no"]
    stay_keys = ["ingre", "egreso", "unidad"]
    return get_latest_records(
        valid_stays, ["paciente"], order_columns, per=stay_keys, mark_crowded="crowded"
    ).drop(*order_columns)


def transform_per_patient(
    stays: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-patient transformation to the output of `deduplicate_stays`.

    Skewed keys are processed separately so that the remaining rows need no further shuffle.
    """
    return transform(stays.filter("NOT crowded")).union(
        transform(stays.filter("crowded"))
    )


def read_patient_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the valid, deduplicated patient stays for all diagnoses."""
    return deduplicate_stays(read_table(spark, tables_dir, "patient_stays"))


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    date_columns = {"admitted": parse_date("ingre"), "discharged": parse_date("egreso")}
    return with_columns_once(records, date_columns).withColumn(
        "reason", first_matching_condition(_VALIDATION_RULES)
    )
