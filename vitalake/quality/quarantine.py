"""Quarantine records rejected by cleaning, with a reason, and reconcile them against the input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import CIRCULATORY_PREFIX, MAX_ENTITY_CODE
from vitalake.functions.codes import first_matching_condition
from vitalake.operators.cleaning import nullify_sentinels
from vitalake.operators.reshape import union_by_name
from vitalake.plans import discharges, mortality
from vitalake.sources.schemas import BIRTH_DATE_FIELDS, DEATH_DATE_FIELDS
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import make_publisher
from vitalake.storage.workspace import new_scratch_path

MORTALITY_QUARANTINE = "mortality_quarantine"
DISCHARGE_QUARANTINE = "discharge_quarantine"


class ReconciliationError(RuntimeError):
    """Raised when row counts show that cleaning lost or duplicated records."""


def find_discarded_certificates(certificates: DataFrame) -> DataFrame:
    """Return rejected raw certificates with a circulatory or null cause, adding a `reason`."""
    rules = {
        "cause_missing": "causa_def IS NULL",
        "death_date_unknown": _any_null_sql(DEATH_DATE_FIELDS),
        "birth_date_unknown": _any_null_sql(BIRTH_DATE_FIELDS),
        "field_missing": _any_null_sql(mortality.REQUIRED_COLUMNS),
        "entity_out_of_range": f"ent_resid > {MAX_ENTITY_CODE}",
    }
    candidates = _filter_possibly_circulatory(certificates, "causa_def")
    return _select_rejected_records(
        nullify_sentinels(candidates, mortality.DATE_FIELDS), rules
    )


def find_discarded_stays(records: DataFrame) -> DataFrame:
    """Return rejected raw stays with a circulatory or null diagnosis, adding a `reason`."""
    rules = {"diagnosis_missing": "afecprin IS NULL"} | discharges.DISCARD_RULES
    candidates = _filter_possibly_circulatory(records, "afecprin")
    return _select_rejected_records(discharges.parse_required_fields(candidates), rules)


def reconcile_row_counts(
    records: DataFrame, cause_col: str, cleaned: DataFrame, quarantined: DataFrame
) -> None:
    """Raise unless the cleaned, quarantined and other-cause row counts sum to the input count."""
    dfs = {
        "input": records,
        "kept": cleaned,
        "quarantined": quarantined,
        "other": records.filter(f"NOT startswith({cause_col}, '{CIRCULATORY_PREFIX}')"),
    }
    counts_df = union_by_name(
        df.selectExpr(f"'{name}' AS part", "count(*) AS size")
        for name, df in dfs.items()
    )
    counts = dict(counts_df.collect())
    if counts["kept"] + counts["quarantined"] + counts["other"] != counts["input"]:
        raise ReconciliationError(f"The records don't add up: {counts}")


def mortality_quarantine(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the possibly circulatory death certificates rejected by cleaning."""
    publish = make_publisher(output_dir or new_scratch_path(spark, "quarantine"))
    certificates = read_table(spark, tables_dir, "deaths")
    cleaned = mortality.clean_deaths(certificates)
    quarantined = publish(
        find_discarded_certificates(certificates), MORTALITY_QUARANTINE
    )
    reconcile_row_counts(certificates, "causa_def", cleaned, quarantined)
    return quarantined.select("reason", *mortality.REQUIRED_COLUMNS)


def discharge_quarantine(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the possibly circulatory hospital records rejected by cleaning."""
    publish = make_publisher(output_dir or new_scratch_path(spark, "quarantine"))
    records = read_table(spark, tables_dir, "discharges")
    cleaned = discharges.clean_stays(records)
    quarantined = publish(find_discarded_stays(records), DISCHARGE_QUARANTINE)
    reconcile_row_counts(records, "afecprin", cleaned, quarantined)
    return quarantined.select(
        "source_name",
        "line_no",
        "reason",
        "id",
        "egreso",
        "ingre",
        "edad",
        "entidad",
        "afecprin",
    )


def _any_null_sql(columns: tuple[str, ...]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns)


def _filter_possibly_circulatory(df: DataFrame, cause_col: str) -> DataFrame:
    """Keep rows with a circulatory or null cause, copying each original row into a `raw` struct."""
    candidates = df.filter(
        f"{cause_col} IS NULL OR startswith({cause_col}, '{CIRCULATORY_PREFIX}')"
    )
    return candidates.withColumn("raw", F.struct("*"))


def _select_rejected_records(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    flagged = df.withColumn("reason", first_matching_condition(rules))
    return flagged.filter("reason IS NOT NULL").select("reason", "raw.*")
