"""Deterministic linkage of fatal stays to death certificates without a shared identifier.

No record pairs are generated. Both sides are counted per linkage key and the counts are joined back
to the stays, so the cost is linear no matter how many records share a key.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalake.domain import ANY_CAUSE_PREFIX, DIED_IN_HOSPITAL
from vitalake.functions.codes import cause_category, first_matching_condition
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.plans.discharges import label_stays, read_stays
from vitalake.plans.mortality import read_deaths
from vitalake.sources.catalogs import load_catalogs
from vitalake.storage.workspace import checkpointed, stored_meanwhile

# Person attributes present in both sources, using the column names from stays.
LINKAGE_KEYS = ["egreso", "munic", "entidad", "edad", "sexo"]

_EXACT_STATUS_RULES = {
    "unlinked": "candidates IS NULL",
    "linked": "candidates = 1 AND rivals = 1",
}


def read_fatal_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the circulatory stays that ended in death."""
    fatal_stays = read_stays(spark, tables_dir).filter(f"motegre = {DIED_IN_HOSPITAL}")
    stays = label_stays(fatal_stays, load_catalogs(spark, tables_dir, "sexo"), ["sexo"])
    return stays.select("source_name", "line_no", "afecprin", *LINKAGE_KEYS)


def read_dated_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the cleaned, all-cause death certificates that have a date of death."""
    deaths = read_deaths(spark, tables_dir, ANY_CAUSE_PREFIX).filter(
        "fecha_ocurr IS NOT NULL"
    )
    renames = {"fecha_ocurr": "egreso", "mun_resid": "munic", "ent_resid": "entidad"}
    return deaths.withColumnsRenamed(renames).select(
        *LINKAGE_KEYS, "fecha_nacim", "causa_def"
    )


def with_same_category(links: DataFrame) -> DataFrame:
    """Flag whether the hospital diagnosis and the cause of death are in the same category."""
    return links.withColumn(
        "same_category", cause_category("afecprin") == cause_category("causa_def")
    )


def death_discharge_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link fatal stays to certificates on residence, sex, age and date, and compare their causes.

    A stay is 'linked' only if the match is one-to-one.
    """
    with stored_meanwhile(read_fatal_stays(spark, tables_dir)) as stays:
        return checkpointed(
            _link_exactly(stays, read_dated_certificates(spark, tables_dir))
        )


def _link_exactly(stays: DataFrame, certificates: DataFrame) -> DataFrame:
    certificate_counts = aggregate_by(
        certificates, LINKAGE_KEYS, candidates="count(*)", cause="min(causa_def)"
    )
    match_counts = aggregate_by(stays, LINKAGE_KEYS, rivals="count(*)").join(
        certificate_counts, LINKAGE_KEYS
    )
    stay_results = lookup_join(
        stays, checkpointed(match_counts), LINKAGE_KEYS, "left"
    ).withColumn("status", first_matching_condition(_EXACT_STATUS_RULES, "ambiguous"))
    links = stay_results.selectExpr(
        "source_name",
        "line_no",
        "afecprin",
        "coalesce(candidates, 0) AS candidates",
        "status",
        "if(status = 'linked', cause, NULL) AS causa_def",
    )
    return with_same_category(links)
