"""Checks on death certificates: unknown dates, suspect ages, and the impact of age rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import MAX_ENTITY_CODE
from vitalake.functions.ages import (
    AGE_BANDS,
    assign_age_band,
    decode_age,
    decode_legacy_age,
)
from vitalake.functions.codes import UNKNOWN_SENTINELS, first_matching_condition
from vitalake.functions.dates import completed_years
from vitalake.functions.sqltext import to_sql_literals
from vitalake.operators.cleaning import nullify_sentinels
from vitalake.operators.columns import with_columns_once
from vitalake.operators.reshape import profile_columns, aggregate_by
from vitalake.plans.mortality import DATE_FIELDS, clean_deaths, read_deaths
from vitalake.sources.tables import read_table

# Age range for Whipple's index. It spans 40 years, so each terminal digit occurs equally often.
WHIPPLE_AGES = (23, 62)

_AGE_VALIDATION_RULES = {
    "impossible_date": "fecha_ocurr IS NULL OR fecha_nacim IS NULL",
    "born_after_death": "fecha_nacim > fecha_ocurr",
    "age_unknown": "edad IS NULL",
    "age_differs": "edad != age_from_dates",
}


def death_unknown_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how often each date field is null or a sentinel, by entity and registration year.

    `only_unknown_count` is the number of certificates where this is the only unknown date field.
    """
    sentinels = to_sql_literals(UNKNOWN_SENTINELS)
    is_unknown = f"coalesce({{column}} IN ({sentinels}), true)"
    unknown_count_sql = " + ".join(
        f"int({is_unknown.format(column=name)})" for name in DATE_FIELDS
    )
    certificates = read_table(spark, tables_dir, "deaths")
    profile = profile_columns(
        certificates.withColumn("unknown_fields", F.expr(unknown_count_sql)),
        ["ent_resid", "anio_regis"],
        DATE_FIELDS,
        row_count="count(*)",
        null_count="count(*) - count({column})",
        sentinel_count=f"count_if({{column}} IN ({sentinels}))",
        only_unknown_count=f"count_if(unknown_fields = 1 AND {is_unknown})",
    )
    return profile.withColumn(
        "unknown_share", F.expr("(null_count + sentinel_count) / row_count")
    )


def age_rule_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate legacy and current age bands to explain changes in reported figures.

    The legacy logic assigned negative ages to the youngest band and unknown ages, including
    those of infants, to the oldest.
    """
    certificates = read_table(spark, tables_dir, "deaths")
    deaths = clean_deaths(certificates.withColumn("age_code", F.col("edad")))
    comparison = (
        deaths.withColumn("legacy_age", decode_legacy_age("age_code"))
        .withColumn("banded_as", F.expr("if(legacy_age < 0, 0, legacy_age)"))
        .withColumn("legacy_band", assign_age_band("banded_as", unknown=AGE_BANDS[-1]))
        .withColumn("rango_edad", assign_age_band("edad"))
    )
    return aggregate_by(
        comparison,
        ["anio_ocur", "legacy_band", "rango_edad"],
        deaths="count(*)",
        age_differs="count_if(legacy_age IS DISTINCT FROM edad)",
    )


def death_age_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find circulatory deaths whose dates are invalid or inconsistent with the coded age."""
    date_cols = {name: F.col(name) for name in ("fecha_ocurr", "fecha_nacim")}
    deaths = with_columns_once(read_deaths(spark, tables_dir), date_cols)
    return (
        deaths.select(
            "ent_resid",
            "anio_ocur",
            "fecha_ocurr",
            "fecha_nacim",
            "sexo",
            "causa_def",
            "edad",
        )
        .withColumn("age_from_dates", completed_years("fecha_nacim", "fecha_ocurr"))
        .withColumn("problem", first_matching_condition(_AGE_VALIDATION_RULES))
        .filter("problem IS NOT NULL")
    )


def death_age_heaping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure heaping in age at death per entity and year, using Whipple's index.

    Estimated ages tend to end in 0 or 5, which is also where the age bands begin. The index covers
    all causes of death; it is 100 with no digit preference and 500 if all ages end in 0 or 5. Only
    entity, year and age are required, since ages are estimated most when the birth date is unknown.
    """
    min_age, max_age = WHIPPLE_AGES
    certificates = nullify_sentinels(
        read_table(spark, tables_dir, "deaths"), ["anio_ocur"]
    )
    eligible = certificates.filter(
        f"ent_resid <= {MAX_ENTITY_CODE} AND anio_ocur IS NOT NULL"
    )
    deaths = eligible.withColumn("edad", decode_age("edad"))
    counts = aggregate_by(
        deaths.filter(f"edad BETWEEN {min_age} AND {max_age}"),
        ["ent_resid", "anio_ocur"],
        deaths="count(*)",
        heaped_deaths="count_if(edad % 5 = 0)",
    )
    return counts.withColumn("whipple_index", F.expr("500 * heaped_deaths / deaths"))
