"""Indicators of premature circulatory mortality, life expectancy and population ageing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import ANY_CAUSE_PREFIX, CIRCULATORY_PREFIX
from vitalake.functions.ages import BAND_STARTS, BAND_WIDTH_YEARS, parse_band_start
from vitalake.functions.numbers import rate_per_100k
from vitalake.indicators.strata import (
    DEATH_NAMES,
    HAS_KNOWN_SEX,
    in_period,
    mortality_strata,
    population_strata,
)
from vitalake.operators.reshape import aggregate_by
from vitalake.plans.mortality import filter_period_with_age_band, read_deaths
from vitalake.plans.population import entity_bands
from vitalake.sources.catalogs import CAUSES, load_catalog
from vitalake.sources.tables import read_table

EARLY_DEATH_AGE_LIMIT = 75
PREMATURE_AGES = range(30, 70, BAND_WIDTH_YEARS)
WORKING_AGES = range(15, 65)


def years_of_life_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum years of life lost to circulatory disease before 75 by entity, year and cause group."""
    early_deaths = read_deaths(spark, tables_dir).filter(
        f"{in_period('anio_ocur')} AND edad < {EARLY_DEATH_AGE_LIMIT}"
    )
    causes = load_catalog(spark, tables_dir, CAUSES)
    years_lost = aggregate_by(
        causes.classify(early_deaths, "causa_def", "grupo"),
        ["ent_resid", "anio_ocur", "grupo"],
        early_deaths="count(*)",
        years_lost=f"sum({EARLY_DEATH_AGE_LIMIT} - edad)",
    )
    at_risk_strata = population_strata(spark, tables_dir).filter(
        parse_band_start("rango_edad") < EARLY_DEATH_AGE_LIMIT
    )
    population = aggregate_by(at_risk_strata, ["entidad", "anio"], people="sum(people)")
    join_keys = ["ent_resid", "anio_ocur"]
    joined = years_lost.join(population.toDF(*join_keys, "people"), join_keys, "left")
    return joined.withColumn("rate", rate_per_100k("years_lost", "people"))


def premature_death_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the probability that a 30-year-old dies of circulatory disease before age 70."""
    strata = mortality_strata(spark, tables_dir)
    death_prob_sql = f"least({BAND_WIDTH_YEARS} * deaths / (people + {BAND_WIDTH_YEARS} / 2 * deaths), 1)"
    return (
        strata.filter(parse_band_start("rango_edad").isin(list(PREMATURE_AGES)))
        .groupBy("entidad", "anio", "sexo")
        .agg(
            F.expr("int(count(*)) AS band_count"),
            F.expr("sum(deaths) AS deaths"),
            F.product(F.expr(f"1 - {death_prob_sql}")).alias("surviving"),
        )
        .withColumn(
            "risk",
            F.expr(f"if(band_count = {len(PREMATURE_AGES)}, 1 - surviving, NULL)"),
        )
        .drop("surviving")
    )


def life_expectancy_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute life expectancy per entity and sex, with and without circulatory deaths."""
    group_cols = ["entidad", "sexo", "rango_edad"]
    deaths = filter_period_with_age_band(
        read_deaths(spark, tables_dir, ANY_CAUSE_PREFIX)
    )
    death_counts = aggregate_by(
        deaths.withColumnsRenamed(DEATH_NAMES),
        group_cols,
        deaths="count(*)",
        other_deaths=f"count_if(NOT startswith(causa_def, '{CIRCULATORY_PREFIX}'))",
    )
    population = population_strata(spark, tables_dir).filter(HAS_KNOWN_SEX)
    life_table = (
        aggregate_by(
            population,
            group_cols,
            person_years="if(sum(people) > 0, sum(people), NULL)",
        )
        .join(death_counts, group_cols, "left")
        .fillna(0, ["deaths", "other_deaths"])
        .withColumn("age", parse_band_start("rango_edad"))
        .selectExpr(
            "*",
            f"{_years_lived_sql('deaths')} AS lived",
            f"{_years_lived_sql('other_deaths')} AS lived_without",
        )
    )
    expectancy_template = "if(every({0} IS NOT NULL), sum({0}), NULL)"
    return aggregate_by(
        life_table,
        ["entidad", "sexo"],
        deaths="sum(deaths)",
        life_expectancy=expectancy_template.format("lived"),
        expectancy_without_circulatory=expectancy_template.format("lived_without"),
    )


def population_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share aged 65 and over, dependency ratio and median age by entity and year."""
    bands = entity_bands(
        read_table(spark, tables_dir, "population").filter("ano IS NOT NULL")
    )
    group_cols = ["clave_ent", "ano"]
    age_distribution = aggregate_by(
        bands.withColumn("age", parse_band_start("rango_edad")),
        [*group_cols, "age"],
        size="sum(greatest(poblacion_total, 0))",
    ).selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY clave_ent, ano ORDER BY age) - size AS younger",
        "sum(size) OVER (PARTITION BY clave_ent, ano) / 2 AS half",
    )
    working_age_sql = f"sum(size) FILTER (WHERE age >= {WORKING_AGES.start} AND age < {WORKING_AGES.stop})"
    elderly_sql = f"sum(size) FILTER (WHERE age >= {WORKING_AGES.stop})"
    interpolated_age_sql = (
        f"age + {BAND_WIDTH_YEARS} * try_divide(half - younger, size)"
    )
    return aggregate_by(
        age_distribution,
        group_cols,
        people="sum(size)",
        share_65_up=f"try_divide({elderly_sql}, sum(size))",
        dependency_ratio=f"try_divide(sum(size) - {working_age_sql}, {working_age_sql})",
        median_age=f"min({interpolated_age_sql}) FILTER (WHERE younger < half AND half <= younger + size)",
    )


def _years_lived_sql(deaths_col: str) -> str:
    """Build SQL for a newborn's expected years in an age band, with a constant hazard per band."""
    rate_sql = f"({deaths_col} / person_years)"
    preceding_rates_sql = (
        f"sum({rate_sql}) OVER (PARTITION BY entidad, sexo ORDER BY age "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return f"""exp(-{BAND_WIDTH_YEARS} * coalesce({preceding_rates_sql}, 0)) * CASE
        WHEN age = {BAND_STARTS[-1]} THEN try_divide(1, {rate_sql})
        WHEN {rate_sql} = 0 THEN {BAND_WIDTH_YEARS}
        ELSE -expm1(-{BAND_WIDTH_YEARS} * {rate_sql}) / {rate_sql}
    END"""
