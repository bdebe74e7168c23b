"""Crude and standardized rates of circulatory mortality and hospitalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import FIRST_YEAR, LAST_YEAR, STRATUM_COLUMNS
from vitalake.functions.numbers import RATE_BASE, rate_per_100k
from vitalake.indicators.strata import (
    at_risk,
    death_strata,
    discharge_strata,
    in_period,
    mortality_strata,
    population_strata,
)
from vitalake.operators.reshape import aggregate_by, union_by_name
from vitalake.plans.population import compute_entity_totals
from vitalake.sources.catalogs import ENTITIES, load_catalogs
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import make_publisher
from vitalake.storage.workspace import new_scratch_path

BURDEN_TABLE = "burden_by_stratum"
STANDARD_YEAR = 2020
MIN_TREND_YEARS = 3


def burden_by_stratum(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish deaths, discharges, population and rates with one row per stratum.

    The three inputs are unioned and summed instead of joined, to retain unknown sexes and ages.
    """
    publish = make_publisher(output_dir or new_scratch_path(spark, "burden"))
    catalogs = load_catalogs(spark, tables_dir, ENTITIES, "sexo")
    unioned = union_by_name(
        [
            death_strata(spark, tables_dir),
            discharge_strata(spark, tables_dir, catalogs),
            population_strata(spark, tables_dir),
        ]
    )
    strata = aggregate_by(
        unioned,
        STRATUM_COLUMNS,
        total_muertes="coalesce(sum(deaths), 0)",
        total_egresos="coalesce(sum(discharges), 0)",
        poblacion_total="sum(people)",
    )
    labeled = catalogs[ENTITIES].label(strata, "entidad", "nombre_entidad")
    burden = labeled.select(
        "entidad", "nombre_entidad", *strata.columns[1:]
    ).withColumns(
        {
            "death_rate": rate_per_100k("total_muertes", "poblacion_total"),
            "discharge_rate": rate_per_100k("total_egresos", "poblacion_total"),
        }
    )
    return publish(burden, BURDEN_TABLE)


def crude_rates_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute yearly crude rates by entity and sex, with subtotals and national totals."""
    projections = read_table(spark, tables_dir, "population").filter(in_period("ano"))
    unioned = union_by_name(
        [
            death_strata(spark, tables_dir),
            discharge_strata(
                spark, tables_dir, load_catalogs(spark, tables_dir, "sexo")
            ),
            compute_entity_totals(projections).toDF(
                "entidad", "anio", "sexo", "people"
            ),
        ]
    )
    grouping_sets = [
        ["anio", "entidad", "sexo"],
        ["anio", "entidad"],
        ["anio", "sexo"],
        ["anio"],
    ]
    totals = unioned.groupingSets(grouping_sets, "anio", "entidad", "sexo").agg(
        F.expr(
            "array('entity_sex', 'entity', 'sex', 'nation')[grouping_id()] AS level"
        ),
        F.expr("coalesce(sum(deaths), 0) AS deaths"),
        F.expr("coalesce(sum(discharges), 0) AS discharges"),
        F.expr("sum(people) AS people"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)").withColumns(
        {
            "death_rate": rate_per_100k("deaths", "people"),
            "discharge_rate": rate_per_100k("discharges", "people"),
        }
    )


def age_standardized_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute age-standardized mortality rates, weighted by the 2020 national population."""
    standard_population_sql = (
        f"sum(if(anio = {STANDARD_YEAR}, people, 0)) OVER (PARTITION BY rango_edad)"
    )
    strata = mortality_strata(spark, tables_dir).withColumn(
        "weight", F.expr(f"double({standard_population_sql})")
    )
    variance_sql = "sum(deaths * pow(weight / people, 2))"
    return aggregate_by(
        strata,
        ["entidad", "anio", "sexo"],
        band_count="int(count(*))",
        deaths="sum(deaths)",
        standardized_rate=f"{RATE_BASE} * try_divide(sum(weight * deaths / people), sum(weight))",
        standard_error=f"{RATE_BASE} * try_divide(sqrt({variance_sql}), sum(weight))",
    )


def mortality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the yearly change in standardized mortality by entity and sex with a log-linear fit.

    A `yearly_factor` of 0.98 means a 2% decrease per year.
    """
    points = age_standardized_mortality(spark, tables_dir).selectExpr(
        "entidad",
        "sexo",
        "ln(nullif(standardized_rate, 0)) AS y",
        f"anio - {LAST_YEAR} AS x",
    )
    has_min_years_sql = f"count(y) >= {MIN_TREND_YEARS}"
    return aggregate_by(
        points,
        ["entidad", "sexo"],
        year_count="int(count(y))",
        yearly_factor=f"if({has_min_years_sql}, exp(regr_slope(y, x)), NULL)",
        **{
            f"fitted_rate_{LAST_YEAR}": f"if({has_min_years_sql}, exp(regr_intercept(y, x)), NULL)"
        },
    )


def mortality_change_decomposition(
    spark: SparkSession, tables_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Decompose the change in deaths between two years into population growth, ageing and risk.

    Deaths in an age band are the product of total population, the band's share and its death rate.
    The three effects (Das Gupta, 1993) sum exactly to the change. Only bands with a nonzero
    population in both years are included.
    """
    years = {"first": first, "last": last}
    measure_aggs = {
        f"{measure}_{suffix}": f"sum({measure}) FILTER (WHERE anio = {year})"
        for suffix, year in years.items()
        for measure in ("people", "deaths")
    }
    period = (min(first, last), max(first, last))
    strata = mortality_strata(spark, tables_dir, period).filter(
        f"anio IN ({first}, {last})"
    )
    bands = aggregate_by(
        strata, ["entidad", "sexo", "rango_edad"], **measure_aggs
    ).dropna()
    for suffix in years:
        total_population_sql = f"sum(people_{suffix}) OVER (PARTITION BY entidad, sexo)"
        bands = bands.selectExpr(
            "*",
            f"{total_population_sql} AS size_{suffix}",
            f"people_{suffix} / {total_population_sql} AS share_{suffix}",
            f"deaths_{suffix} / people_{suffix} AS rate_{suffix}",
        )
    return aggregate_by(
        bands,
        ["entidad", "sexo"],
        first_deaths="sum(deaths_first)",
        last_deaths="sum(deaths_last)",
        growth_effect=_factor_effect_sql("size", "share", "rate"),
        ageing_effect=_factor_effect_sql("share", "size", "rate"),
        risk_effect=_factor_effect_sql("rate", "size", "share"),
    )


def standardized_discharge_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each entity's observed-to-expected discharge ratio using national age-sex rates."""
    discharges = discharge_strata(
        spark, tables_dir, load_catalogs(spark, tables_dir, "sexo")
    )
    national_window = "OVER (PARTITION BY anio, sexo, rango_edad)"
    strata = at_risk(population_strata(spark, tables_dir), discharges).withColumn(
        "national_rate",
        F.expr(f"sum(discharges) {national_window} / sum(people) {national_window}"),
    )
    entity_totals = aggregate_by(
        strata,
        ["entidad", "anio"],
        observed="sum(discharges)",
        expected="sum(people * national_rate)",
    )
    return entity_totals.withColumn("ratio", F.try_divide("observed", "expected"))


def _factor_effect_sql(target_factor: str, factor_a: str, factor_b: str) -> str:
    """Build SQL for one factor's effect on a three-factor product, averaged over all orderings."""
    same_year_sql = (
        f"{factor_a}_first * {factor_b}_first + {factor_a}_last * {factor_b}_last"
    )
    cross_year_sql = (
        f"{factor_a}_first * {factor_b}_last + {factor_a}_last * {factor_b}_first"
    )
    return f"sum(({target_factor}_last - {target_factor}_first) * (({same_year_sql}) / 3 + ({cross_year_sql}) / 6))"
