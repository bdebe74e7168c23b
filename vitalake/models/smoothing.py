"""Empirical Bayes smoothing of municipal relative risks (Clayton and Kaldor, 1987)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.indicators.strata import HAS_KNOWN_SEX, in_period
from vitalake.operators.reshape import aggregate_by, wide_to_long
from vitalake.plans.mortality import filter_period_with_age_band, read_deaths
from vitalake.plans.population import COLUMN_BY_AGE_BAND, residents
from vitalake.sources.tables import read_table
from vitalake.storage.workspace import checkpointed, materialize_as_parquet

PRIOR_ITERATIONS = 30
MIN_VARIANCE = 1e-9


def municipal_smoothed_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each municipality's relative risk of circulatory death.

    The lower a municipality's expected death count, the more its ratio shrinks towards the mean.
    """
    municipalities = checkpointed(_compute_observed_and_expected(spark, tables_dir))
    shape, rate = fit_gamma_prior(municipalities)
    return municipalities.withColumn(
        "relative_risk", F.expr(_posterior_mean(shape, rate))
    )


def fit_gamma_prior(areas: DataFrame) -> tuple[float, float]:
    """Fit the gamma prior's shape and rate from materialized `observed` and `expected` counts.

    Each iteration is one aggregation. It sums deviations from the prior mean, which is close to
    the new mean, so the variance can be computed in the same pass without loss of precision.
    """
    shape = rate = 1.0
    for _ in range(PRIOR_ITERATIONS):
        deviation = f"({_posterior_mean(shape, rate)} - {shape / rate!r}D)"
        weight = f"(1 + {rate!r}D / expected)"
        count, shift, sum_weights, sum_deviations, sum_squares = areas.selectExpr(
            "count(*)",
            f"avg({deviation})",
            f"sum({weight})",
            f"sum({weight} * {deviation})",
            f"sum({weight} * {deviation} * {deviation})",
        ).first()
        if count < 2:
            break
        variance = (
            sum_squares - 2 * shift * sum_deviations + shift * shift * sum_weights
        ) / (count - 1)
        if variance < MIN_VARIANCE:
            break
        mean = shape / rate + shift
        shape = mean * mean / variance
        rate = mean / variance
    return shape, rate


def _posterior_mean(shape: float, rate: float) -> str:
    return f"(observed + {shape!r}D) / (expected + {rate!r}D)"


def _compute_observed_and_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute observed and expected deaths per municipality, using national age-sex rates."""
    population = residents(read_table(spark, tables_dir, "population")).filter(
        f"clave IS NOT NULL AND {HAS_KNOWN_SEX} AND {in_period('ano')}"
    )
    sum_exprs = {
        band: f"sum(greatest({column}, 0))"
        for band, column in COLUMN_BY_AGE_BAND.items()
    }
    pooled = aggregate_by(population, ["clave", "sexo"], **sum_exprs)
    exposure = wide_to_long(pooled, ["clave", "sexo"], "rango_edad", "person_years")

    stratum_keys = ["clave", "sexo", "rango_edad"]
    deaths = filter_period_with_age_band(read_deaths(spark, tables_dir))
    counts = aggregate_by(
        deaths.withColumnRenamed("mun_resid", "clave"), stratum_keys, deaths="count(*)"
    )
    strata = materialize_as_parquet(
        exposure.filter("person_years > 0")
        .join(counts, stratum_keys, "left")
        .fillna(0, ["deaths"]),
        "municipal-strata",
    )
    # Safe to broadcast: at most 36 rows (two sexes by eighteen age bands).
    rates = aggregate_by(
        strata, ["sexo", "rango_edad"], rate="sum(deaths) / sum(person_years)"
    )
    municipalities = aggregate_by(
        strata.join(F.broadcast(rates), ["sexo", "rango_edad"]),
        ["clave"],
        observed="sum(deaths)",
        expected="sum(person_years * rate)",
    )
    return municipalities.filter("expected > 0")
