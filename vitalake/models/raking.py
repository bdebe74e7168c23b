"""Raking (iterative proportional fitting) of municipal age bands to municipal totals.

A fitted cell is always its original count times a band factor and a municipality factor, and the
latter can be derived from the band factors within the row. Only the eighteen band factors per
entity, year and sex therefore need iterating. Each pass scans the existing partitions and shuffles
only partial sums, so an entity's municipalities never have to be gathered in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.sqltext import identifier
from vitalake.operators.lookup import lookup_join, measure_bytes
from vitalake.operators.reshape import aggregate_by, wide_to_long
from vitalake.plans.population import COLUMN_BY_AGE_BAND, GROUP_KEYS, residents
from vitalake.sources.schemas import POPULATION_BAND_COLUMNS as BANDS
from vitalake.sources.tables import read_table
from vitalake.storage.workspace import checkpointed, materialize_as_parquet

_MUNICIPAL_KEYS = ["clave_ent", "clave", "ano", "sexo"]


def rake(population: DataFrame, iterations: int = 10) -> DataFrame:
    """Return 18 age-band rows per municipality, year and sex, with `people` summing to `pob_total`.

    Each iteration scales the bands to the entity's age structure, then the municipalities to their
    totals.
    """
    sum_exprs = {
        name: f"double(sum(greatest({name}, 0)))" for name in ("pob_total", *BANDS)
    }
    valid_population = residents(population).dropna(subset=_MUNICIPAL_KEYS)
    totals = aggregate_by(valid_population, _MUNICIPAL_KEYS, **sum_exprs)
    band_sum = " + ".join(BANDS)
    municipalities = materialize_as_parquet(
        totals.filter(f"pob_total > 0 AND {band_sum} > 0"), "municipal-population"
    )

    # The first iteration scales all bands equally, which the municipality scaling cancels out.
    fitted = _with_scale_factor(
        municipalities.withColumn("factors", F.array_repeat(F.lit(1.0), len(BANDS)))
    )
    # A band's target is its sum times a per-group constant, which cancels in the same way.
    factors = ", ".join(
        f"coalesce(try_divide(sum({b}), sum({b} * scale)), 0)" for b in BANDS
    )
    size_bytes = None
    for _ in range(iterations - 1):
        group_factors = checkpointed(
            aggregate_by(fitted, GROUP_KEYS, factors=f"array({factors})")
        )
        size_bytes = size_bytes or measure_bytes(group_factors)
        fitted = _with_scale_factor(
            lookup_join(
                municipalities, group_factors, GROUP_KEYS, measured_bytes=size_bytes
            )
        )

    band_exprs = (
        f"{column} * factors[{index}] * scale AS {identifier(band)}"
        for index, (band, column) in enumerate(COLUMN_BY_AGE_BAND.items())
    )
    wide = fitted.selectExpr(*_MUNICIPAL_KEYS, *band_exprs)
    return wide_to_long(wide, _MUNICIPAL_KEYS, "rango_edad", "people")


def population_raking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit municipal age bands to the published totals, keeping each entity's age structure."""
    return rake(read_table(spark, tables_dir, "population"))


def _with_scale_factor(df: DataFrame) -> DataFrame:
    """Add `scale`: the municipality's total divided by the sum of its bands weighted by `factors`."""
    weighted_sum = " + ".join(
        f"{band} * factors[{index}]" for index, band in enumerate(BANDS)
    )
    return df.withColumn("scale", F.expr(f"pob_total / ({weighted_sum})"))
