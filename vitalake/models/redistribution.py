"""Redistribution of deaths with unknown entity, sex or age across the known groups.

Spark aggregates the certificates into a cube of at most 33 x 3 x 19 cells per year, where index 0
on an axis means unknown. Expectation maximization then runs on that cube, whose size doesn't depend
on the number of deaths.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitalake.domain import CIRCULATORY_PREFIX, MAX_ENTITY_CODE, UNKNOWN_ENTITY
from vitalake.functions.ages import AGE_BANDS, assign_age_band, decode_age
from vitalake.functions.codes import recode
from vitalake.functions.sqltext import to_sql_literals
from vitalake.indicators.strata import in_period
from vitalake.operators.reshape import aggregate_by
from vitalake.plans.mortality import SEX_BY_CODE
from vitalake.sources.tables import read_table

ITERATIONS = 10

_DIMENSION_SIZES = {
    "ent_resid": MAX_ENTITY_CODE,
    "sexo": len(SEX_BY_CODE),
    "band": len(AGE_BANDS),
}
_ESTIMATES_SCHEMA = "anio_ocur int, ent_resid int, sexo int, band int, known_deaths bigint, estimated_deaths double"


def unknown_deaths_redistribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redistribute circulatory deaths of unknown entity, sex or age to avoid understating rates."""
    certificates = read_table(spark, tables_dir, "deaths").filter(
        f"startswith(causa_def, '{CIRCULATORY_PREFIX}') AND {in_period('anio_ocur')} AND "
        f"(ent_resid BETWEEN 1 AND {MAX_ENTITY_CODE} OR ent_resid = {UNKNOWN_ENTITY} "
        "OR ent_resid IS NULL)"
    )
    cell_indices = (
        certificates.withColumn("edad", decode_age("edad"))
        .withColumn("band", assign_age_band("edad"))
        .selectExpr(
            "anio_ocur",
            f"if(ent_resid <= {MAX_ENTITY_CODE}, ent_resid, 0) AS ent_resid",
            f"if(sexo IN ({to_sql_literals(SEX_BY_CODE)}), sexo, 0) AS sexo",
            f"int(coalesce(array_position(array({to_sql_literals(AGE_BANDS)}), band), 0)) AS band",
        )
    )
    counts_by_year = aggregate_by(
        cell_indices, cell_indices.columns, known_deaths="count(*)"
    ).groupBy("anio_ocur")
    estimates = counts_by_year.applyInArrow(_redistribute_year, _ESTIMATES_SCHEMA)
    return estimates.withColumns(
        {
            "sexo": recode("sexo", SEX_BY_CODE),
            "band": recode("band", dict(enumerate(AGE_BANDS, 1))),
        }
    ).withColumnRenamed("band", "rango_edad")


def _redistribute_year(cells: pa.Table) -> pa.Table:
    cell_indices = np.array([cells[axis].to_numpy() for axis in _DIMENSION_SIZES])
    cube = np.zeros([size + 1 for size in _DIMENSION_SIZES.values()])
    cube[tuple(cell_indices)] = cells["known_deaths"].to_numpy()
    is_known = cell_indices.all(axis=0)
    estimates = _estimate_deaths(cube)[tuple(cell_indices[:, is_known] - 1)]
    return cells.filter(is_known).append_column("estimated_deaths", pa.array(estimates))


def _estimate_deaths(cube: np.ndarray) -> np.ndarray:
    axes = range(cube.ndim)
    missing_patterns = [
        missing_axes for size in axes for missing_axes in combinations(axes, size + 1)
    ]
    known = estimates = cube[1:, 1:, 1:]
    for _ in range(ITERATIONS):
        added_per_death = np.zeros_like(known)
        for missing_axes in missing_patterns:
            missing_slice = tuple(
                slice(0, 1) if axis in missing_axes else slice(1, None) for axis in axes
            )
            marginals = estimates.sum(axis=missing_axes, keepdims=True)
            added_per_death += cube[missing_slice] / np.where(
                marginals > 0, marginals, np.inf
            )
        estimates = known + estimates * added_per_death
    return estimates
