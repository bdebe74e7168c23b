"""Checks on the municipal population data used as the denominator for all rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import MEN, WOMEN
from vitalake.functions.codes import first_matching_condition
from vitalake.operators.reshape import aggregate_by
from vitalake.sources.schemas import POPULATION_BAND_COLUMNS
from vitalake.sources.tables import read_table

_VALIDATION_RULES = {
    "missing": "row_count IS NULL",
    "repeated": "row_count > 1",
    "null_count": "has_null",
    "negative_count": "least_count < 0",
    "total_differs": "difference != 0",
}


def population_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find missing, duplicate, incomplete and inconsistent municipal population rows.

    Every municipality in the table should have one row for each sex and each year in the table.
    """
    population = read_table(spark, tables_dir, "population")
    keys = ["clave", "ano", "sexo"]

    years = population.agg(F.collect_set("ano")).scalar()
    expected = (
        population.filter("clave IS NOT NULL")
        .select("clave")
        .distinct()
        .withColumn("years", years)
        .selectExpr("clave", "explode(years) AS ano")
        .selectExpr("*", f"explode(array('{MEN}', '{WOMEN}')) AS sexo")
    )

    count_cols = ("pob_total", *POPULATION_BAND_COLUMNS)
    actual = aggregate_by(
        population,
        keys,
        row_count="count(*)",
        has_null=f"any({' OR '.join(f'{column} IS NULL' for column in count_cols)})",
        least_count=f"min(least({', '.join(count_cols)}))",
        difference=f"min({' - '.join(count_cols)})",
    )

    flagged = expected.join(actual, keys, "left").withColumn(
        "problem", first_matching_condition(_VALIDATION_RULES)
    )
    return flagged.filter("problem IS NOT NULL").selectExpr(
        *keys,
        "problem",
        "coalesce(row_count, 0) AS row_count",
        "if(problem = 'total_differs', difference, NULL) AS difference",
    )
