"""Aggregate municipal population projections by entity and age band, for use as rate denominators."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.domain import MAX_ENTITY_CODE
from vitalake.functions.ages import AGE_BANDS
from vitalake.operators.columns import require_columns
from vitalake.operators.reshape import aggregate_by, wide_to_long
from vitalake.sources.catalogs import ENTITIES, Catalogs, load_catalogs
from vitalake.sources.schemas import POPULATION_BAND_COLUMNS
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import Publish, make_publisher
from vitalake.storage.workspace import checkpointed, new_scratch_path

TOTALS = "population_totals"
BY_AGE_BAND = "population_by_age_band"

GROUP_KEYS = ("clave_ent", "ano", "sexo")
LABELLED_GROUP_KEYS = ("clave_ent", "nombre_entidades", "ano", "sexo")
COLUMN_BY_AGE_BAND = dict(zip(AGE_BANDS, POPULATION_BAND_COLUMNS, strict=True))
REQUIRED_COLUMNS = (*GROUP_KEYS, "pob_total", *POPULATION_BAND_COLUMNS)

# Maps each code column to its catalog and output label column.
LOOKUPS = {"clave_ent": (ENTITIES, "nombre_entidades")}
CATALOGS = (ENTITIES,)

_TOTAL_COLUMNS = {"pob_total": "pob_total"}


def residents(population: DataFrame) -> DataFrame:
    """Filter the projections to entities within the country."""
    return population.filter(f"clave_ent <= {MAX_ENTITY_CODE}")


def compute_entity_totals(population: DataFrame) -> DataFrame:
    """Sum the source's reported total (`pob_total`) by entity, year and sex."""
    return _sum_by_entity(population, _TOTAL_COLUMNS)


def entity_bands(population: DataFrame) -> DataFrame:
    """Return `poblacion_total` by entity, year, sex and age band (`rango_edad`, 18 bands).

    Aggregating before unpivoting shuffles one row per group instead of 18.
    """
    sums = _sum_by_entity(population, COLUMN_BY_AGE_BAND)
    return wide_to_long(sums, GROUP_KEYS, "rango_edad", "poblacion_total")


def write_population(
    population: DataFrame, catalogs: Catalogs, publish: Publish
) -> dict[str, DataFrame]:
    """Write the totals and age bands in one pass over the input, and return both keyed by name."""
    sums = _sum_by_entity(population, _TOTAL_COLUMNS | COLUMN_BY_AGE_BAND)
    wide_df = checkpointed(_with_entity_name(sums, catalogs))
    long_df = wide_to_long(
        wide_df.drop("pob_total"), LABELLED_GROUP_KEYS, "rango_edad", "poblacion_total"
    )
    return {
        TOTALS: _write_totals(wide_df, publish),
        BY_AGE_BAND: publish(long_df, BY_AGE_BAND),
    }


def population_totals(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the projected population of each entity, year and sex."""
    totals = compute_entity_totals(read_table(spark, tables_dir, "population"))
    labelled_totals = _with_entity_name(
        totals, load_catalogs(spark, tables_dir, *CATALOGS)
    )
    publish = make_publisher(output_dir or new_scratch_path(spark, "population"))
    return _write_totals(labelled_totals, publish)


def population_by_age_band(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the projected population of each entity, year, sex and age band."""
    return write_population(
        read_table(spark, tables_dir, "population"),
        load_catalogs(spark, tables_dir, *CATALOGS),
        make_publisher(output_dir or new_scratch_path(spark, "population")),
    )[BY_AGE_BAND]


def _sum_by_entity(population: DataFrame, column_by_alias: dict[str, str]) -> DataFrame:
    require_columns(
        population, [*GROUP_KEYS, *column_by_alias.values()], "population projections"
    )
    aggregations = {
        alias: f"sum({column})" for alias, column in column_by_alias.items()
    }
    return aggregate_by(residents(population), GROUP_KEYS, **aggregations)


def _with_entity_name(sums: DataFrame, catalogs: Catalogs) -> DataFrame:
    catalog, label_column = LOOKUPS["clave_ent"]
    return catalogs[catalog].label(sums, "clave_ent", label_column)


def _write_totals(sums: DataFrame, publish: Publish) -> DataFrame:
    totals = sums.select(*LABELLED_GROUP_KEYS, "pob_total").orderBy(*GROUP_KEYS)
    return publish(totals, TOTALS)
