"""Build the detail and count tables of circulatory deaths from death certificates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalake.domain import (
    CIRCULATORY_PREFIX,
    MAX_ENTITY_CODE,
    MEN,
    PERIOD,
    UNKNOWN_SEX,
    WOMEN,
)
from vitalake.functions.ages import assign_age_band, decode_age
from vitalake.functions.codes import recode
from vitalake.functions.dates import assemble_date
from vitalake.functions.sqltext import literal
from vitalake.operators.cleaning import nullify_sentinels
from vitalake.operators.columns import require_columns
from vitalake.operators.reshape import aggregate_by
from vitalake.sources.catalogs import CAUSES, ENTITIES, Catalogs, load_catalogs
from vitalake.sources.schemas import BIRTH_DATE_FIELDS, DEATH_DATE_FIELDS
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import Publish, make_publisher
from vitalake.storage.workspace import new_scratch_path

DETAIL = "mortality_detail"
COUNTS = "mortality_counts"

DATE_FIELDS = DEATH_DATE_FIELDS + BIRTH_DATE_FIELDS
REQUIRED_COLUMNS = (
    "ent_resid",
    "causa_def",
    "sexo",
    "edad",
    *DATE_FIELDS,
    "tipo_defun",
)

# Output columns of the detail table, in order.
DETAIL_COLUMNS = (
    "ent_resid",
    "nombre_entidades_residencia",
    "anio_ocur",
    "fecha_ocurr",
    "fecha_nacim",
    "sexo",
    "edad",
    "causa_def",
    "descripcion_causa",
    "tipo_defun",
    "descripcion_tipo_def",
)

# Maps each code column to its catalog and output label column.
LOOKUPS = {
    "ent_resid": (ENTITIES, "nombre_entidades_residencia"),
    "causa_def": (CAUSES, "descripcion_causa"),
    "tipo_defun": ("tipo_def", "descripcion_tipo_def"),
}
CATALOGS = tuple(catalog for catalog, _ in LOOKUPS.values())

SEX_BY_CODE = {1: MEN, 2: WOMEN}


def clean_deaths(
    certificates: DataFrame,
    cause_prefix: str = CIRCULATORY_PREFIX,
    must_be_known: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return residents' certificates for one cause group, with dates, sex and age decoded.

    A certificate is dropped if any `must_be_known` column is null or holds an unknown-date sentinel;
    by default this includes the day of birth. Invalid calendar dates become null. Other columns
    pass through.
    """
    require_columns(certificates, REQUIRED_COLUMNS, "death certificates")
    in_scope = certificates.filter(
        f"startswith(causa_def, {literal(cause_prefix)}) AND ent_resid <= {MAX_ENTITY_CODE}"
    )
    complete_records = nullify_sentinels(in_scope, DATE_FIELDS).dropna(
        subset=list(must_be_known)
    )
    return complete_records.withColumns(
        {
            "fecha_ocurr": assemble_date("anio_ocur", "mes_ocurr", "dia_ocurr"),
            "fecha_nacim": assemble_date("anio_nacim", "mes_nacim", "dia_nacim"),
            "sexo": recode("sexo", SEX_BY_CODE, UNKNOWN_SEX),
            "edad": decode_age("edad"),
        }
    )


def read_deaths(
    spark: SparkSession, tables_dir: str, cause_prefix: str = CIRCULATORY_PREFIX
) -> DataFrame:
    """Read and clean the death certificates, without adding catalog labels."""
    return clean_deaths(read_table(spark, tables_dir, "deaths"), cause_prefix)


def filter_period_with_age_band(
    deaths: DataFrame, period: tuple[int, int] = PERIOD
) -> DataFrame:
    """Filter cleaned deaths to those that occurred in `period` and add the age band."""
    start_year, end_year = period
    in_period = deaths.filter(f"anio_ocur BETWEEN {start_year} AND {end_year}")
    return in_period.withColumn("rango_edad", assign_age_band("edad"))


def label_deaths(deaths: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Add catalog labels for entity, cause and type of death; unmatched codes get null."""
    for code_column, (catalog, label_column) in LOOKUPS.items():
        deaths = catalogs[catalog].label(deaths, code_column, label_column)
    return deaths


def count_deaths(detail: DataFrame, period: tuple[int, int] = PERIOD) -> DataFrame:
    """Count labelled deaths in `period` by entity, year, sex and age band."""
    group_keys = [
        "ent_resid",
        "nombre_entidades_residencia",
        "anio_ocur",
        "sexo",
        "rango_edad",
    ]
    return aggregate_by(
        filter_period_with_age_band(detail, period),
        group_keys,
        total_muertes="count(*)",
    )


def write_mortality_detail(
    certificates: DataFrame,
    catalogs: Catalogs,
    publish: Publish,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Write the detail table. Any lineage columns listed in `origin` come first."""
    deaths = label_deaths(clean_deaths(certificates), catalogs)
    return publish(deaths.select(*origin, *DETAIL_COLUMNS), DETAIL)


def write_mortality(
    certificates: DataFrame,
    catalogs: Catalogs,
    publish: Publish,
    origin: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write the detail table and the counts derived from it, and return both keyed by name."""
    detail = write_mortality_detail(certificates, catalogs, publish, origin)
    return {DETAIL: detail, COUNTS: publish(count_deaths(detail), COUNTS)}


def mortality_detail(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one clean, labelled row per circulatory death."""
    return write_mortality_detail(
        read_table(spark, tables_dir, "deaths"),
        load_catalogs(spark, tables_dir, *CATALOGS),
        make_publisher(output_dir or new_scratch_path(spark, "mortality")),
    )


def mortality_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish circulatory deaths with their counts by entity, year, sex and age band."""
    return write_mortality(
        read_table(spark, tables_dir, "deaths"),
        load_catalogs(spark, tables_dir, *CATALOGS),
        make_publisher(output_dir or new_scratch_path(spark, "mortality")),
    )[COUNTS]
