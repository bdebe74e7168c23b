"""Build the detail and count tables of circulatory stays from string-typed hospital records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import CIRCULATORY_PREFIX, MAX_ENTITY_CODE, MEN, UNKNOWN_SEX, WOMEN
from vitalake.functions.ages import assign_age_band, age_in_years
from vitalake.functions.codes import recode
from vitalake.functions.dates import parse_date
from vitalake.functions.numbers import parse_integer
from vitalake.functions.sqltext import literal
from vitalake.operators.cleaning import cast_to_integers
from vitalake.operators.columns import require_columns, with_columns_once
from vitalake.operators.reshape import aggregate_by
from vitalake.sources.catalogs import CAUSES, ENTITIES, Catalogs, load_catalogs
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import Publish, make_publisher
from vitalake.storage.workspace import new_scratch_path, stored_meanwhile

DETAIL = "discharge_detail"
COUNTS = "discharge_counts"

# Hospital file columns required for cleaning.
REQUIRED_COLUMNS = (
    "id",
    "egreso",
    "ingre",
    "dias_esta",
    "cveedad",
    "edad",
    "nacioen",
    "sexo",
    "entidad",
    "motegre",
    "afecprin",
    "vez",
    "mes_estadistico",
)

# Output schema of the detail table, in column order.
DETAIL_COLUMNS = {
    "id": "int",
    "entidad": "int",
    "nombre_entidad": "string",
    "anio": "int",
    "mes_egreso": "string",
    "ingre": "date",
    "egreso": "date",
    "dias_esta": "int",
    "edad": "int",
    "rango_edad": "string",
    "sexo": "string",
    "nacio_en_hospital": "string",
    "motivo_egreso": "string",
    "vez_egreso": "string",
    "afecprin": "string",
    "descripcion_causa": "string",
}

# Columns that are renamed in the counts table.
COUNT_COLUMN_ALIASES = {
    "entidad": "id_estado",
    "nombre_entidad": "estado",
    "anio": "anio_analisis",
}

# Maps each code column to its catalog and output label column.
LOOKUPS = {
    "entidad": (ENTITIES, "nombre_entidad"),
    "mes_estadistico": ("meses", "mes_egreso"),
    "sexo": ("sexo", "descripcion_sexo"),
    "nacioen": ("sino", "nacio_en_hospital"),
    "motegre": ("mot_egreso", "motivo_egreso"),
    "vez": ("vez", "vez_egreso"),
    "afecprin": (CAUSES, "descripcion_causa"),
}
CATALOGS = tuple(catalog for catalog, _ in LOOKUPS.values())

SEX_BY_LABEL = {"HOMBRE": MEN, "MUJER": WOMEN}

# Reasons for discarding a parsed record, in order of precedence.
DISCARD_RULES = {
    "egreso_unreadable": "egreso IS NULL",
    "ingre_unreadable": "ingre IS NULL",
    "edad_unreadable": "edad IS NULL",
    "entidad_unreadable": "entidad IS NULL",
    "entity_out_of_range": f"entidad NOT BETWEEN 1 AND {MAX_ENTITY_CODE}",
}

_DETAIL_ORDER = ("anio", "nombre_entidad", "mes_estadistico")
_MIN_RANGE_PARTITIONS = 8
_UNCODED_COLUMNS = ("id", "anio", "ingre", "egreso", "dias_esta", "edad", "rango_edad")
_OPTIONAL_INTEGERS = (
    "id",
    "dias_esta",
    "cveedad",
    "nacioen",
    "sexo",
    "motegre",
    "vez",
    "mes_estadistico",
)


def parse_required_fields(records: DataFrame) -> DataFrame:
    """Parse the four required fields: discharge date, admission date, age and entity."""
    return with_columns_once(
        records,
        {
            "egreso": parse_date("egreso"),
            "ingre": parse_date("ingre"),
            "edad": parse_integer("edad"),
            "entidad": parse_integer("entidad"),
        },
    )


def parse_stays(records: DataFrame) -> DataFrame:
    """Parse every record and derive its year, age in years, age band and `is_usable` flag."""
    require_columns(records, REQUIRED_COLUMNS, "discharge records")
    parsed = cast_to_integers(parse_required_fields(records), _OPTIONAL_INTEGERS)
    return parsed.withColumns(
        {
            "is_usable": F.expr(f"NOT ({' OR '.join(DISCARD_RULES.values())})"),
            "anio": F.year("egreso"),
            "edad": age_in_years("edad", "cveedad"),
        }
    ).withColumn("rango_edad", assign_age_band("edad"))


def clean_stays(
    records: DataFrame, cause_prefix: str = CIRCULATORY_PREFIX
) -> DataFrame:
    """Return residents' valid, parsed stays for one diagnosis group, with year, age and age band.

    Other columns pass through. The diagnosis filter is pushed down to the scan, before any parsing.
    There is no shuffle, so `records` can also be a streaming DataFrame.
    """
    diagnosis_filter = f"startswith(afecprin, {literal(cause_prefix)})"
    return (
        parse_stays(records)
        .filter(f"{diagnosis_filter} AND is_usable")
        .drop("is_usable")
    )


def read_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and clean the circulatory stays, without adding catalog labels."""
    return clean_stays(read_table(spark, tables_dir, "discharges"))


def label_stays(
    stays: DataFrame, catalogs: Catalogs, code_columns: Iterable[str] = LOOKUPS
) -> DataFrame:
    """Add catalog labels for `code_columns`; `sexo` is overwritten with its output label."""
    for code_column in code_columns:
        catalog, label_column = LOOKUPS[code_column]
        stays = catalogs[catalog].label(stays, code_column, label_column)
        if code_column == "sexo":
            stays = stays.withColumn(
                "sexo", recode(label_column, SEX_BY_LABEL, UNKNOWN_SEX)
            )
    return stays


def count_stays(detail: DataFrame) -> DataFrame:
    """Count labelled stays by entity, year of discharge, sex and age band."""
    group_keys = [*COUNT_COLUMN_ALIASES.values(), "sexo", "rango_edad"]
    return aggregate_by(
        detail.withColumnsRenamed(COUNT_COLUMN_ALIASES),
        group_keys,
        total_egresos="count(*)",
    )


def write_discharge_detail(
    records: DataFrame, catalogs: Catalogs, publish: Publish, origin: Sequence[str] = ()
) -> DataFrame:
    """Write the detail table sorted by year, entity name and calendar month.

    Any lineage columns listed in `origin` come first.

    A global sort scans its input twice, first to sample the range boundaries. The text is therefore
    parsed once into a compact table of codes, and labels that need no join are added after the sort.
    """
    post_sort_lookups = [
        code_column
        for code_column, (catalog, label_column) in LOOKUPS.items()
        if catalogs[catalog].short_list is not None
        and label_column not in _DETAIL_ORDER
    ]
    pre_sort_lookups = [
        code_column for code_column in LOOKUPS if code_column not in post_sort_lookups
    ]
    with stored_meanwhile(
        clean_stays(records).select(*origin, *_UNCODED_COLUMNS, *LOOKUPS)
    ) as stays:
        # The file row index lets range partitioning split a skewed month, even if its rows are
        # identical. Unlike a random salt, it is deterministic across task retries.
        indexed = stays.selectExpr("*", "_metadata.row_index AS _place")
        sort_keys = [*_DETAIL_ORDER, "_place"]
        # Without an explicit partition count, Spark would coalesce partitions that compress well.
        num_partitions = max(stays.rdd.getNumPartitions(), _MIN_RANGE_PARTITIONS)
        partitioned = label_stays(
            indexed, catalogs, pre_sort_lookups
        ).repartitionByRange(num_partitions, *sort_keys)
        labelled = label_stays(
            partitioned.sortWithinPartitions(*sort_keys), catalogs, post_sort_lookups
        )
        return publish(labelled.select(*origin, *DETAIL_COLUMNS), DETAIL)


def write_discharges(
    records: DataFrame, catalogs: Catalogs, publish: Publish, origin: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Write the detail table and the counts derived from it, and return both keyed by name."""
    detail = write_discharge_detail(records, catalogs, publish, origin)
    return {DETAIL: detail, COUNTS: publish(count_stays(detail), COUNTS)}


def discharge_detail(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one typed, labelled row per circulatory hospital stay."""
    return write_discharge_detail(
        read_table(spark, tables_dir, "discharges"),
        load_catalogs(spark, tables_dir, *CATALOGS),
        make_publisher(output_dir or new_scratch_path(spark, "discharges")),
    )


def discharge_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish circulatory stays with their counts by entity, year, sex and age band."""
    return write_discharges(
        read_table(spark, tables_dir, "discharges"),
        load_catalogs(spark, tables_dir, *CATALOGS),
        make_publisher(output_dir or new_scratch_path(spark, "discharges")),
    )[COUNTS]
