"""Exports and published tables for consumers outside the data team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import (
    FIRST_YEAR,
    MAX_ENTITY_CODE,
    LAST_YEAR,
    MEN,
    STRATUM_COLUMNS,
    UNKNOWN_SEX,
    WOMEN,
)
from vitalake.functions.ages import AGE_BANDS
from vitalake.functions.codes import cause_category
from vitalake.functions.sqltext import literal, to_sql_literals
from vitalake.indicators.strata import DEATH_NAMES
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.operators.suppression import TableLayout, suppress_small_cells
from vitalake.plans.discharges import label_stays, read_stays
from vitalake.plans.mortality import (
    filter_period_with_age_band,
    clean_deaths,
    read_deaths,
)
from vitalake.sources.catalogs import ENTITIES, load_catalog, load_catalogs
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import make_publisher
from vitalake.storage.workspace import checkpointed, new_scratch_path

WIDE_EXPORT_TABLE = "age_band_wide"
PROTECTED_DEATHS_TABLE = "protected_municipal_deaths"
MICRODATA_TABLE = "stay_microdata"

# Export column name for each age band, from age_0_4 to age_85_up, and for the null band.
_BAND_COLUMNS = {
    band: "age_" + band.replace("-", "_").replace("+", "_up") for band in AGE_BANDS
} | {None: "age_unknown"}

# Each column's role in cell suppression, and the protected table's aggregation level names.
_PUBLIC_ROLES = {
    "anio_ocur": "edition",
    "ent_resid": "region",
    "mun_resid": "place",
    "sexo": "group",
    "rango_edad": "item",
}
_PUBLIC_LAYOUT = TableLayout(groups=(MEN, WOMEN, UNKNOWN_SEX), items=(*AGE_BANDS, None))
_PUBLIC_LEVELS = [
    area + breakdown
    for area in ("nation", "entity", "municipality")
    for breakdown in ("", "_sex", "_sex_age")
]

# Patient quasi-identifiers, each mapped to the lowest release level at which it is suppressed.
_SUPPRESSION_LEVELS = {"sexo": 4, "rango_edad": 4, "anio": 3, "entidad": 2, "mes": 1}


def age_band_wide_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export death and discharge counts as CSV, pivoted on age band, partitioned by dataset and year."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    catalogs = load_catalogs(spark, tables_dir, ENTITIES, "sexo")
    deaths = filter_period_with_age_band(
        read_deaths(spark, tables_dir)
    ).withColumnsRenamed(DEATH_NAMES)
    stays = label_stays(read_stays(spark, tables_dir), catalogs, ["sexo"])
    records = deaths.selectExpr("'deaths' AS dataset", *STRATUM_COLUMNS).unionByName(
        stays.selectExpr("'discharges' AS dataset", *STRATUM_COLUMNS)
    )
    band_aggs = {
        column: f"sum(if(rango_edad <=> {literal(band)}, cases, 0))"
        for band, column in _BAND_COLUMNS.items()
    }
    counts = aggregate_by(records, records.columns, cases="count(*)")
    pivoted = aggregate_by(
        counts, ["dataset", "entidad", "anio", "sexo"], **band_aggs, total="sum(cases)"
    )
    labeled = catalogs[ENTITIES].label(pivoted, "entidad", "nombre_entidad")
    table = checkpointed(
        labeled.select(
            "dataset", "entidad", "nombre_entidad", "anio", "sexo", *band_aggs, "total"
        )
    )
    (
        table.repartition("dataset", "anio")
        .write.partitionBy("dataset", "anio")
        .option("partitionOverwriteMode", "static")
        .csv(
            f"{output_dir}/{WIDE_EXPORT_TABLE}",
            mode="overwrite",
            header=True,
            encoding="UTF-8",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
    return table


def protected_public_tables(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    threshold: int = 5,
) -> DataFrame:
    """Publish municipal circulatory death counts and subtotals with small-cell suppression.

    Each year has a total, and counts by sex and by sex and age band, for the nation, each entity
    and each municipality that appears on any certificate. Every cell is included, and `level`
    distinguishes subtotal nulls from unknown values. Small counts are neither shown nor derivable
    from this table alone; the guarantee does not cover differencing against other breakdowns of
    the same deaths.
    """
    publish = make_publisher(output_dir or new_scratch_path(spark, "public-tables"))
    certificates = read_table(spark, tables_dir, "deaths")
    cells = aggregate_by(
        filter_period_with_age_band(clean_deaths(certificates)),
        _PUBLIC_ROLES,
        n="count(*)",
    )
    zero_filled_cells = cells.unionByName(
        _build_zero_count_cells(certificates)
    ).withColumnsRenamed(_PUBLIC_ROLES)
    protected_cells = suppress_small_cells(zero_filled_cells, _PUBLIC_LAYOUT, threshold)
    labeled = load_catalog(spark, tables_dir, ENTITIES).label(
        protected_cells, "region", "nombre_entidad"
    )
    public_table = labeled.selectExpr(
        f"array({to_sql_literals(_PUBLIC_LEVELS)})[3 * area_depth + cell_depth] AS level",
        *(f"{role} AS {name}" for name, role in _PUBLIC_ROLES.items()),
        "nombre_entidad",
        "n AS deaths",
        "suppressed",
    )
    return publish(public_table, PROTECTED_DEATHS_TABLE)


def stay_microdata_release(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    threshold: int = 5,
) -> DataFrame:
    """Publish circulatory stays for researchers, suppressing quasi-identifiers for k-anonymity.

    Rows in groups smaller than `threshold` have their month suppressed (level 1), then entity (2),
    then year (3), and finally sex and age band (4). Levels are assigned using pre-aggregated counts
    of each quasi-identifier combination.
    """
    publish = make_publisher(output_dir or new_scratch_path(spark, "microdata"))
    catalogs = load_catalogs(spark, tables_dir, "sexo", "mot_egreso")
    stays = label_stays(read_stays(spark, tables_dir), catalogs, ["sexo", "motegre"])
    stays = stays.withColumn("mes", F.month("egreso"))
    max_level = max(_SUPPRESSION_LEVELS.values())
    counts = aggregate_by(
        stays, _SUPPRESSION_LEVELS, stays="count(*)", level=str(max_level)
    )
    for level in range(max_level):
        unsuppressed_cols = ", ".join(
            name for name, min_level in _SUPPRESSION_LEVELS.items() if level < min_level
        )
        group_size_sql = f"sum(if(level < {level}, 0, stays)) OVER (PARTITION BY {unsuppressed_cols})"
        level_sql = f"if({group_size_sql} >= {threshold}, least(level, {level}), level)"
        counts = counts.withColumn("level", F.expr(level_sql))

    quasi_identifiers = F.struct(*_SUPPRESSION_LEVELS).alias("profile")
    level_lookup = checkpointed(counts.select(quasi_identifiers, "level"))
    microdata = lookup_join(
        stays.select("*", quasi_identifiers), level_lookup, ["profile"]
    ).select(
        "level",
        *(
            F.expr(f"if(level < {min_level}, {name}, NULL) AS {name}")
            for name, min_level in _SUPPRESSION_LEVELS.items()
        ),
        cause_category("afecprin").alias("category"),
        "dias_esta",
        "motivo_egreso",
    )
    return publish(microdata, MICRODATA_TABLE)


def _build_zero_count_cells(certificates: DataFrame) -> DataFrame:
    """Return one zero-count cell for each year and municipality of residence."""
    municipalities = certificates.filter(f"ent_resid <= {MAX_ENTITY_CODE}").select(
        "ent_resid", "mun_resid"
    )
    return municipalities.distinct().selectExpr(
        "*",
        f"explode(sequence({FIRST_YEAR}, {LAST_YEAR})) AS anio_ocur",
        f"{literal(MEN)} AS sexo",
        "string(NULL) AS rango_edad",
        "0L AS n",
    )
