"""Rankings and shares of the causes of death and hospitalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import ANY_CAUSE_PREFIX
from vitalake.functions.codes import cause_category
from vitalake.operators.reshape import aggregate_by
from vitalake.plans.discharges import read_stays
from vitalake.plans.mortality import filter_period_with_age_band, read_deaths
from vitalake.sources.catalogs import CAUSES, load_catalog


def leading_causes(spark: SparkSession, tables_dir: str, places: int = 10) -> DataFrame:
    """Rank the leading circulatory causes of death and hospitalization per entity and year.

    Causes with equal counts get the same rank.
    """
    deaths = read_deaths(spark, tables_dir).selectExpr(
        "'deaths' AS dataset",
        "ent_resid AS entidad",
        "anio_ocur AS anio",
        "causa_def AS cause",
    )
    stays = read_stays(spark, tables_dir).selectExpr(
        "'discharges' AS dataset", "entidad", "anio", "afecprin AS cause"
    )
    records = deaths.unionByName(stays).withColumn("category", cause_category("cause"))
    group_cols = ["dataset", "entidad", "anio", "category"]
    rank_partition = "PARTITION BY dataset, entidad, anio"
    top_causes = (
        aggregate_by(records, group_cols, record_count="count(*)")
        .withColumn(
            "share", F.expr(f"record_count / sum(record_count) OVER ({rank_partition})")
        )
        .withColumn(
            "place",
            F.expr(f"rank() OVER ({rank_partition} ORDER BY record_count DESC)"),
        )
        .filter(f"place <= {places}")
    )
    causes = load_catalog(spark, tables_dir, CAUSES)
    labeled = causes.label(top_causes, "category", "nombre")
    return labeled.select(*group_cols, "nombre", "record_count", "place", "share")


def cause_chapter_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each cause chapter's share of all deaths by year, sex and age band."""
    deaths = filter_period_with_age_band(
        read_deaths(spark, tables_dir, ANY_CAUSE_PREFIX)
    )
    causes = load_catalog(spark, tables_dir, CAUSES)
    chapter_counts = aggregate_by(
        causes.classify(deaths, "causa_def", "capitulo"),
        ["anio_ocur", "sexo", "rango_edad", "capitulo"],
        deaths="count(*)",
    )
    share_sql = "deaths / sum(deaths) OVER (PARTITION BY anio_ocur, sexo, rango_edad)"
    return chapter_counts.withColumn("share", F.expr(share_sql))
