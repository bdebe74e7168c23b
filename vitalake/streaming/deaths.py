"""Compute monthly death rates from a stream of death certificates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.functions.codes import UNKNOWN_YEAR
from vitalake.functions.numbers import rate_per_100k
from vitalake.operators.reshape import aggregate_by
from vitalake.plans.mortality import clean_deaths
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import overwrite_dataset
from vitalake.storage.versions import VersionedTables
from vitalake.storage.workspace import new_scratch_path
from vitalake.streaming.replay import replay
from vitalake.streaming.runtime import start_snapshot_query

MONTHLY_DEATH_RATES = "monthly_death_rates"
YEARLY_POPULATION = "yearly_people"


def materialize_yearly_population(
    population_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write population (`people`) per entity and year to `output_dir` for reuse across batches."""
    yearly_df = aggregate_by(
        population_df, ["clave_ent", "ano"], people="sum(pob_total)"
    )
    renamed_df = yearly_df.toDF("ent_resid", "anio_ocur", "people")
    return overwrite_dataset(renamed_df, f"{output_dir}/{YEARLY_POPULATION}")


def start_monthly_death_rates(
    certificates: DataFrame,
    people: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains circulatory death counts and rates per entity and month.

    `people` is the output of `materialize_yearly_population`. Certificates can arrive years late,
    so there is no watermark. State is one row per entity and month, regardless of input volume.
    """
    deaths_df = clean_deaths(certificates).filter("fecha_ocurr IS NOT NULL")
    monthly_counts_df = aggregate_by(
        deaths_df.withColumn("month_start", F.trunc("fecha_ocurr", "month")),
        ["ent_resid", "anio_ocur", "month_start"],
        deaths="count(*)",
        late_deaths=f"count_if(anio_regis > anio_ocur AND anio_regis != {UNKNOWN_YEAR})",
    )

    def with_rates(counts_df: DataFrame) -> DataFrame:
        joined_df = counts_df.join(people, ["ent_resid", "anio_ocur"], "left").drop(
            "anio_ocur"
        )
        return joined_df.withColumn("rate", rate_per_100k("deaths", "people"))

    return start_snapshot_query(
        monthly_counts_df, output_dir, MONTHLY_DEATH_RATES, interval, with_rates
    )


def stream_monthly_death_rates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored certificates into monthly death rates; late data updates past months."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    population_df = materialize_yearly_population(
        read_table(spark, tables_dir, "population"), output_dir
    )
    start_query = partial(start_monthly_death_rates, people=population_df)
    replay(spark, tables_dir, ["deaths"], start_query, output_dir)
    return VersionedTables(spark, output_dir).read(MONTHLY_DEATH_RATES)
