"""Incrementally update published death counts with late-arriving registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.reshape import aggregate_by
from vitalake.plans.mortality import COUNTS, filter_period_with_age_band, clean_deaths
from vitalake.sources.tables import read_table
from vitalake.storage.versions import VersionedTables
from vitalake.storage.workspace import new_scratch_path

APPLIED_BATCHES_TABLE = "applied_batches"
INITIAL_LOAD_END_YEAR = 2020

_STRATUM_COLUMNS = ["ent_resid", "anio_ocur", "sexo", "rango_edad"]


def initialize_counts(certificates: DataFrame, store: VersionedTables) -> None:
    """Build the stored counts from an initial load, replacing any existing counts."""
    counts = aggregate_by(
        filter_period_with_age_band(clean_deaths(certificates)),
        _STRATUM_COLUMNS,
        first_count="count(*)",
        added_count="bigint(0)",
        batch_count="0",
        total_muertes="count(*)",
    )
    store.commit(
        {
            COUNTS: counts,
            APPLIED_BATCHES_TABLE: certificates.select("anio_regis").distinct(),
        }
    )


def merge_batches(certificates: DataFrame, store: VersionedTables) -> None:
    """Merge complete batches (all certificates of one `anio_regis`) into the stored counts.

    The counts and the list of applied batches are committed atomically, so the merge is
    idempotent: a batch that is redelivered, for example after a failure, is skipped.
    """
    applied = store.read(APPLIED_BATCHES_TABLE)
    deaths = filter_period_with_age_band(clean_deaths(certificates))
    batch_counts = aggregate_by(
        deaths, [*_STRATUM_COLUMNS, "anio_regis"], deaths="count(*)"
    )
    unapplied = batch_counts.join(
        applied.toDF("applied"), F.expr("anio_regis <=> applied"), "anti"
    )
    increments = unapplied.selectExpr(
        *_STRATUM_COLUMNS,
        "0 AS first_count",
        "deaths AS added_count",
        "1 AS batch_count",
        "deaths AS total_muertes",
    )
    counts = aggregate_by(
        store.read(COUNTS).unionByName(increments),
        _STRATUM_COLUMNS,
        first_count="sum(first_count)",
        added_count="sum(added_count)",
        batch_count="int(sum(batch_count))",
        total_muertes="sum(total_muertes)",
    )
    batches = applied.union(certificates.select("anio_regis")).distinct()
    store.commit({COUNTS: counts, APPLIED_BATCHES_TABLE: batches})


def mortality_late_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the counts of deaths registered by 2020, then merge in all later registrations.

    If the counts already exist in `output_dir`, only unapplied batches are merged.
    """
    store = VersionedTables(spark, output_dir or new_scratch_path(spark, "late-deaths"))
    certificates = read_table(spark, tables_dir, "deaths")
    in_initial_load = f"anio_regis <= {INITIAL_LOAD_END_YEAR}"
    if store.version() is None:
        initialize_counts(certificates.filter(in_initial_load), store)
    merge_batches(
        certificates.filter(f"anio_regis IS NULL OR NOT {in_initial_load}"), store
    )
    return store.read(COUNTS)
