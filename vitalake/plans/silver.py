"""Silver layer orchestration: three independent jobs that write six datasets."""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.reshape import aggregate_by, union_by_name
from vitalake.plans import discharges, mortality, population
from vitalake.session import run_concurrently
from vitalake.sources.bronze import DISCHARGES, MORTALITY, POPULATION
from vitalake.sources.catalogs import Catalogs, load_catalogs
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import Publish, make_publisher
from vitalake.storage.journal import Journal
from vitalake.storage.workspace import new_scratch_path

logger = logging.getLogger(__name__)


class Job(NamedTuple):
    """A job's input table and the function that writes its two datasets."""

    table: str
    write: Callable[..., dict[str, DataFrame]]


class DatasetSpec(NamedTuple):
    """A dataset's job, its year column, and the expression summed for its control total."""

    job: str
    year: str
    amount: str


class WrittenDataset(NamedTuple):
    """A stored dataset and the number of the run that wrote it."""

    run: int
    rows: DataFrame


JOBS = {
    MORTALITY: Job("deaths", mortality.write_mortality),
    POPULATION: Job("population", population.write_population),
    DISCHARGES: Job("discharges", discharges.write_discharges),
}

DATASETS = {
    mortality.DETAIL: DatasetSpec(MORTALITY, "anio_ocur", "1"),
    mortality.COUNTS: DatasetSpec(MORTALITY, "anio_ocur", "total_muertes"),
    population.TOTALS: DatasetSpec(POPULATION, "ano", "pob_total"),
    population.BY_AGE_BAND: DatasetSpec(POPULATION, "ano", "poblacion_total"),
    discharges.DETAIL: DatasetSpec(DISCHARGES, "anio", "1"),
    discharges.COUNTS: DatasetSpec(DISCHARGES, "anio_analisis", "total_egresos"),
}


class BuildFailed(ExceptionGroup):
    """Raised when one or more jobs fail, after all other jobs have written their datasets."""


class BuildStopped(BaseException):
    """Aborts a build immediately, like an interrupt, without counting as a job failure."""


def build_silver(
    spark: SparkSession,
    read_input: Callable[[str], DataFrame],
    catalogs: Catalogs,
    output_dir: str,
    *,
    resume: bool = False,
    stop_after: str | None = None,
) -> dict[str, WrittenDataset]:
    """Run each job on `read_input(job)` and return each dataset with the run that wrote it.

    Jobs start in `JOBS` order and run concurrently. With `resume`, jobs completed by an earlier
    run are skipped. With `stop_after`, jobs run sequentially and the build raises
    `BuildStopped` as soon as that dataset is written.
    """
    journal = Journal(spark, f"{output_dir}/_journal", resume)
    completed_jobs = journal.finished()
    publish = _with_stop_after(stop_after, make_publisher(output_dir))
    written: dict[str, DataFrame] = {}
    failures: dict[str, Exception] = {}

    def run_job(job: str) -> None:
        try:
            written.update(JOBS[job].write(read_input(job), catalogs, publish))
            journal.record(job)
        except Exception as error:
            logger.exception("The %s job failed", job)
            failures[job] = error

    pending_jobs = [job for job in JOBS if job not in completed_jobs]
    if stop_after:
        for job in pending_jobs:
            run_job(job)
    else:
        run_concurrently(spark, *(partial(run_job, job) for job in pending_jobs))
    if failures:
        raise BuildFailed(
            f"Failed jobs: {', '.join(sorted(failures))}", list(failures.values())
        )

    existing = {
        name: WrittenDataset(
            completed_jobs[spec.job], spark.read.parquet(f"{output_dir}/{name}")
        )
        for name, spec in DATASETS.items()
        if spec.job in completed_jobs
    }
    return existing | {
        name: WrittenDataset(journal.run, df) for name, df in written.items()
    }


def build_from_tables(
    spark: SparkSession, tables_dir: str, output_dir: str, **options
) -> dict[str, WrittenDataset]:
    """Run `build_silver` on the stored input tables and catalogs."""
    return build_silver(
        spark,
        lambda job: read_table(spark, tables_dir, JOBS[job].table),
        load_catalogs(spark, tables_dir),
        output_dir,
        **options,
    )


def compute_control_totals(datasets: Mapping[str, WrittenDataset]) -> DataFrame:
    """Compute the row count and total for each written dataset and year."""
    amounts = union_by_name(
        df.selectExpr(
            f"'{name}' AS dataset",
            f"{DATASETS[name].year} AS anio",
            f"bigint({DATASETS[name].amount}) AS amount",
        )
        for name, (_, df) in datasets.items()
    )
    return aggregate_by(
        amounts, ["dataset", "anio"], row_count="count(*)", total="sum(amount)"
    )


def silver_build(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Publish all six datasets and report their control totals by year."""
    output_dir = output_dir or new_scratch_path(spark, "silver")
    return compute_control_totals(
        build_from_tables(spark, tables_dir, output_dir, resume=resume)
    )


def silver_build_resume(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    stop_after: str = population.TOTALS,
) -> DataFrame:
    """Simulate recovery: interrupt a build, resume it, and report which run wrote each dataset."""
    output_dir = output_dir or new_scratch_path(spark, "silver")
    with suppress(BuildStopped):
        build_from_tables(spark, tables_dir, output_dir, stop_after=stop_after)
    datasets = build_from_tables(spark, tables_dir, output_dir, resume=True)
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS dataset",
            f"{run_number} AS written_in_run",
            "count(*) AS row_count",
            f"sum({DATASETS[name].amount}) AS total",
        )
        for name, (run_number, df) in datasets.items()
    )


def _with_stop_after(last_dataset: str | None, publish: Publish) -> Publish:
    def publish_and_maybe_stop(df: DataFrame, name: str) -> DataFrame:
        published = publish(df, name)
        if name == last_dataset:
            raise BuildStopped(f"Stopped after writing {name}")
        return published

    return publish_and_maybe_stop
