"""Run the three silver jobs from raw bronze files, or build bronze and silver end to end."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalake.domain import CIRCULATORY_PREFIX
from vitalake.functions.codes import first_matching_condition
from vitalake.functions.sqltext import to_sql_literals
from vitalake.operators.lookup import filter_by_values
from vitalake.operators.reshape import union_by_name
from vitalake.plans import discharges, mortality, population
from vitalake.plans.landing import BRONZE, land_downloads
from vitalake.plans.silver import DATASETS, JOBS, WrittenDataset, build_silver
from vitalake.sources import schemas
from vitalake.sources.bronze import (
    DISCHARGES,
    KIND_RULES,
    MORTALITY,
    OTHER,
    POPULATION,
    detect_layouts,
    read_records,
    with_separator,
    with_snapshot_metadata,
)
from vitalake.sources.catalogs import Catalogs, load_catalogs
from vitalake.sources.folders import (
    assign_header_line_numbers,
    scan_lines,
    list_scanned_files,
)
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import Publish, make_publisher
from vitalake.storage.workspace import checkpointed, new_scratch_path

logger = logging.getLogger(__name__)

SILVER = "silver"
REJECTED_FILES = "rejected_files"

# Input schema of each job, limited to its required columns.
_JOB_SCHEMAS = {
    kind: StructType([schema[name] for name in required_columns])
    for kind, schema, required_columns in (
        (MORTALITY, schemas.DEATHS, mortality.REQUIRED_COLUMNS),
        (POPULATION, schemas.POPULATION, population.REQUIRED_COLUMNS),
        (DISCHARGES, schemas.DISCHARGE_FILE, discharges.REQUIRED_COLUMNS),
    )
}

# The entity column of each dataset that is broken down by age band.
_BANDED_DATASETS = {
    mortality.COUNTS: "ent_resid",
    population.BY_AGE_BAND: "clave_ent",
    discharges.COUNTS: "id_estado",
}


def filter_latest_snapshots(lines: DataFrame, kind: str) -> DataFrame:
    """Return the lines of each source's latest snapshot of the given kind.

    Snapshots are selected by file name alone, so there is no fallback to an older snapshot if the
    latest is invalid, and the scan can skip the row groups of older snapshots.
    """
    matching_lines = lines.filter(KIND_RULES[kind])
    latest_files = with_snapshot_metadata(
        matching_lines.select("file_name").distinct()
    ).filter("is_newest")
    return filter_by_values(matching_lines, "file_name", latest_files)


def select_input_files(
    lines: DataFrame, kinds: Sequence[str], publish: Publish
) -> DataFrame:
    """Return the layouts of all files of the given kinds and publish a report of invalid headers."""
    layouts = detect_layouts(
        lines.filter(" OR ".join(KIND_RULES[kind] for kind in kinds))
    )
    layouts = layouts.withColumn("kind", first_matching_condition(KIND_RULES))
    files = checkpointed(layouts.filter(f"kind IN ({to_sql_literals(kinds)})"))
    rejected = files.filter("status != 'ok'").selectExpr(
        "file_name", "kind", "status AS reason"
    )
    publish(
        rejected, f"{REJECTED_FILES}_{kinds[0]}" if len(kinds) == 1 else REJECTED_FILES
    )
    return files


def get_valid_layouts(files: DataFrame, kind: str) -> DataFrame:
    """Return the layouts of the valid `files` of the given kind.

    Only hospital files vary in their separator; the others are always read as comma-separated.
    """
    valid_layouts = files.filter(f"kind = '{kind}' AND status = 'ok'")
    return valid_layouts if kind == DISCHARGES else with_separator(valid_layouts, ",")


def read_job_records(lines: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """Read a job's required columns, plus `file_name`, from the selected `files`.

    A line that lacks the circulatory ICD-10 prefix cannot be a circulatory death or stay, whatever
    its layout. Prefiltering on the prefix avoids the cost of splitting most lines.
    """
    matching_lines = lines.filter(KIND_RULES[kind])
    if kind != POPULATION:
        matching_lines = matching_lines.filter(
            f"contains(raw_line, binary('{CIRCULATORY_PREFIX}'))"
        )
    return read_records(
        matching_lines, get_valid_layouts(files, kind), _JOB_SCHEMAS[kind]
    )


def build_from_folder(
    spark: SparkSession,
    bronze_dir: str,
    catalogs: Catalogs,
    output_dir: str,
    *,
    resume: bool = False,
    allow_missing: bool = False,
) -> dict[str, WrittenDataset]:
    """Write all six datasets from a folder of bronze files; see `build_silver`.

    The latest files are read in place, once for their layouts and once for their records.
    If a job has no input files, `FileNotFoundError` is raised before any dataset is written.
    With `allow_missing`, that job's datasets are written empty instead.
    """
    all_lines = scan_lines(spark, bronze_dir)
    all_files = with_snapshot_metadata(list_scanned_files(all_lines))
    latest_files = checkpointed(all_files.filter(f"is_newest AND kind != '{OTHER}'"))
    # Safe to collect: listing the folder has already loaded these file names on the driver.
    kind_by_file_name = dict(latest_files.select("file_name", "kind").collect())
    if missing_kinds := JOBS.keys() - kind_by_file_name.values():
        message = f"{bronze_dir} has no file for these jobs: {', '.join(sorted(missing_kinds))}"
        if not allow_missing:
            raise FileNotFoundError(message)
        logger.warning(message)

    lines = all_lines.filter(
        f"file_name IN ({to_sql_literals(kind_by_file_name or [None])})"
    )
    files = select_input_files(
        assign_header_line_numbers(lines, latest_files),
        list(JOBS),
        make_publisher(output_dir),
    )
    return build_silver(
        spark,
        lambda kind: read_job_records(lines, files, kind),
        catalogs,
        output_dir,
        resume=resume,
    )


def mortality_from_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish circulatory deaths and their counts from each source's latest raw file."""
    publish = make_publisher(output_dir or new_scratch_path(spark, "mortality"))
    catalogs = load_catalogs(spark, tables_dir, *mortality.CATALOGS)
    lines = filter_latest_snapshots(
        read_table(spark, tables_dir, "bronze_lines"), MORTALITY
    )
    records = read_job_records(
        lines, select_input_files(lines, [MORTALITY], publish), MORTALITY
    )
    return mortality.write_mortality(records, catalogs, publish, ["file_name"])[
        mortality.DETAIL
    ]


def population_from_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish population totals and age bands from each source's latest raw file."""
    publish = make_publisher(output_dir or new_scratch_path(spark, "population"))
    catalogs = load_catalogs(spark, tables_dir, *population.CATALOGS)
    lines = filter_latest_snapshots(
        read_table(spark, tables_dir, "bronze_lines"), POPULATION
    )
    records = read_job_records(
        lines, select_input_files(lines, [POPULATION], publish), POPULATION
    )
    return population.write_population(records, catalogs, publish)[
        population.BY_AGE_BAND
    ]


def discharges_from_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish circulatory stays and their counts from each source's latest raw file.

    Raises `FileNotFoundError` if there are no discharge files, leaving the published stays and
    counts unchanged.
    """
    publish = make_publisher(output_dir or new_scratch_path(spark, "discharges"))
    catalogs = load_catalogs(spark, tables_dir, *discharges.CATALOGS)
    lines = filter_latest_snapshots(
        read_table(spark, tables_dir, "bronze_lines"), DISCHARGES
    )
    files = select_input_files(lines, [DISCHARGES], publish)
    if files.isEmpty():
        raise FileNotFoundError(
            f"No bronze file in {tables_dir} has 'egreso' in its name"
        )
    records = read_job_records(lines, files, DISCHARGES)
    return discharges.write_discharges(records, catalogs, publish, ["file_name"])[
        discharges.DETAIL
    ]


def discharge_files_union(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all discharge files, including older snapshots, by column name with string values."""
    publish = make_publisher(output_dir or new_scratch_path(spark, "discharge-files"))
    lines = read_table(spark, tables_dir, "bronze_lines").filter(KIND_RULES[DISCHARGES])
    files = select_input_files(lines, [DISCHARGES], publish)
    return read_records(
        lines, get_valid_layouts(files, DISCHARGES), schemas.DISCHARGE_FILE
    )


def downloads_to_silver(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the downloads, publish all six datasets and return the union of the age-banded ones."""
    output_dir = output_dir or new_scratch_path(spark, "lake")
    catalogs = load_catalogs(spark, tables_dir)
    land_downloads(read_table(spark, tables_dir, "downloads"), output_dir)
    bronze_dir = f"{output_dir}/{BRONZE}"
    silver_dir = f"{output_dir}/{SILVER}"
    written_datasets = build_from_folder(
        spark, bronze_dir, catalogs, silver_dir, allow_missing=True
    )
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS dataset",
            f"{_BANDED_DATASETS[name]} AS entidad",
            f"{DATASETS[name].year} AS anio",
            "sexo",
            "rango_edad",
            f"{DATASETS[name].amount} AS total",
        )
        for name, (_, df) in written_datasets.items()
        if name in _BANDED_DATASETS
    )
