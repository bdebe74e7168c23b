"""Incrementally refresh the clean discharge datasets by overwriting whole source partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import STRATUM_COLUMNS
from vitalake.operators.lookup import lookup_join, filter_by_values
from vitalake.operators.reshape import aggregate_by
from vitalake.plans.discharges import (
    COUNTS,
    DETAIL,
    DETAIL_COLUMNS,
    clean_stays,
    label_stays,
)
from vitalake.sources.catalogs import Catalogs, load_catalogs
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import (
    truncate_partitions,
    read_partitions,
    overwrite_partitions,
)
from vitalake.storage.versions import VersionedTables
from vitalake.storage.workspace import checkpointed, new_scratch_path

SOURCES_TABLE = "sources"

_SNAPSHOT_KEY = ["source_name", "snapshot_date"]
_SNAPSHOT_KEY_SCHEMA = "source_name string, snapshot_date date"
_SCHEMAS = {
    DETAIL: ", ".join(
        [_SNAPSHOT_KEY_SCHEMA, "line_no bigint", *map(" ".join, DETAIL_COLUMNS.items())]
    ),
    COUNTS: f"{_SNAPSHOT_KEY_SCHEMA}, entidad int, anio int, sexo string, rango_edad string, "
    "total_egresos bigint",
}


class DischargeSources:
    """Patient-level rows and counts partitioned by source, with a ledger of the current snapshots.

    The ledger is committed last, so an interrupted refresh can safely be rerun.
    """

    def __init__(self, spark: SparkSession, output_dir: str, catalogs: Catalogs):
        self._spark = spark
        self._output_dir = output_dir
        self._catalogs = catalogs
        self._ledger = VersionedTables(spark, f"{output_dir}/ledger")

    def is_loaded(self) -> bool:
        """Check whether the initial load has completed."""
        return self._ledger.version() is not None

    def load(self, records: DataFrame) -> None:
        """Run a full load of both datasets."""
        self._write(DETAIL, self._clean(records), keep_others=False)
        self._write(COUNTS, _count_discharges(self._stored(DETAIL)), keep_others=False)
        self._ledger.commit(
            {
                SOURCES_TABLE: _get_latest_snapshots(records).withColumn(
                    "action", F.lit("kept")
                )
            }
        )

    def refresh(self, reloads: DataFrame) -> None:
        """Add new sources and replace those that have a newer snapshot in `reloads`."""
        current_sources = self._ledger.read(SOURCES_TABLE)
        current_dates = current_sources.selectExpr(
            "source_name", "snapshot_date AS held"
        )
        changes = checkpointed(
            _get_latest_snapshots(reloads)
            .join(current_dates, "source_name", "left")
            .filter("held IS NULL OR snapshot_date > held")
            .selectExpr(
                *_SNAPSHOT_KEY, "if(held IS NULL, 'added', 'replaced') AS action"
            )
        )
        if changes.isEmpty():
            return
        stays = self._clean(lookup_join(reloads, changes, _SNAPSHOT_KEY, "semi"))
        self._write(DETAIL, stays)
        self._empty_outdated(changes, stays)
        refreshed = filter_by_values(self._stored(DETAIL), "source_name", changes)
        self._write(COUNTS, _count_discharges(refreshed))
        unchanged = current_sources.join(changes, "source_name", "anti")
        self._ledger.commit({SOURCES_TABLE: unchanged.unionByName(changes)})

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset's current rows, with the last `action` applied to their source."""
        actions = self._ledger.read(SOURCES_TABLE).drop("snapshot_date")
        return lookup_join(self._stored(dataset), actions, ["source_name"])

    def _empty_outdated(self, changes: DataFrame, stays: DataFrame) -> None:
        """Truncate stale partitions whose new snapshot had no valid stays to overwrite them."""
        written = _get_latest_snapshots(
            filter_by_values(self._stored(DETAIL), "source_name", changes)
        )
        # Collects at most one name per partition, and Spark already lists those on the driver.
        stale_sources = {
            row.source_name
            for row in changes.join(written, _SNAPSHOT_KEY, "anti").collect()
        }
        if stale_sources:
            for dataset, schema_df in (
                (DETAIL, stays),
                (COUNTS, _count_discharges(stays)),
            ):
                truncate_partitions(
                    schema_df,
                    f"{self._output_dir}/{dataset}",
                    "source_name",
                    stale_sources,
                )

    def _clean(self, records: DataFrame) -> DataFrame:
        stays = label_stays(clean_stays(records), self._catalogs)
        return stays.select(*_SNAPSHOT_KEY, "line_no", *DETAIL_COLUMNS)

    def _write(self, dataset: str, df: DataFrame, keep_others: bool = True) -> None:
        path = f"{self._output_dir}/{dataset}"
        split_by = "line_no" if dataset == DETAIL else None
        overwrite_partitions(df, path, "source_name", keep_others, split_by)

    def _stored(self, dataset: str) -> DataFrame:
        path = f"{self._output_dir}/{dataset}"
        return read_partitions(self._spark, path, _SCHEMAS[dataset], "source_name")


def discharge_source_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish stays and counts by source, then replace the sources that were reloaded.

    If the datasets already exist in `output_dir`, the initial load is skipped.
    """
    output_dir = output_dir or new_scratch_path(spark, "discharge-sources")
    sources = DischargeSources(spark, output_dir, load_catalogs(spark, tables_dir))
    if not sources.is_loaded():
        sources.load(read_table(spark, tables_dir, "discharges"))
    sources.refresh(read_table(spark, tables_dir, "discharge_reloads"))
    return sources.read(COUNTS).select(
        *_SNAPSHOT_KEY, "action", *STRATUM_COLUMNS, "total_egresos"
    )


def _get_latest_snapshots(records: DataFrame) -> DataFrame:
    return aggregate_by(records, ["source_name"], snapshot_date="max(snapshot_date)")


def _count_discharges(detail: DataFrame) -> DataFrame:
    return aggregate_by(
        detail, [*_SNAPSHOT_KEY, *STRATUM_COLUMNS], total_egresos="count(*)"
    )
