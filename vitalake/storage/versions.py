"""Versioned tables with atomic commits, so that readers never see a partial write."""

from collections import deque
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vitalake.storage.datasets import list_partition_folders, overwrite_partitions
from vitalake.storage.files import create_marker, list_names, delete_owned_path

_MAX_RETAINED_VERSIONS = 3


class VersionedTables:
    """Small tables committed together. Each version has a folder and a commit marker.

    A failure before the marker is written leaves the previous version current. An instance retains
    only the last few versions that it wrote, so a long-running stream doesn't fill the disk.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._own_versions: deque[int] = deque()

    def version(self) -> int | None:
        """Return the latest committed version, or None before the first commit."""
        return max(_list_committed_versions(self._spark, self._folder), default=None)

    def read(self, table_name: str) -> DataFrame | None:
        """Read a table at the latest committed version, or return None before the first commit."""
        version = self.version()
        if version is None:
            return None
        return self._spark.read.parquet(f"{self._folder}/v{version}/{table_name}")

    def commit(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Write the tables and commit them atomically as `version` (by default the next one)."""
        current_version = self.version()
        next_version = 0 if current_version is None else current_version + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(
                f"Version {version} isn't newer than version {current_version}"
            )
        for table_name, df in tables.items():
            df.write.mode("overwrite").parquet(
                f"{self._folder}/v{version}/{table_name}"
            )
        create_marker(self._spark, f"{self._folder}/_committed/{version}")

        self._own_versions.append(version)
        if len(self._own_versions) > _MAX_RETAINED_VERSIONS:
            expired_version = self._own_versions.popleft()
            delete_owned_path(
                self._spark, f"{self._folder}/_committed/{expired_version}"
            )
            delete_owned_path(self._spark, f"{self._folder}/v{expired_version}")


class VersionedPartitions:
    """A large table, partitioned by a non-null string column and updated by partition.

    Each version contains only the partitions that it replaces, and becomes visible once its commit
    marker exists. Committed data is never modified, so a failed write leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, column: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._column = column

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(_list_committed_versions(self._spark, self._folder))

    def folders(self) -> dict[str, str]:
        """Map each partition value to its current folder. Superseded folders can be expired."""
        return {
            value: folder
            for version in _list_committed_versions(self._spark, self._folder)
            for value, folder in list_partition_folders(
                self._spark, f"{self._folder}/version={version}", self._column
            ).items()
        }

    def read(self) -> DataFrame:
        """Read the current version of each partition, without listing superseded files."""
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return (
            reader.parquet(*self.folders().values())
            .drop("version")
            .fillna("", [self._column])
        )

    def commit(self, rows: DataFrame, split_by: str | None = None) -> None:
        """Atomically replace the partitions present in `rows`; see `overwrite_partitions`."""
        version = (
            max(_list_committed_versions(self._spark, self._folder), default=-1) + 1
        )
        path = f"{self._folder}/version={version}"
        overwrite_partitions(
            rows, path, self._column, keep_others=False, split_by=split_by
        )
        create_marker(self._spark, f"{self._folder}/_committed/{version}")


def _list_committed_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name)
        for name in list_names(spark, f"{folder}/_committed")
        if name.isdigit()
    )
