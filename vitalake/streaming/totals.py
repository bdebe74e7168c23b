"""Persistent running totals, updated exactly once per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.reshape import aggregate_by
from vitalake.storage.versions import VersionedTables


class RunningTotals:
    """Totals per key, versioned by the ID of the last applied batch."""

    def __init__(
        self, spark: SparkSession, output_dir: str, table_name: str, keys: Sequence[str]
    ):
        self._store = VersionedTables(spark, output_dir)
        self._name = table_name
        self._keys = keys

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add the signed deltas in non-key columns and drop groups whose totals are all zero.

        A batch committed just before the query stopped is replayed on restart. It is written to
        the noop sink, because Spark must fully consume the batch to update the state store.
        """
        last_batch_id = self._store.version()
        if last_batch_id is not None and last_batch_id >= batch_id:
            deltas_df.write.format("noop").mode("overwrite").save()
            return
        value_columns = [name for name in deltas_df.columns if name not in self._keys]
        previous_df = self._store.read(self._name)
        combined_df = (
            deltas_df if previous_df is None else deltas_df.unionByName(previous_df)
        )
        totals_df = aggregate_by(
            combined_df, self._keys, **{name: f"sum({name})" for name in value_columns}
        )
        nonzero_df = totals_df.filter(
            " OR ".join(f"{name} != 0" for name in value_columns)
        )
        self._store.commit({self._name: nonzero_df}, batch_id)
