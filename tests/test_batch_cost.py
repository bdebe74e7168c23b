"""Tests that shuffle volume per micro-batch does not grow with the stream's history."""

import os
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.event_log import measure_shuffle_rows
from tests.samples import make_arrow_table, download, stay
from vitalake.sources.catalogs import load_catalogs
from vitalake.sources.schemas import STREAMED_TABLES
from vitalake.streaming.corrections import start_current_counts
from vitalake.streaming.downloads import start_landing
from vitalake.streaming.runtime import read_inbox

NUM_BATCHES = 10
SOURCES = [f"egresos_{index}" for index in range(1100)]


def make_batch_inputs(batch_id):
    """Build a micro-batch with one new discharge and one daily download per source."""
    return {
        "discharges": [
            stay(source_name=source, id=str(batch_id)) for source in SOURCES
        ],
        "discharge_reloads": [],
        "downloads": [
            download(
                batch_id * len(SOURCES) + index,
                b"ID",
                source,
                "a.csv",
                hour=24 * batch_id,
            )
            for index, source in enumerate(SOURCES)
        ],
    }


def run_streams(spark, folder, tables_dir):
    def read_stream(table):
        return read_inbox(
            spark, f"{folder}/{table}", STREAMED_TABLES[table], files_per_batch=1
        )

    catalogs = load_catalogs(spark, tables_dir, "sexo")
    spark.sparkContext.setLocalProperty("stream", "counts")
    discharge_streams = read_stream("discharges"), read_stream("discharge_reloads")
    start_current_counts(
        *discharge_streams, catalogs, f"{folder}/counts"
    ).awaitTermination()
    spark.sparkContext.setLocalProperty("stream", "landing")
    start_landing(read_stream("downloads"), f"{folder}/landing").awaitTermination()


@pytest.fixture(scope="module")
def rows_per_batch(tmp_path_factory, empty_tables):
    folder = tmp_path_factory.mktemp("streams")
    for batch_id in range(NUM_BATCHES):
        for table, rows in make_batch_inputs(batch_id).items():
            path = folder / table / f"{batch_id}.parquet"
            path.parent.mkdir(exist_ok=True)
            pq.write_table(make_arrow_table(table, rows), path)
            os.utime(path, (batch_id + 1, batch_id + 1))

    workload = partial(run_streams, folder=folder, tables_dir=empty_tables)
    totals = Counter()
    for properties, rows in measure_shuffle_rows(
        workload, {"spark.sql.shuffle.partitions": "4"}, folder
    ):
        if batch_id := properties.get("streaming.sql.batchId"):
            totals[properties["stream"], int(batch_id)] += sum(rows)
    return totals


@pytest.mark.parametrize("stream", ["counts", "landing"])
def test_shuffle_volume_is_stable_across_batches(rows_per_batch, stream):
    second_batch_rows = rows_per_batch[stream, 1]
    last_batch_rows = rows_per_batch[stream, NUM_BATCHES - 1]
    assert second_batch_rows >= len(SOURCES)
    assert last_batch_rows == pytest.approx(second_batch_rows, rel=0.05)
