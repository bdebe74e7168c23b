"""Tests that streaming output is independent of arrival order and idempotent under batch replay."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import (
    SNAPSHOT_DATE,
    make_arrow_table,
    death,
    download,
    make_input_df,
    projection,
    stay,
)
from vitalake.definitions import load_sql_definitions
from vitalake.incremental.stays import with_origin
from vitalake.plans.discharges import DETAIL
from vitalake.plans.landing import BRONZE, REJECTS
from vitalake.sources.schemas import STREAMED_TABLES
from vitalake.storage.versions import VersionedTables
from vitalake.streaming import corrections, deaths, discharges, downloads
from vitalake.streaming.runtime import CHECKPOINT, read_inbox


class CrashingStream:
    """Runs each micro-batch twice, simulating a crash just before its checkpoint commit."""

    def __init__(self, spark, folder, start, *tables):
        self._spark, self._start = spark, start
        self._inboxes = {table: folder / table for table in tables}
        self._batches = 0
        self.output = folder / "output"
        for inbox in self._inboxes.values():
            inbox.mkdir()

    def deliver(self, **rows_by_table):
        for table, rows in rows_by_table.items():
            pq.write_table(
                make_arrow_table(table, rows),
                self._inboxes[table] / f"{self._batches}.pq",
            )
        self._catch_up()
        commit_files = list(
            (self.output / CHECKPOINT / "commits").glob(f"*{self._batches}*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        self._catch_up()
        self._batches += 1

    def table(self, name):
        return VersionedTables(self._spark, str(self.output)).read(name).collect()

    def _catch_up(self):
        streams = (
            read_inbox(self._spark, str(inbox), STREAMED_TABLES[table])
            for table, inbox in self._inboxes.items()
        )
        self._start(*streams, output_dir=str(self.output)).awaitTermination()


class FakeGroupState:
    """Test double for Spark's per-key GroupState."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


@pytest.fixture
def states_of(spark, catalogs):
    """Return a function that converts records to state rows for the corrections stream."""
    return lambda records: corrections._build_state_rows(
        with_origin(make_input_df(spark, "discharges", records), first_load=True),
        catalogs,
    )


@pytest.fixture
def stream(spark, tmp_path):
    return partial(CrashingStream, spark, tmp_path)


def test_each_line_is_appended_exactly_once(spark, stream, catalogs):
    detail = stream(
        partial(discharges.start_discharge_detail, catalogs=catalogs), "discharges"
    )
    detail.deliver(discharges=[stay(), stay(), stay(afecprin="J18")])
    detail.deliver(
        discharges=[stay(line_no=4, ingre="1900-01-01", egreso="1900-01-02")]
    )
    output_df = spark.read.parquet(str(detail.output / DETAIL))
    assert sorted(row.line_no for row in output_df.collect()) == [1, 2, 4]


def test_redelivered_stays_are_deduplicated_after_restart(stream):
    weekly = stream(discharges.start_weekly_admissions, "discharges")
    monday = date(2020, 2, 24)
    weekly.deliver(discharges=[stay(), stay(), stay(motegre=None)])
    assert_same_rows(weekly.table(discharges.WEEKLY_ADMISSIONS), [(1, monday, 2, 0)])

    weekly.deliver(discharges=[stay(), stay(motegre="5"), stay(ingre="2015-01-05")])
    weekly.deliver(
        discharges=[stay(motegre="5"), stay(motegre="05"), stay(source_name="b")]
    )
    expected = [(1, monday, 5, 2), (1, date(2015, 1, 5), 1, 0)]
    assert_same_rows(weekly.table(discharges.WEEKLY_ADMISSIONS), expected)


def test_corrections_move_stays_between_groups(stream, catalogs):
    start = partial(corrections.start_current_counts, catalogs=catalogs)
    counts = stream(start, "discharges", "discharge_reloads")
    make_reload = partial(stay, snapshot_date=SNAPSHOT_DATE + timedelta(1))

    def get_counts_by_entity():
        return {
            row.entidad: row.total_egresos
            for row in counts.table(corrections.CURRENT_COUNTS)
        }

    counts.deliver(
        discharges=[
            stay(id="1"),
            stay(id="2"),
            stay(id="3", afecprin="J18"),
            stay(id="x"),
        ],
        discharge_reloads=[make_reload(id="4", entidad="3")],
    )
    assert get_counts_by_entity() == {1: 2, 3: 1}

    counts.deliver(
        discharges=[stay(id="4")],
        discharge_reloads=[
            make_reload(id="01", entidad="2"),
            make_reload(id="2", egreso="NULL"),
            make_reload(id="3", entidad="2"),
        ],
    )
    assert get_counts_by_entity() == {2: 2, 3: 1}


def test_malformed_and_duplicate_records_are_counted_at_most_once(stream, catalogs):
    start = partial(corrections.start_current_counts, catalogs=catalogs)
    counts = stream(start, "discharges", "discharge_reloads")
    make_reload = partial(stay, snapshot_date=SNAPSHOT_DATE + timedelta(1))

    # The unparseable values are synthetic.
    records = [stay(id="1", line_no=1)] * 2 + [
        stay(id=" 01 ", entidad="2"),
        stay(id=None),
    ]
    records += [
        stay(id="-1", edad="-1", sexo=None),
        stay(id="", entidad="3"),
        stay(id="0"),
    ]
    records += [
        stay(id="5000", afecprin=None),
        stay(id="9000", ingre="x"),
        stay(source_name=None),
    ]
    counts.deliver(discharges=records, discharge_reloads=[])
    unknown_row = (1, 2020, "DESCONOCIDO", None, 1)
    assert_same_rows(
        counts.table(corrections.CURRENT_COUNTS),
        [
            unknown_row,
            (1, 2020, "HOMBRES", "70-74", 2),
            (2, 2020, "HOMBRES", "70-74", 1),
        ],
    )

    reloads = [make_reload(id="0", afecprin="J18"), make_reload(afecprin=None)]
    counts.deliver(
        discharge_reloads=[*reloads, make_reload(source_name=None, afecprin="")]
    )
    assert_same_rows(counts.table(corrections.CURRENT_COUNTS), [unknown_row])


def test_group_keys_are_parsed_only_for_circulatory_records(states_of):
    state_df = states_of(
        [stay(id="1"), stay(id="2", afecprin="J18"), stay(id="3", afecprin=None)]
    )
    assert_same_rows(
        state_df.select("id", "anio").collect(), [(1, 2020), (2, 0), (3, 0)]
    )


def test_block_update_emits_one_delta_per_changed_group(states_of):
    state = FakeGroupState()

    def apply_batch(records):
        deltas = pd.concat(
            corrections._move((), [states_of(records).toPandas()], state)
        )
        return [
            (row.entidad, row.total_egresos)
            for row in deltas.itertuples()
            if row.entidad
        ]

    records = [
        stay(id=str(n), afecprin="I219" if n < 30 else "J18") for n in range(100)
    ]
    assert apply_batch(records[30:]) == []
    assert apply_batch(records) == [(1, 30)]
    assert apply_batch(records) == []
    assert apply_batch([stay(id="7", line_no=1000, entidad="2")]) == [(1, -1), (2, 1)]


def test_unchanged_block_emits_enough_padding_rows_to_flush_state(states_of):
    state = FakeGroupState()
    batches = [states_of([stay(id=str(n)) for n in range(1600)]).toPandas()]
    list(corrections._move((), batches, state))
    replay_output = pd.concat(corrections._move((), batches, state))
    assert 100 <= len(replay_output) < 200 and not replay_output["total_egresos"].any()


def test_late_arriving_certificate_updates_monthly_rate(spark, stream, tmp_path):
    population_df = make_input_df(spark, "population", [projection(pob_total=50_000)])
    yearly_population = deaths.materialize_yearly_population(
        population_df, str(tmp_path)
    )
    rates = stream(
        partial(deaths.start_monthly_death_rates, people=yearly_population), "deaths"
    )
    rates.deliver(deaths=[death(), death(anio_ocur=2024, anio_regis=9999)])
    rates.deliver(deaths=[death(anio_regis=2025)])
    assert_same_rows(
        rates.table(deaths.MONTHLY_DEATH_RATES),
        [
            (1, date(2020, 3, 1), 2, 1, 50_000, 4.0),
            (1, date(2024, 3, 1), 1, 0, None, None),
        ],
    )


def test_stale_or_invalid_download_does_not_overwrite_latest_file(spark, stream):
    make_download = partial(download, url="https://data.example/a.csv")
    landing = stream(downloads.start_landing, "downloads")
    bronze_file = landing.output / BRONZE / "egresos_a_20260408.csv"

    landing.deliver(downloads=[make_download(1, b"noon", hour=12)])
    landing.deliver(
        downloads=[make_download(2, b"dawn", hour=6), make_download(3, b"", hour=20)]
    )
    assert bronze_file.read_bytes() == b"noon"

    landing.deliver(downloads=[make_download(4, b"dusk", hour=18)])
    assert list(bronze_file.parent.iterdir()) == [bronze_file]
    assert bronze_file.read_bytes() == b"dusk"
    assert spark.read.parquet(str(landing.output / REJECTS)).count() == 1


def test_table_with_many_files_streams_in_place_and_picks_up_new_files(spark, tmp_path):
    table_dir = tmp_path / "discharges.parquet"
    output_dir = tmp_path / "output"
    table_dir.mkdir()

    def append_and_count_admissions(part_ids):
        for part_id in part_ids:
            part = make_arrow_table("discharges", [stay(id=str(part_id))])
            pq.write_table(part, table_dir / f"part {part_id}.parquet")
        weekly_df = discharges.stream_weekly_admissions(
            spark, str(tmp_path), str(output_dir)
        )
        return weekly_df.first().admissions

    assert append_and_count_admissions(range(4)) == 4
    assert append_and_count_admissions([4]) == 5
    assert not (output_dir / "inbox").exists()


@pytest.mark.parametrize(
    ("job", "table", "first_files"),
    [
        (discharges.stream_discharge_detail, "discharges", 1),
        (discharges.stream_discharge_detail, "discharges", 2),
        (discharges.stream_discharge_detail, "discharges", 3),
        (discharges.stream_weekly_admissions, "discharges", 2),
        (corrections.stream_current_discharge_counts, "discharge_reloads", 1),
        (deaths.stream_monthly_death_rates, "deaths", 2),
        (downloads.stream_archive_landing, "downloads", 1),
    ],
)
def test_table_with_few_files_picks_up_new_files(
    spark, tables, tmp_path, job, table, first_files
):
    rows = {
        "deaths": [death(mes_ocurr=1 + n % 2) for n in range(4)],
        "downloads": [
            download(n, b"%d" % n, f"s{n % 3}", "a.csv", n) for n in range(4)
        ],
    }.get(table, [stay(id=str(n % 3), line_no=n, entidad=str(n + 1)) for n in range(4)])
    table_dir = Path(tables()) / f"{table}.parquet"
    table_dir.unlink()
    table_dir.mkdir()
    for part_ids in (range(first_files), range(first_files, len(rows))):
        for part_id in part_ids:
            pq.write_table(
                make_arrow_table(table, [rows[part_id]]),
                table_dir / f"part {part_id}.parquet",
            )
        result_df = job(spark, str(table_dir.parent), str(tmp_path))
    if job is downloads.stream_archive_landing:
        files = {
            path.name[:2]: path.read_bytes() for path in (tmp_path / BRONZE).iterdir()
        }
        assert files == {"s0": b"3", "s1": b"1", "s2": b"2"} and result_df.count() == 3
    else:
        assert_matches_sql(
            result_df, tables(**{table: rows}), load_sql_definitions()[job.__name__]
        )


def test_corrections_batch_updates_only_affected_state_rows(spark, catalogs, tmp_path):
    inboxes = [tmp_path / "discharges", tmp_path / "reloads"]
    for inbox in inboxes:
        inbox.mkdir()
    for batch in range(4):
        rows = [stay(source_name=f"{batch}-{n % 10}", id=str(n)) for n in range(200)]
        pq.write_table(
            make_arrow_table("discharges", rows), inboxes[0] / f"{batch}.parquet"
        )
    streams = (
        read_inbox(spark, str(inbox), STREAMED_TABLES["discharges"], 1)
        for inbox in inboxes
    )
    query = corrections.start_current_counts(
        *streams, catalogs, str(tmp_path / "output")
    )
    query.awaitTermination()
    assert [
        batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
    ] == [10] * 4
