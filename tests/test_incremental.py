"""Test that merges are idempotent, order-independent and leave unrelated data unchanged."""

from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_file_mtimes
from tests.samples import SNAPSHOT_DATE, death, make_input_df, stay
from vitalake.incremental import late_deaths, upsert
from vitalake.incremental.history import (
    get_stays_as_of,
    discharge_history,
    build_stay_versions,
)
from vitalake.incremental.snapshot_diff import diff_snapshots, discharge_snapshot_diff
from vitalake.incremental.source_refresh import (
    DischargeSources,
    discharge_source_refresh,
)
from vitalake.incremental.stays import read_all_snapshots
from vitalake.plans import discharges, mortality
from vitalake.storage import versions
from vitalake.storage.versions import VersionedTables


def make_snapshot_stay(days_later, **overrides):
    return stay(snapshot_date=SNAPSHOT_DATE + timedelta(days_later), **overrides)


def test_refresh_replaces_only_sources_with_newer_snapshot(spark, catalogs, tmp_path):
    sources = DischargeSources(spark, str(tmp_path), catalogs)
    names = ["stale", "same_day", "newer", "emptied"]
    sources.load(
        make_input_df(
            spark, "discharges", [stay(source_name=name) for name in names * 2]
        )
    )
    unchanged_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "source_name=s" in str(path)
    }
    reloads = [
        make_snapshot_stay(-1, source_name="stale"),
        make_snapshot_stay(0, source_name="same_day"),
        make_snapshot_stay(1, source_name="newer", entidad="2"),
        make_snapshot_stay(2, source_name="newer"),
        make_snapshot_stay(1, source_name="emptied", afecprin="J18"),
        make_snapshot_stay(-9, source_name="new"),
    ]

    sources.refresh(make_input_df(spark, "discharges", reloads))
    expected = [("stale", "kept", 2), ("same_day", "kept", 2)]
    expected += [("newer", "replaced", 1), ("new", "added", 1)]
    counts_df = sources.read(discharges.COUNTS).select(
        "source_name", "action", "total_egresos"
    )
    detail_counts_df = (
        sources.read(discharges.DETAIL).groupBy("source_name", "action").count()
    )
    assert_same_rows(counts_df.collect(), expected)
    assert_same_rows(detail_counts_df.collect(), expected)
    for dataset in (discharges.DETAIL, discharges.COUNTS):
        written_rows = spark.read.parquet(str(tmp_path / dataset)).collect()
        assert {row.source_name for row in written_rows} == {
            name for name, *_ in expected
        }
    refreshed_mtimes = get_file_mtimes(tmp_path)
    assert unchanged_mtimes and unchanged_mtimes.items() <= refreshed_mtimes.items()

    sources.refresh(make_input_df(spark, "discharges", reloads))
    assert get_file_mtimes(tmp_path) == refreshed_mtimes


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upsert_is_order_independent_and_idempotent(spark, tmp_path, order):
    initial_stays = [
        stay(id="1"),
        stay(id="2"),
        stay(id="3"),
        stay(id="x"),
        stay(source_name="other"),
    ]
    snapshots = [
        [
            make_snapshot_stay(1, id="01", edad="71"),
            make_snapshot_stay(1, id="2", edad="72"),
            make_snapshot_stay(1, id="N/A"),
        ],
        [
            make_snapshot_stay(2, id="2"),
            make_snapshot_stay(-1, id="3", edad="0"),
            make_snapshot_stay(2, id="4", edad="74"),
        ],
    ]
    upsert.initialize_stays(
        make_input_df(spark, "discharges", initial_stays), str(tmp_path)
    )
    unchanged_mtimes = get_file_mtimes(
        tmp_path / upsert.STAYS_TABLE / "version=0" / "source_name=other"
    )
    for index in order:
        mtimes_before_replay = get_file_mtimes(tmp_path)
        upsert.upsert_stays(
            make_input_df(spark, "discharges", snapshots[index]), str(tmp_path)
        )
    assert get_file_mtimes(tmp_path) == mtimes_before_replay

    stays_df = upsert.read_current_stays(spark, str(tmp_path)).filter(
        "source_name != 'other'"
    )
    expected = [(1, "updated", "71"), (2, "unchanged", "70")]
    expected += [(3, "unchanged", "70"), (4, "inserted", "74")]
    assert_same_rows(stays_df.select("id", "change", "edad").collect(), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / upsert.QUARANTINE_TABLE))
    assert sorted(row.id for row in quarantined_df.collect()) == ["N/A", "x"]
    assert (
        unchanged_mtimes
        and unchanged_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )


def test_failed_upsert_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    def read_ages():
        return sorted(
            row.edad
            for row in upsert.read_current_stays(spark, str(tmp_path)).collect()
        )

    upsert.initialize_stays(
        make_input_df(spark, "discharges", [stay(), stay(id="2")]), str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(versions, "create_marker", fail_commit)
        upsert.upsert_stays(
            make_input_df(spark, "discharges", [make_snapshot_stay(1, edad="71")]),
            str(tmp_path),
        )
    assert read_ages() == ["70", "70"]
    other_source = [make_snapshot_stay(1, source_name="b", edad="72")]
    upsert.upsert_stays(make_input_df(spark, "discharges", other_source), str(tmp_path))
    assert read_ages() == ["70", "70", "72"]


@pytest.mark.parametrize("job", [upsert.discharge_upsert, discharge_source_refresh])
def test_second_run_preserves_previously_merged_stays(spark, tables, tmp_path, job):
    initial_tables_dir = tables(
        discharges=[stay()], discharge_reloads=[stay(source_name="b")]
    )
    job(spark, initial_tables_dir, str(tmp_path))
    merged_df = job(
        spark, tables(discharge_reloads=[stay(source_name="c")]), str(tmp_path)
    )
    assert sorted(row.source_name for row in merged_df.collect()) == [
        "b",
        "c",
        "egresos_a",
    ]


def test_second_run_preserves_previously_merged_deaths(spark, tables, tmp_path):
    for years in ([2020, 2021], [2022]):
        tables_dir = tables(deaths=[death(anio_regis=year) for year in years])
        counts_df = late_deaths.mortality_late_merge(spark, tables_dir, str(tmp_path))
    assert counts_df.first()[-4:] == (1, 2, 2, 3)


def test_late_death_batches_are_counted_exactly_once(spark, tmp_path):
    initial_df = make_input_df(spark, "deaths", [death()])
    late_deaths.initialize_counts(initial_df, VersionedTables(spark, str(tmp_path)))
    for years in ([2022, 2022], [None, 2022, 2022], [None], [2020]):
        batches_df = make_input_df(
            spark, "deaths", [death(anio_regis=year) for year in years]
        )
        store = VersionedTables(spark, str(tmp_path))
        late_deaths.merge_batches(batches_df, store)
    counts = store.read(mortality.COUNTS).collect()
    assert_same_rows(counts, [(1, 2020, "HOMBRES", "70-74", 1, 3, 2, 4)])


def test_history_reconstructs_every_snapshot(spark, tables):
    snapshots = [
        {1: "70", 2: "50"},
        {1: "70", 3: "30"},
        {1: "71", 2: "50"},
        {1: "70", 2: "50"},
    ]
    records = [
        make_snapshot_stay(day, id=str(stay_id), edad=age)
        for day, ages in enumerate(snapshots)
        for stay_id, age in ages.items()
    ]
    tables_dir = tables(discharges=records[:2], discharge_reloads=records[2:])
    history_df = discharge_history(spark, tables_dir)
    assert history_df.count() == 6
    for day, ages in enumerate([{}, *snapshots, snapshots[-1]], -1):
        as_of_df = get_stays_as_of(history_df, SNAPSHOT_DATE + timedelta(day))
        assert_same_rows(as_of_df.select("id", "edad").collect(), ages.items())
    assert discharges.clean_stays(as_of_df).count() == 2


def test_history_shuffles_records_once(spark, tables, capsys):
    tables_dir = tables(
        discharges=[stay()], discharge_reloads=[make_snapshot_stay(1, edad="71")]
    )
    build_stay_versions(read_all_snapshots(spark, tables_dir)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_partial_commit_keeps_previous_version_current(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    store.commit({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        store.commit({"a": spark.range(2), "b": failing_df})
    assert store.read("a").count() == 1
    store.commit({"a": spark.range(3), "b": spark.range(3)})
    assert store.read("a").count() == 3


def test_store_deletes_only_its_own_old_versions(spark, tmp_path):
    VersionedTables(spark, str(tmp_path)).commit({"a": spark.range(1)})
    store = VersionedTables(spark, str(tmp_path))
    for _ in range(5):
        store.commit({"a": spark.range(1)})
    assert sorted(path.name for path in tmp_path.glob("v*")) == ["v0", "v3", "v4", "v5"]


def test_diff_sorts_and_shuffles_records_as_one_serialized_column(
    spark, tables, capsys
):
    tables_dir = tables(discharges=[stay()], discharge_reloads=[make_snapshot_stay(1)])
    discharge_snapshot_diff(spark, tables_dir).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    [partial_aggregate] = [node for node in plan_nodes if "partial_max" in node]
    assert "content" in partial_aggregate and "unidad" not in partial_aggregate


def test_diff_distinguishes_nulls_empty_strings_and_control_characters(spark, tables):
    # Synthetic strings containing control characters.
    texts = [None, "", "a", "\0", "a\0", "\0a", "\1", "\x010", "\x011"]
    columns = ["mes_estadistico", "observaciones"]
    variants = [dict(zip(columns, values)) for values in product(texts, repeat=2)]
    initial_stays, reloads, expected = [], [], []
    for stay_id, (old, new) in enumerate(product(variants, repeat=2)):
        initial_stays.append(stay(id=str(stay_id), **old))
        reloads.append(make_snapshot_stay(1, id=str(stay_id), **new))
        if changed_columns := [
            column for column in columns if old[column] != new[column]
        ]:
            expected.append((stay_id, "corrected", ";".join(changed_columns)))
    diff_df = discharge_snapshot_diff(
        spark, tables(discharges=initial_stays, discharge_reloads=reloads)
    )
    assert_same_rows(
        diff_df.select("id", "change", "changed_columns").collect(), expected
    )


def test_diff_distinguishes_invalid_utf8_values(spark, tables):
    # Synthetic bytes that are not valid UTF-8.
    tables_dir = tables(
        discharges=[stay(unidad="E9")],
        discharge_reloads=[make_snapshot_stay(1, unidad="F1")],
    )
    snapshots_df = read_all_snapshots(spark, tables_dir).withColumn(
        "unidad", F.unhex("unidad").cast("string")
    )
    assert [row.changed_columns for row in diff_snapshots(snapshots_df).collect()] == [
        "unidad"
    ]


def test_diff_deduplicates_by_id_and_skips_invalid_keys(spark, tables):
    # The unparseable IDs and duplicate line numbers are synthetic.
    initial_stays = [
        stay(edad="1"),
        stay(id=" 01"),
        stay(id="2"),
        stay(id=None),
        stay(source_name=None),
    ]
    initial_stays += [
        stay(id="4", line_no=9, unidad=name) for name in (None, "", "H", "H\0", "H ")
    ]
    reloads = [
        make_snapshot_stay(0, line_no=99, edad="2"),
        make_snapshot_stay(1),
        make_snapshot_stay(1, id="x"),
    ]
    reloads += [make_snapshot_stay(1, id="3", line_no=7)] * 2 + [
        make_snapshot_stay(1, id="4", unidad="H ")
    ]
    diff_df = discharge_snapshot_diff(
        spark, tables(discharges=initial_stays, discharge_reloads=reloads)
    )
    expected = [(2, "withdrawn", None), (3, "added", None)]
    assert_same_rows(
        diff_df.select("id", "change", "changed_columns").collect(), expected
    )
