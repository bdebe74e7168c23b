"""Scalability tests: query plans, large-data code paths and the shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from tests.samples import make_bronze_lines, stay
from vitalake.definitions import load_sql_definitions
from vitalake.incremental.upsert import initialize_stays
from vitalake.jobs import JOBS
from vitalake.operators.lookup import BROADCAST_LIMIT_SETTING, lookup_join
from vitalake.patients.stays import read_patient_stays
from vitalake.plans import discharges, from_files, mortality, population
from vitalake.sources.bronze import KIND_RULES
from vitalake.sources.tables import read_table
from vitalake.storage.versions import VersionedPartitions
from vitalake.storage.workspace import (
    checkpointed,
    get_shared_folder,
    materialize_as_parquet,
    stored_meanwhile,
    stores_only_result,
)

# The JVM does not JIT-compile methods above this bytecode size; interpreting them is much slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def cleaning(catalogs):
    """Return the row-level transformation for each of the three jobs."""
    return {
        "mortality": lambda df: mortality.label_deaths(
            mortality.clean_deaths(df), catalogs
        ),
        "population": population.entity_bands,
        "discharges": lambda df: discharges.label_stays(
            discharges.clean_stays(df), catalogs
        ),
    }


@pytest.mark.parametrize(
    ("job", "table", "columns", "unused"),
    [
        ("mortality", "deaths", mortality.DETAIL_COLUMNS, "mun_resid"),
        ("discharges", "discharges", discharges.DETAIL_COLUMNS, "observaciones"),
    ],
)
def test_cleaning_uses_single_pruned_scan_without_shuffle_or_python_udfs(
    spark, odd_tables, cleaning, explain, job, table, columns, unused
):
    plan = explain(cleaning[job](read_table(spark, odd_tables, table)).select(*columns))
    assert re.search(r"PushedFilters: .*StringStartsWith\(\w+,I\)", plan)
    assert not re.search(rf"{unused}|\bExchange|Python|SortMergeJoin", plan)


def test_downstream_filters_do_not_duplicate_date_parsing(spark, odd_tables, explain):
    stays_df = discharges.read_stays(spark, odd_tables).filter(
        "anio > 2020 AND ingre < egreso"
    )
    assert explain(stays_df).count("RLIKE(") == 2 * 3


@pytest.mark.parametrize("kind", KIND_RULES)
def test_parsing_and_cleaning_codegen_is_within_jit_limit(
    spark, odd_tables, cleaning, explain, configure, kind
):
    configure({"spark.sql.adaptive.enabled": "false"})
    lines = read_table(spark, odd_tables, "bronze_lines")
    files = from_files.select_input_files(lines, [kind], publish=lambda df, _: df)
    code = explain(
        cleaning[kind](from_files.read_job_records(lines, files, kind)), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_JIT_METHOD_BYTES
    )


def test_latest_snapshot_filter_is_pushed_down_with_many_sources(
    spark, tables, explain
):
    names = [
        f"egresos{source}_2026040{day}.csv" for source in range(1200) for day in (1, 2)
    ]
    tables_dir = tables(bronze_lines=make_bronze_lines(dict.fromkeys(names, b"ID")))
    lines = from_files.filter_latest_snapshots(
        read_table(spark, tables_dir, "bronze_lines"), "discharges"
    )
    assert re.search(r"PushedFilters: .*In\(file_name", explain(lines))
    assert {row.file_name for row in lines.collect()} == set(names[1::2])


def test_stays_are_not_sorted_in_scan_stage(
    spark, tables, explain, monkeypatch, tmp_path
):
    tables_dir = tables(discharges=[stay()], patient_stays=[stay(paciente=1)])
    committed = []
    monkeypatch.setattr(
        VersionedPartitions, "commit", lambda _, df, **__: committed.append(df)
    )
    initialize_stays(read_table(spark, tables_dir, "discharges"), str(tmp_path))
    for stays_df in (committed[0], read_patient_stays(spark, tables_dir)):
        scan_stage = explain(stays_df, "simple").rpartition("Exchange")[2]
        assert "FileScan" in scan_stage and "Sort" not in scan_stage


def test_lookup_join_broadcasts_only_within_size_limit(spark, explain, configure):
    configure(
        {
            BROADCAST_LIMIT_SETTING: "100000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def get_join_plan(width):
        lookup_df = spark.range(100).selectExpr("id", f"repeat('x', {width}) AS text")
        return explain(lookup_join(spark.range(1000), lookup_df, ["id"]))

    assert "BroadcastHashJoin Inner" in get_join_plan(10)
    assert "BroadcastHashJoin Inner" not in get_join_plan(2000)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - load_sql_definitions().keys()))
def test_empty_input_returns_no_rows(spark, empty_tables, name):
    assert JOBS[name](spark, empty_tables).collect() == []


def test_intermediate_results_are_written_to_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpointed(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        shared_dir in file
        for file in materialize_as_parquet(spark.range(3), "numbers").inputFiles()
    )

    paths_before = set(Path(shared_dir).iterdir())
    with stored_meanwhile(spark.range(3)) as df:
        assert df.count() == 3
        assert set(Path(shared_dir).iterdir()) > paths_before
    assert set(Path(shared_dir).iterdir()) == paths_before


def test_nested_steps_retain_only_outermost_result(spark):
    @stores_only_result
    def double_rows(df, times):
        doubled_df = materialize_as_parquet(df.union(df), "twice")
        return double_rows(doubled_df, times - 1) if times > 1 else doubled_df

    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    assert double_rows(spark.range(3), times=2).count() == 12
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


@pytest.mark.parametrize(
    "name", ["death_discharge_linkage", "probabilistic_death_linkage"]
)
def test_linkage_cleans_up_intermediate_files(spark, empty_tables, name):
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    JOBS[name](spark, empty_tables)
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_without_checkpoint_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
