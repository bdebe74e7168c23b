"""Tests for the six silver datasets: expected rows, sort order, overwrite, failure and recovery."""

from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, get_file_mtimes
from tests.samples import (
    CATALOGS,
    death,
    make_delimited_file,
    make_input_df,
    make_bronze_lines,
    projection,
    stay,
)
from vitalake.operators.columns import SchemaError
from vitalake.plans import discharges, from_files, mortality, population, silver
from vitalake.plans.catalog_files import catalog_load
from vitalake.quality import quarantine
from vitalake.quality.bronze import MALFORMED_LINES, bronze_malformed_lines
from vitalake.sources import catalogs as catalog_source
from vitalake.sources.schemas import DEATHS, DISCHARGES
from vitalake.storage.datasets import make_publisher


@pytest.fixture
def one_of_each(tables):
    return tables(deaths=[death()], population=[projection()], discharges=[stay()])


def read_parquet_rows(folder):
    return [tuple(row.values()) for row in pq.read_table(folder).to_pylist()]


def test_build_writes_all_six_datasets_from_one_record_per_input(
    spark, one_of_each, tmp_path
):
    silver.silver_build(spark, one_of_each, str(tmp_path))
    written = {name: read_parquet_rows(tmp_path / name) for name in silver.DATASETS}
    entity_year = (1, "ZONA ÁRIDA", 2020)
    day = date(2020, 3, 5)
    cause = ("I219", "Infarto agudo")

    assert written["mortality_detail"] == [
        (*entity_year, day, date(1950, 1, 1), "HOMBRES", 70, *cause, 4, "Natural")
    ]
    assert written["mortality_counts"] == [(*entity_year, "HOMBRES", "70-74", 1)]
    assert written["population_totals"] == [(*entity_year, "HOMBRES", 1800)]
    assert len(written["population_by_age_band"]) == 18
    assert (*entity_year, "HOMBRES", "85+", 100) in written["population_by_age_band"]
    labels = ("70-74", "HOMBRES", "NO", "MEJORÍA", "PRIMERA")
    assert written["discharge_detail"] == [
        (1, *entity_year, "MARZO", date(2020, 3, 1), day, 4, 70, *labels, *cause)
    ]
    assert written["discharge_counts"] == [(*entity_year, "HOMBRES", "70-74", 1)]


def test_rebuild_fully_overwrites_previous_output(spark, one_of_each, tables, tmp_path):
    silver.silver_build(spark, one_of_each, str(tmp_path))
    totals_df = silver.silver_build(
        spark, tables(deaths=[death(anio_ocur=2014)]), str(tmp_path)
    )
    assert_same_rows(totals_df.collect(), [("mortality_detail", 2014, 1, 1)])
    assert sum(len(read_parquet_rows(tmp_path / name)) for name in silver.DATASETS) == 1


def test_causes_period_and_required_fields_are_configurable(spark, catalogs):
    rows = [death(), death(causa_def="J18", anio_ocur=2014, dia_nacim=99)]
    deaths_df = make_input_df(spark, "deaths", rows)
    assert mortality.clean_deaths(deaths_df, "J").count() == 0
    lenient_df = mortality.clean_deaths(deaths_df, "J", must_be_known=["anio_ocur"])
    counts_df = mortality.count_deaths(
        mortality.label_deaths(lenient_df, catalogs), (2010, 2014)
    )
    assert_same_rows(
        counts_df.collect(), [(1, "ZONA ÁRIDA", 2014, "HOMBRES", "70-74", 1)]
    )


def test_discharge_detail_is_sorted_by_year_entity_name_and_calendar_month(
    spark, catalogs, tmp_path, as_if_large
):
    entities = {"2": 'ALTA, "LA"', "1": "ZONA ÁRIDA"}
    months = {"3": "MARZO", "4": "ABRIL"}
    keys = list(product((2020, 2021), entities, months))
    rows = [
        stay(egreso=f"{y}-06-01", entidad=e, mes_estadistico=m)
        for y, e, m in reversed(keys)
    ]
    discharges_df = make_input_df(spark, "discharges", rows)
    discharges.write_discharge_detail(
        discharges_df, catalogs, make_publisher(str(tmp_path))
    )
    actual = [
        (row[3], row[2], row[4])
        for row in read_parquet_rows(tmp_path / discharges.DETAIL)
    ]
    assert actual == [
        (year, entities[entity], months[month]) for year, entity, month in keys
    ]


def test_identical_stays_do_not_skew_output_files(spark, tables, tmp_path, as_if_large):
    discharges.discharge_detail(
        spark, tables(discharges=[stay()] * 4000), str(tmp_path)
    )
    row_counts = [
        pq.read_metadata(part).num_rows for part in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 4000
    assert max(row_counts) < 1000


@pytest.mark.parametrize(
    "job", [population.population_totals, population.population_by_age_band]
)
def test_population_totals_are_written_in_sorted_order(spark, tables, tmp_path, job):
    keys = [
        (e, year, sex)
        for e in (1, 2, 10)
        for year in (2020, 2021)
        for sex in ("H", "M")
    ]
    rows = [
        projection(clave_ent=e, ano=year, sexo=sex) for e, year, sex in reversed(keys)
    ]
    job(spark, tables(population=rows), str(tmp_path))
    assert [
        (row[0], *row[2:4]) for row in read_parquet_rows(tmp_path / population.TOTALS)
    ] == keys


def test_failed_job_is_reported_and_other_jobs_complete(spark, one_of_each, tmp_path):
    path = f"{one_of_each}/population.parquet"
    pq.write_table(pq.read_table(path).drop_columns("pob_010_014"), path)
    with pytest.raises(silver.BuildFailed, match="Failed jobs: population") as exc_info:
        silver.silver_build(spark, one_of_each, str(tmp_path))
    assert exc_info.group_contains(SchemaError, match="pob_010_014")
    assert read_parquet_rows(tmp_path / mortality.COUNTS) and read_parquet_rows(
        tmp_path / discharges.COUNTS
    )


def test_resume_skips_completed_jobs_and_reruns_incomplete_jobs(
    spark, one_of_each, tmp_path
):
    with pytest.raises(silver.BuildStopped):
        silver.build_from_tables(
            spark, one_of_each, str(tmp_path), stop_after=population.TOTALS
        )
    assert not (tmp_path / population.BY_AGE_BAND).exists()
    completed_mtimes = get_file_mtimes(tmp_path / mortality.DETAIL) | get_file_mtimes(
        tmp_path / mortality.COUNTS
    )
    incomplete_mtimes = get_file_mtimes(tmp_path / population.TOTALS)

    built = silver.build_from_tables(spark, one_of_each, str(tmp_path), resume=True)
    assert [built[name].run for name in silver.DATASETS] == [1, 1, 2, 2, 2, 2]
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert incomplete_mtimes.items().isdisjoint(get_file_mtimes(tmp_path).items())


@pytest.mark.parametrize("fetch_limit", [2, catalog_source.MAX_FETCHED_ENTRIES])
def test_duplicate_catalog_key_fails_job_before_write(
    spark, tables, tmp_path, monkeypatch, fetch_limit
):
    monkeypatch.setattr(catalog_source, "MAX_FETCHED_ENTRIES", fetch_limit)
    tables_dir = tables(
        deaths=[death()], cat_codes=[*CATALOGS["cat_codes"], ("tipo_def", 4, "x")]
    )
    with pytest.raises(catalog_source.CatalogError, match="tipo_def has code 4"):
        mortality.mortality_detail(spark, tables_dir, str(tmp_path))
    assert not get_file_mtimes(tmp_path)


def test_catalogs_above_fetch_limit_produce_same_labels(spark, odd_tables, monkeypatch):
    expected = discharges.discharge_detail(spark, odd_tables).collect()
    monkeypatch.setattr(catalog_source, "MAX_FETCHED_ENTRIES", 2)
    assert_same_rows(discharges.discharge_detail(spark, odd_tables).collect(), expected)


def test_rejected_catalog_keeps_previous_edition_published(spark, tables, tmp_path):
    first = {"vez": b"IDVEZ|DESCRIP\n1|A\nx|B\n", "sino": b"IdSINO|Descrip\n1|SI\n"}
    second = {"vez": b"IDVEZ|DESCRIP\n1|C\n01|D\n", "sino": b"IdSINO|Descrip\n2|NO\n"}
    for edition in (first, second):
        catalog_load(spark, tables(catalog_files=edition.items()), str(tmp_path))
    assert_same_rows(
        read_parquet_rows(tmp_path / "catalogs"),
        [("1", "A", "vez"), ("2", "NO", "sino")],
    )


def test_rejected_file_is_reported_without_fallback_to_older_snapshot(
    spark, tables, tmp_path
):
    files = {
        "mortalidad_a_20260101.csv": make_delimited_file([death()], DEATHS.names),
        "mortalidad_a_20260408.csv": make_delimited_file(
            [death()], [*DEATHS.names, "EDAD"]
        ),
    }
    tables_dir = tables(bronze_lines=make_bronze_lines(files))
    assert from_files.mortality_from_files(spark, tables_dir, str(tmp_path)).isEmpty()
    assert read_parquet_rows(tmp_path / "rejected_files_mortality") == [
        ("mortalidad_a_20260408.csv", "mortality", "duplicate_column")
    ]


def test_discharge_job_raises_without_input_files(spark, empty_tables):
    with pytest.raises(FileNotFoundError, match="egreso"):
        from_files.discharges_from_files(spark, empty_tables)


def test_quarantine_preserves_raw_input(spark, tables, tmp_path):
    # Both malformed inputs are synthetic.
    record = stay(egreso="3/4/2020", observaciones="ñ")
    line = b'1,"a\xf1o\r'
    tables_dir = tables(
        discharges=[record],
        bronze_lines=make_bronze_lines({"egresos": b"A,B\n" + line}),
    )
    quarantine.discharge_quarantine(spark, tables_dir, str(tmp_path))
    bronze_malformed_lines(spark, tables_dir, str(tmp_path))

    raw_values = [(record | {"line_no": 1})[name] for name in DISCHARGES.names]
    quarantined_rows = read_parquet_rows(tmp_path / quarantine.DISCHARGE_QUARANTINE)
    assert quarantined_rows == [("egreso_unreadable", *raw_values)]
    assert read_parquet_rows(tmp_path / MALFORMED_LINES) == [
        ("egresos", 2, "open_quote", 2, 2, line)
    ]


def test_row_count_reconciliation_detects_missing_record(spark):
    deaths_df = make_input_df(
        spark, "deaths", [death(), death(), death(causa_def="J18")]
    )
    quarantine.reconcile_row_counts(
        deaths_df, "causa_def", deaths_df.limit(1), deaths_df.limit(1)
    )
    with pytest.raises(quarantine.ReconciliationError):
        quarantine.reconcile_row_counts(
            deaths_df, "causa_def", deaths_df.limit(1), deaths_df.limit(0)
        )
