"""Tests that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from tests.compare import assert_matches_sql
from vitalake.definitions import load_sql_definitions
from vitalake.jobs import JOBS

DEFINITIONS = {
    name: sql for name, sql in load_sql_definitions().items() if name in JOBS
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_sample_data(spark, data_dir, name):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_sql(JOBS[name](spark, tables_dir), tables_dir, DEFINITIONS[name])


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_edge_cases(spark, odd_tables, name):
    assert_matches_sql(JOBS[name](spark, odd_tables), odd_tables, DEFINITIONS[name])


@pytest.mark.parametrize(
    "name", [name for name in DEFINITIONS if name != "discharges_from_files"]
)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(JOBS[name](spark, empty_tables), empty_tables, DEFINITIONS[name])


@pytest.mark.parametrize(
    "name", ["silver_build", "discharges_from_files", "catalog_load"]
)
def test_matches_sql_with_ansi_disabled_and_different_time_zone(
    spark, odd_tables, configure, name
):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    assert_matches_sql(JOBS[name](spark, odd_tables), odd_tables, DEFINITIONS[name])
