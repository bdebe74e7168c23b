"""Test reusable DataFrame operators against hand-written results and brute-force references."""

import math
import random
import re
from collections import Counter
from datetime import date
from itertools import pairwise

import pytest

from tests.compare import assert_same_rows
from vitalake.operators import lookup
from vitalake.operators.cleaning import nullify_sentinels
from vitalake.operators.columns import SchemaError, normalize_names, require_columns
from vitalake.operators.components import connected_components
from vitalake.operators.reshape import (
    latest_per_key,
    get_latest_records,
    union_by_name,
    wide_to_long,
)
from vitalake.operators.sampling import stratified_sample
from vitalake.operators.series import fill_calendar


def test_normalize_names_converts_case_and_rejects_collisions(spark):
    df = spark.range(1).selectExpr("1 AS Edad", "2 AS `Año`")
    assert normalize_names(df).columns == ["edad", "año"]
    assert normalize_names(df, upper=True).columns == ["EDAD", "AÑO"]
    with pytest.raises(SchemaError, match="edad"):
        normalize_names(df.selectExpr("*", "3 AS EDAD"))


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="stays lack required columns: edad, sexo"):
        require_columns(spark.range(1), ["ID", "edad", "sexo"], "stays")


def test_nullify_sentinels_handles_numeric_and_string_columns(spark):
    df = spark.createDataFrame(
        [(99, "999", 99), (98, "x", 99)], "a int, b string, c int"
    )
    cleaned_df = nullify_sentinels(df, ["a", "b"])
    assert cleaned_df.dtypes == df.dtypes
    assert_same_rows(cleaned_df.collect(), [(None, None, 99), (98, "x", 99)])


def test_lookup_adds_one_column_and_preserves_all_rows(spark):
    df = spark.createDataFrame(
        [("01",), ("1",), ("7",), ("N/A",), (None,)], "code string"
    )
    catalog_df = spark.createDataFrame(
        [("uno", 1, "x")], "label string, code int, extra string"
    )
    assert_same_rows(
        lookup.add_label(df, catalog_df, "code", "name").collect(),
        [("01", "uno"), ("1", "uno"), ("7", None), ("N/A", None), (None, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN int(id) END AS key"
    df = spark.range(4000).selectExpr(key_expr, "id DIV 8 AS line")
    lookup_df = spark.range(1000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id AS entry"
    )
    salted_df = lookup.lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("wanted", [0, 3, lookup.MAX_LISTED_VALUES + 1])
def test_filtering_and_pruning_keep_matching_rows_for_any_value_count(spark, wanted):
    sizes = (wanted + 2000, wanted)
    df, values_df = (
        spark.range(size).selectExpr("string(id) AS key") for size in sizes
    )
    assert lookup.filter_by_values(df, "key", values_df).count() == wanted
    assert (
        lookup.prune_scan(df, "key", values_df).join(values_df, "key").count() == wanted
    )


def test_union_by_name_aligns_columns_and_preserves_all_rows(spark):
    wide_df, narrow_df = (
        spark.sql(f"SELECT {columns}") for columns in ("1 a, 2 b", "3 b")
    )
    assert_same_rows(
        union_by_name([wide_df, narrow_df, wide_df]).collect(),
        [(1, 2), (None, 3), (1, 2)],
    )
    with pytest.raises(ValueError, match="no tables"):
        union_by_name([])


def test_unpivot_preserves_null_values(spark):
    wide_df = spark.sql("SELECT 1 key, 5 `0-4`, int(NULL) `85+`")
    long_df = wide_to_long(wide_df, ["key"], "band", "people")
    assert_same_rows(long_df.collect(), [(1, "0-4", 5), (1, "85+", None)])


def test_keeps_latest_record_per_day_for_skewed_and_rare_keys(spark):
    key_expr = "CASE WHEN id < 2000 THEN NULL WHEN id < 4000 THEN 1 ELSE 2 END AS k"
    df = spark.range(4003).selectExpr(key_expr, "id % 2 AS day", "id AS line")
    latest_df = get_latest_records(df.union(df), ["k"], ["line"], per=["day"])
    expected = [(None, 0, 1998), (None, 1, 1999), (1, 0, 3998), (1, 1, 3999)]
    assert_same_rows(latest_df.collect(), [*expected, (2, 0, 4002), (2, 1, 4001)])


def test_latest_per_key_treats_null_as_oldest(spark):
    rows = [(1, 1, 9), (1, 2, 1), (1, 2, 2), (1, None, 9), (2, None, 1)]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, "k int, a int, b int"), ["k"], ["a", "b"]
    )
    assert_same_rows(latest_df.collect(), [(1, 2, 2), (2, None, 1)])


def test_fill_calendar_zero_fills_missing_periods(spark):
    counts_df = spark.createDataFrame(
        [(1, date(2020, 2, 1), 7)], "k int, month date, n int"
    )
    filled_df = fill_calendar(
        counts_df, "k", "month", date(2020, 1, 1), date(2020, 3, 1), "MONTH"
    )
    expected = [(1, date(2020, month, 1), n) for month, n in ((1, 0), (2, 7), (3, 0))]
    assert_same_rows(filled_df.collect(), expected)


def test_connected_components_on_path_star_and_random_graphs(
    spark, as_if_large, capsys
):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(600), 600)))
    edges += [(1999, leaf) for leaf in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(300)
    ]
    edges += [(3000, 3000), *edges[:20]]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]

    actual_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), edges_per_task=200
    )
    assert_same_rows(actual_df.collect(), expected)

    # A size estimate that grew with every iteration would soon stall query planning.
    actual_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)


def test_stratified_sample_has_exact_size_regardless_of_row_order(spark):
    sizes = [1, 49, 50, 51, 30_000]
    df = union_by_name(
        spark.range(size).selectExpr(f"{size} AS size", "id") for size in sizes
    )

    def collect_sample(input_df, seed=0):
        return sorted(
            stratified_sample(input_df, ["size"], ["size", "id"], 50, seed).collect()
        )

    sample = collect_sample(df)
    assert Counter(row.size for row in sample) == {
        size: math.ceil(size / 50) for size in sizes
    }
    assert all(
        row.weight == row.stratum_size / math.ceil(row.size / 50) for row in sample
    )
    assert 250 < sum(row.id >= 15_000 for row in sample) < 350
    assert collect_sample(df.repartition(5)) == sample
    assert collect_sample(df, seed=1) != sample
