"""Tests that suppressed counts cannot be inferred and that secondary suppression stays small."""

import random
from collections import Counter
from itertools import product

from tests.compare import select
from tests.samples import death
from vitalake.indicators.publication import protected_public_tables
from vitalake.operators import suppression
from vitalake.operators.suppression import TableLayout, suppress_small_cells
from vitalake.storage.workspace import checkpointed

LAYOUT = TableLayout(groups=(0, 1), items=(None, 1, 2))
PLACES = [(0, 0), (0, 1), (0, None), (1, 0), (1, 1), (2, 0)]
CELLS = list(product(*LAYOUT))


def get_containing_aggregates(place, cell):
    """Return the keys of all aggregates that include this leaf cell, at every rollup level."""
    return {(place[:area], cell[:detail]) for area in range(3) for detail in range(3)}


def compute_totals(counts):
    totals = Counter()
    for (place, cell), count in counts.items():
        totals.update(dict.fromkeys(get_containing_aggregates(place, cell), count))
    return totals


def find_ambiguous_counts(counts, published):
    """Return keys whose counts differ in another non-negative table with equal published values."""
    nonzero_keys = [key for key, count in counts.items() if count]
    changes = [{key: -1} for key in nonzero_keys]
    changes += [
        {key: -1, other: 1} for key in nonzero_keys for other in counts if key != other
    ]
    changes += [
        {
            (place_a, cell_a): -1,
            (place_b, cell_b): -1,
            (place_a, cell_b): 1,
            (place_b, cell_a): 1,
        }
        for (place_a, cell_a), (place_b, cell_b) in product(nonzero_keys, nonzero_keys)
        if place_a != place_b and cell_a != cell_b
    ]
    affected = (
        {key for key, delta in compute_totals(change).items() if delta}
        for change in changes
    )
    return set().union(*(keys for keys in affected if not keys & published))


def test_suppressed_counts_cannot_be_inferred_from_published_totals(spark):
    rng = random.Random(5)
    pools = [[0] * 9 + [1], [0, 0, 1, 2, 4, 9], [0, 3] + [30] * 20, [1] + [8] * 12]
    editions = [
        {key: rng.choice(pool) for key in product(PLACES, CELLS)} for pool in pools * 8
    ]
    rows = [
        (edition, *place, *cell, count)
        for edition, counts in enumerate(editions)
        for (place, cell), count in counts.items()
    ]
    schema = "edition int, region int, place int, group int, item int, n long"
    output_rows = suppress_small_cells(
        spark.createDataFrame(rows, schema), LAYOUT, 5
    ).collect()

    large_cells_published = Counter()
    for edition, counts in enumerate(editions):
        true_counts = compute_totals(counts)
        actual = {
            (
                row[1 : 1 + row.area_depth],
                (row.group, row.item)[: row.cell_depth],
            ): row.n
            for row in output_rows
            if row.edition == edition
        }
        published = {key for key, count in actual.items() if count is not None}
        assert actual.keys() == true_counts.keys()
        assert all(
            actual[key] == true_counts[key] and not 0 < actual[key] < 5
            for key in published
        )
        assert (
            find_ambiguous_counts(counts, published)
            >= (+true_counts).keys() - published
        )
        large_cells_published.update(
            key in published for key, n in true_counts.items() if n >= 5
        )
    assert large_cells_published[True] > 0.85 * large_cells_published.total()


def test_equivalent_places_reuse_suppression_pattern(spark, monkeypatch):
    def count_checkpointed_rows(num_places):
        checkpoints = []

        def record_checkpoint(df):
            checkpoints.append(checkpointed(df))
            return checkpoints[-1]

        monkeypatch.setattr(suppression, "checkpointed", record_checkpoint)
        cells_df = spark.range(num_places).selectExpr(
            "0 AS edition",
            "0 AS region",
            "id AS place",
            "id % 2 AS group",
            "1 AS item",
            "1L AS n",
        )
        suppress_small_cells(cells_df, LAYOUT, 5)
        return sum(df.count() for df in checkpoints)

    # Each additional place adds one row of counts but no new suppression pattern.
    assert count_checkpointed_rows(220) - count_checkpointed_rows(20) == 200


def test_single_outlier_causes_little_suppression_in_large_municipality(spark, tables):
    deaths = [
        death(sexo=sex, edad=4000 + age) for sex in (1, 2) for age in range(0, 90, 5)
    ] * 50
    public_df = protected_public_tables(spark, tables(deaths=[*deaths, death(sexo=9)]))
    published = Counter(
        (row.level, row.deaths) for row in public_df.filter("deaths > 0").collect()
    )
    for area in ("nation", "entity", "municipality"):
        assert published[area, 1801] == published[f"{area}_sex", 900] == 1
        assert published[f"{area}_sex_age", 50] == 36
    assert len(published) == 9


def test_public_counts_are_accurate_and_complete_with_secondary_suppression(
    spark, any_tables
):
    leaf_counts_sql = """
        SELECT anio_ocur, ent_resid, mun_resid, sexo, rango_edad, count(*)
        FROM {circulatory_deaths} WHERE anio_ocur BETWEEN 2015 AND 2024 GROUP BY ALL
    """
    true_counts = Counter()
    for year, *key, count in select(any_tables, leaf_counts_sql):
        true_counts.update(
            {
                (year, *agg_key): count
                for agg_key in get_containing_aggregates(tuple(key[:2]), tuple(key[2:]))
            }
        )
    actual = {}
    for row in protected_public_tables(spark, any_tables).collect():
        area, *dimensions = row.level.split("_")
        place = row[2 : 2 + ["nation", "entity", "municipality"].index(area)]
        actual[row.anio_ocur, place, row[4 : 4 + len(dimensions)]] = row.deaths

    assert actual.keys() >= true_counts.keys()
    assert all(count in (None, true_counts[key]) for key, count in actual.items())
    assert min(filter(None, actual.values())) >= 5
    suppressed = [key for key, count in actual.items() if count is None]
    by_area = Counter(
        (year, place[:-1], cell) for year, place, cell in suppressed if place
    )
    by_cell = Counter(
        (year, place, cell[:-1]) for year, place, cell in suppressed if cell
    )
    for year, place, cell in filter(true_counts.get, suppressed):
        assert (
            not actual[year, place[:-1], cell] or by_area[year, place[:-1], cell] >= 2
        )
        assert (
            not actual[year, place, cell[:-1]] or by_cell[year, place, cell[:-1]] >= 2
        )
