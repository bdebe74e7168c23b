"""Test the Jaccard join's connected components against a brute-force all-pairs reference."""

from collections import defaultdict
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
    shingles_of,
)
from vitalake.llm import tiles
from vitalake.llm.jaccard_join import jaccard_classes, jaccard_pairs
from vitalake.llm.queries import jaccard_join


def reference_jaccard_join(rows, width=5, percent=80):
    shingle_sets = [shingles_of(text, width) for _, text in rows]
    roots = brute_force_components(shingle_sets, percent)
    ids_by_root = defaultdict(list)
    for (doc_id, _), shingles in zip(rows, shingle_sets):
        ids_by_root[roots.get(shingles)].append(doc_id)
    for (doc_id, _), shingles in zip(rows, shingle_sets):
        member_ids = ids_by_root[roots[shingles]] if shingles else [doc_id]
        yield doc_id, len(shingles), min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


def assert_join_matches_reference(spark, rows, **settings):
    results = (
        jaccard_classes(make_documents_df(spark, rows), **settings)
        .drop("text_hash")
        .collect()
    )
    assert_same_rows(
        [row[:4] for row in results], reference_jaccard_join(rows, **settings)
    )
    representatives = [row for row in results if row.kept]
    assert all(row.doc_id == row.component_id for row in representatives)
    assert sum(row.component_size for row in representatives) == len(rows)
    return {row.doc_id: row.component_id for row in results}


def test_matches_reference_on_sample_corpus(spark, corpus_dir, corpus):
    results = jaccard_join(spark, corpus_dir).collect()
    assert_same_rows([row[:4] for row in results], reference_jaccard_join(corpus))


def test_pairs_at_threshold_and_across_size_bands(spark):
    rows = []
    for size in (5, 10, 35, 70, 130, 260, 1030, 2500):
        for seed, num_dropped in ((size, size // 5), (-size, size // 5 + 1)):
            words = [f"w{seed}-{position}" for position in range(size + 4)]
            rows += [
                (2 * seed, " ".join(words)),
                (2 * seed + 1, " ".join(words[num_dropped:])),
            ]
    components = assert_join_matches_reference(spark, rows)
    assert all((components[n] != n) == (n > 0) for n in components if n % 2)


def test_transitive_matches_form_one_component(spark):
    words = generate_text("chain", 500).split()
    rows = [
        (-start, " ".join(words[start : start + 100])) for start in range(0, 400, 8)
    ]
    assert set(assert_join_matches_reference(spark, rows).values()) == {-392}


@pytest.mark.parametrize("settings", [{}, {"width": 2, "percent": 90}])
def test_splitting_skewed_groups_preserves_matches(
    spark, monkeypatch, as_if_large, settings
):
    monkeypatch.setattr(tiles, "PIECE_SHINGLES", 1_200)
    base = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 60)
    rows = [(n, replace_random_words(base, n, 1 + n % 5)) for n in range(150)]
    rows += [(1000 + n, replace_random_words(rows[n][1], -n - 1)) for n in range(60)]
    rows += [(2000 + n, f"{boilerplate} {generate_text(n, n)}") for n in range(40)]
    assert_join_matches_reference(spark, rows, **settings)


def test_pairs_include_all_similar_distinct_sets_and_one_edge_per_duplicate(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "PIECE_SHINGLES", 1_200)
    variants = [
        (100 + n, replace_random_words(generate_text("base", 120), n, 1 + n % 3))
        for n in range(60)
    ]
    shingle_sets = [(doc_id, shingles_of(text)) for doc_id, text in variants]
    pairs = [
        (m, n, len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(shingle_sets, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.8] + [(4, 5, 1.0), (7, 8, 1.0)]
    assert_same_rows(
        jaccard_pairs(
            make_documents_df(spark, variants + make_edge_case_rows())
        ).collect(),
        expected,
    )


def test_edge_case_rows(spark):
    assert_join_matches_reference(
        spark,
        make_edge_case_rows()
        + [(30, replace_random_words(generate_text("long", 60_000), 1, 900))],
    )


def test_empty_table(spark):
    assert_join_matches_reference(spark, [])
