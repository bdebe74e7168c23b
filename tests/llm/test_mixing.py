"""Test that mixing meets source targets and dependent rounding preserves sums and expectations."""

from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from vitalake.llm.mixing import mix_sources, named_weights, round_copies
from vitalake.llm.queries import source_mix, build_default_mix


def assert_near_targets(results):
    rows_by_source = defaultdict(list)
    for row in results:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        sizes = [row["size"] for row in rows]
        assert {row.source_size for row in rows} == {sum(sizes)}
        sampled_size = sum(row["size"] * row.copies for row in rows)
        assert abs(sampled_size - rows[0].target) <= max(sizes) / 2 + 1e-6
        assert all(
            abs(row.copies - row.target / sum(sizes)) < 1 for row in rows if row["size"]
        )


def test_meets_targets_on_sample_corpus(spark, corpus_dir, corpus):
    results = source_mix(spark, corpus_dir).collect()
    sizes = {doc_id: len(tokenize(text)) for doc_id, text in corpus}
    assert {row.doc_id: row["size"] for row in results} == sizes
    targets = {row.source: row.target for row in results}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(
        row.taken == row["size"] * row.copies <= 2 * row["size"] for row in results
    )
    assert_near_targets(results)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # The weights are 5, 2, 1 and 5, and the budget is 1,500 words. B and null are capped at 40 and
    # 160; 'a' would get 867 of the remaining 1,300, but is capped at 800.
    sizes = {"a": 400, None: 80, "é": 500, "B": 20}
    rows = [
        (doc_id, generate_text(doc_id, size))
        for doc_id, size in enumerate(sizes.values())
    ]
    results = build_default_mix(make_documents_df(spark, rows, list(sizes))).collect()
    targets = {row.source: row.target for row in results}
    assert targets == pytest.approx({"B": 40, "a": 800, "é": 500, None: 160})


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rows = [(doc_id, "word " * (1 + doc_id % 9)) for doc_id in range(9000)]
    docs = make_documents_df(
        spark, rows, ["hot", "hot", "hot", "other", "unwanted"] * 1800
    )
    weight_fn = named_weights({"hot": 3, "other": 2})
    results = mix_sources(docs, weight_fn, budget=0.7).collect()
    assert_near_targets(results)
    assert {row.copies for row in results if row.source == "unwanted"} == {0}
    assert_same_rows(
        mix_sources(docs.repartition(5), weight_fn, budget=0.7).collect(), results
    )


def test_dependent_rounding_preserves_expected_values():
    trials = 20_000
    expected = np.array([0.2, 1.5, 0.9, 0.35, 2.0])
    sizes = [1, 50, 7, 3, 4]
    groups = np.repeat(np.arange(trials), 5)
    draws = np.random.default_rng(0).integers(2**62, size=5 * trials)
    copies = round_copies(
        np.tile(expected, trials), np.tile(sizes, trials), groups, draws
    ).reshape(-1, 5)
    assert np.allclose(copies @ sizes, expected @ sizes)
    assert (copies % 1 != 0).sum(axis=1).max() == 1
    assert copies.mean(axis=0) == pytest.approx(expected, abs=0.015)


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    results = build_default_mix(
        make_documents_df(spark, rows, ["blank"] * 3 + [None, ""] * 5 + [None])
    ).collect()
    sizes = [(doc_id, len(tokenize(text))) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row["size"]) for row in results], sizes)
    assert {row.copies for row in results if not row["size"]} == {0}
    assert_near_targets(results)


def test_empty_table(spark):
    assert build_default_mix(make_documents_df(spark, [])).collect() == []
