"""Tests that each pipeline stage operates on whole rows and that the stages run end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, read_table_records
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
    shingles_of,
)
from tests.llm.test_classifiers import EXAMPLES, LABELS

STAGES = dict(corpus_pipeline.STAGES)
DUPLICATE_ROWS = [
    row for row in make_edge_case_rows() if row[1] == generate_text("repeated")
]
NEAR_DUPLICATE_ROW = (40, replace_random_words(generate_text("repeated"), 1))
DROPPED_ROWS_BY_STAGE = {
    "toxicity": [row for row, (_, toxic) in zip(EXAMPLES, LABELS) if toxic],
    "exact_dedup": [(1, None), (2, ""), (None, None), *DUPLICATE_ROWS[1:]],
    "jaccard_join": [(5, "word"), NEAR_DUPLICATE_ROW, *DUPLICATE_ROWS[1:]],
    "decontamination": [
        (None, generate_text("no id")),
        (8, generate_text("other text of a reused id")),
    ],
}


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels_df = spark.createDataFrame(LABELS, "doc_id long, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    benchmark_rows = [
        (item_id, text[:200])
        for item_id, (_, text) in enumerate(DROPPED_ROWS_BY_STAGE["decontamination"])
    ]
    benchmark_df = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("name", DROPPED_ROWS_BY_STAGE)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, side_tables, name
):
    rows = [*make_edge_case_rows(), NEAR_DUPLICATE_ROW, *EXAMPLES]
    docs_df = make_documents_df(spark, rows)
    filtered_df = STAGES[name](spark, docs_df, side_tables)
    expected_df = make_documents_df(
        spark, list((Counter(rows) - Counter(DROPPED_ROWS_BY_STAGE[name])).elements())
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.collect(), expected_df.collect())


def test_source_mix_upsamples_whole_rows(spark, side_tables, as_if_large):
    rows = make_edge_case_rows() + [(50, "a repeated row")] * 20
    docs_df = make_documents_df(spark, rows, [None] * 5 + ["long"] + [None] * 28)
    mixed_df = STAGES["source_mix"](spark, docs_df, side_tables)
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    null_source_rows = [row for row in mixed_df.collect() if row.source is None]
    nonblank_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id != 6 and (text or "").strip()
    ]
    expected = [(*row, copy_no) for row in nonblank_rows for copy_no in (1, 2)]
    assert_same_rows(
        [(row.doc_id, row.text, row.copy_no) for row in null_source_rows], expected
    )

    single_source_df = STAGES["source_mix"](
        spark, make_documents_df(spark, rows[-20:]), side_tables
    )
    assert single_source_df.count() == 30


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, side_tables, name):
    assert (
        STAGES[name](spark, make_documents_df(spark, []), side_tables).collect() == []
    )


def test_pipeline_deduplicates_and_decontaminates_corpus(spark, corpus_dir, corpus):
    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    texts = {row.doc_id: row.text for row in mixed_rows}
    assert texts.items() <= dict(corpus).items() and len(texts) > len(corpus) / 2
    assert len({(row.doc_id, row.copy_no) for row in mixed_rows}) == len(mixed_rows)
    assert len(
        set(brute_force_components(map(shingles_of, texts.values())).values())
    ) == len(texts)
    benchmark_items = [
        row["text"] for row in read_table_records(corpus_dir, "benchmark")
    ]
    assert not any(item in text for item in benchmark_items for text in texts.values())
