"""Test the toxicity and quality classifiers for held-out accuracy and label leakage."""

import zlib

import numpy as np
import pytest

from tests.compare import assert_same_rows, read_table_records
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)
from vitalake.llm.labelled import sample_labelled_texts
from vitalake.llm.quality import FtrlParams, score_quality, train_quality
from vitalake.llm.queries import quality_scores, toxicity_scores
from vitalake.llm.toxicity import fit_calibration, score_toxicity

# Made-up words that stand in for insults.
INSULTS = ["grawlix", "quimp", "jarn"]
EXAMPLES = [
    (
        100 + n,
        generate_text(n, 30)
        + (f" {INSULTS[n % 3]} {INSULTS[n % 7 % 3]}" if n % 4 == 0 else ""),
    )
    for n in range(200)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in EXAMPLES]
CLASSIFIER_CASES = [(toxicity_scores, "toxic", 4, 2), (quality_scores, "quality", 5, 0)]


def quality(docs, labels):
    return score_quality(docs, train_quality(docs, labels))


@pytest.mark.parametrize(("report", "label", "folds", "fold"), CLASSIFIER_CASES)
def test_held_out_accuracy_on_sample_corpus(
    spark, data_dir, report, label, folds, fold
):
    results = {
        row.doc_id: row for row in report(spark, str(data_dir / "sf0.1")).collect()
    }
    for doc_id, row in results.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_table_records(data_dir / "sf0.1", "labels")
    held_out = [row for row in labels if results[row["doc_id"]].held_out]
    for value in (0, 1):
        correct = [
            results[row["doc_id"]].predicted == value
            for row in held_out
            if row[label] == value
        ]
        assert np.mean(correct) > 0.9
    assert (
        np.mean([(results[row["doc_id"]].score - row[label]) ** 2 for row in held_out])
        < 0.02
    )


@pytest.mark.parametrize(("report", "label", "folds", "fold"), CLASSIFIER_CASES)
def test_scores_ignore_held_out_labels_and_row_order(
    spark, tmp_path, report, label, folds, fold
):
    results = []
    for flip in (0, 1):
        labels = [
            (n, y ^ flip * (zlib.crc32(b"%d" % n) % folds == fold)) for n, y in LABELS
        ]
        labels = make_labels_df(spark, labels).withColumnRenamed("label", label)
        labels.write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        docs = make_documents_df(spark, EXAMPLES).repartition(1 + 3 * flip)
        docs.write.parquet(f"{tmp_path}/{flip}/documents.parquet")
        results.append(report(spark, f"{tmp_path}/{flip}").collect())
    assert_same_rows(*results)


@pytest.mark.parametrize("classify", [score_toxicity, quality])
def test_edge_case_rows_and_labels(spark, classify):
    rows = (
        EXAMPLES
        + make_edge_case_rows()
        + [(None, EXAMPLES[0][1]), (20, EXAMPLES[0][1])]
    )
    labels = LABELS + [
        (None, 1),
        (1, 0),
        (2, None),
        (6, 0),
        (7, 0),
        (7, 0),
        (8, 5),
        (999, 1),
    ]
    results = classify(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    scores_by_hash = {row.text_hash: row.score for row in results}
    assert all(row.score == scores_by_hash[row.text_hash] for row in results)
    scores = {row.doc_id: row.score for row in results}
    assert scores[20] > 0.5 > scores[7]


@pytest.mark.parametrize(("classify", "score"), [(score_toxicity, 0), (quality, 0.5)])
def test_empty_tables(spark, classify, score):
    assert (
        classify(make_documents_df(spark, []), make_labels_df(spark, LABELS)).collect()
        == []
    )
    unlabelled = classify(
        make_documents_df(spark, [(1, "text"), (2, None)]), make_labels_df(spark, [])
    )
    assert [row.score for row in unlabelled.collect()] == [score, score]


def test_evidence_lists_examples_with_matching_insults(spark):
    rows = EXAMPLES + [(1, "You QUIMP!"), (2, "grawlixes"), (3, generate_text("clean"))]
    rows += [(4, generate_text("long", 2000) + " jarn")]
    scores = score_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, LABELS), neighbours=3
    )
    results = {row.doc_id: row for row in scores.collect()}
    texts = dict(rows)
    assert (
        min(results[doc_id].score for doc_id in (1, 2, 4)) > 0.9
        and results[3].score < 0.05
    )
    assert all(
        texts[neighbour.doc_id].endswith("quimp quimp")
        for neighbour in results[1].evidence
    )
    assert [neighbour[1:] for neighbour in results[1].evidence] == [
        (1, pytest.approx(1))
    ] * 3
    assert results[3].evidence == []


def test_sampling_limits_size_and_near_duplicates(spark):
    rows = EXAMPLES + [
        (1000 + n, replace_random_words(generate_text("flood", 300), n))
        for n in range(100)
    ]
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(spark, [(n, 1) for n, _ in rows])
    assert sample_labelled_texts(docs, make_labels_df(spark, LABELS), 25).count() == 25
    assert 200 < sample_labelled_texts(docs, labels, 1000).count() < 215


def test_calibration_recovers_positive_rates():
    votes = np.repeat([0.0, 1.0], 5000)
    labels = np.repeat([0, 1, 0, 1], [4500, 500, 1000, 4000])
    slope, intercept = fit_calibration(votes, labels)
    assert 1 / (1 + np.exp([-intercept, -intercept - slope])) == pytest.approx(
        [0.1, 0.8], abs=1e-3
    )


def test_ftrl_step_matches_manual_calculation():
    # The gradients are -0.5 and -0.05. The L1 penalty of 0.1 keeps the second weight at 0, and the
    # first becomes (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1).
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=1)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 1]), np.array([1, 0.1]), 1)
    assert ftrl.weights(*state) == pytest.approx([0.1, 0, 0])
