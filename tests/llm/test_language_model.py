"""Test language model scores against a naive context-tree weighting implementation."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from vitalake.llm.language_model import score_texts
from vitalake.llm.queries import language_model_scores


def reference_unigram_scores(rows, is_training):
    counts = Counter(
        word for n, text in rows if is_training(n) for word in [*tokenize(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[word] for word in [*tokenize(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * depth + text.encode().lower() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[position - depth : position][::-1], bits[
                bit_index
            ]


def weighted_probability(events):
    """Compute the context-tree weighting probability, updating the KT estimator bit by bit."""
    kt_prob = 1.0
    counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_prob *= (counts[bit] + 0.5) / (counts.total() + 1)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_prob + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_prob
    )


def reference_context_tree_score(training_texts, text, depth):
    trees = defaultdict(list)
    for prefix, context, bit in (
        event for doc in training_texts for event in extract_bit_contexts(doc, depth)
    ):
        trees[prefix].append((context, bit))
    return sum(
        math.log10(weighted_probability([*trees[prefix], event]))
        - math.log10(weighted_probability(trees[prefix]))
        for prefix, *event in extract_bit_contexts(text, depth)
    )


def test_matches_reference_on_sample_corpus(spark, corpus_dir, corpus):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    results = language_model_scores(spark, corpus_dir).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in results],
        reference_unigram_scores(corpus, is_training),
    )
    assert all(
        row.held_out != is_training(row.doc_id) and row.score < 0 for row in results
    )
    assert 1 < median(row.bits_per_byte for row in results if row.held_out) < 3


@pytest.mark.parametrize(
    ("depth", "broadcast_keys"), [(0, 1000), (3, 1000), (3, 30), (6, 1)]
)
def test_scores_match_reference(spark, depth, broadcast_keys):
    training_texts = ["Abracadabra abracadabra", "a cab, a car", "", "barbarañ"]
    rows = list(enumerate([*training_texts, "abracadabra", "zebra 😀"]))
    docs = make_documents_df(spark, rows)
    results = score_texts(docs, F.col("doc_id") < 4, depth, broadcast_keys).collect()
    expected = {
        doc_id: reference_context_tree_score(training_texts, text, depth)
        for doc_id, text in rows
    }
    assert {row.doc_id: row.score for row in results} == pytest.approx(
        expected, rel=1e-7
    )
    expected_unigrams = reference_unigram_scores(rows, lambda doc_id: doc_id < 4)
    assert_same_rows([(row.doc_id, *row[2:6]) for row in results], expected_unigrams)


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [(n, generate_text(n)) for n in range(50)] + [
        (50, generate_text(50)),
        (51, generate_text(50)[::-1]),
    ]
    results = score_texts(
        make_documents_df(spark, rows), F.col("doc_id") < 50
    ).collect()
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in results}
    assert 2 * bits_per_byte[50] < bits_per_byte[51]


def test_edge_case_rows(spark, as_if_large):
    results = score_texts(
        make_documents_df(spark, make_edge_case_rows()), F.col("doc_id") != 8
    ).collect()
    expected = reference_unigram_scores(
        make_edge_case_rows(), lambda doc_id: doc_id not in (8, None)
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in results], expected)
    assert all(-math.inf < row.score < 0 for row in results)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    [row] = score_texts(
        make_documents_df(spark, [(1, "any text")]), F.lit(False)
    ).collect()
    assert (row.bits_per_byte, row.base_score, row.n_known) == (pytest.approx(8), 0, 0)


def test_empty_table(spark):
    assert score_texts(make_documents_df(spark, []), F.lit(True)).collect() == []
