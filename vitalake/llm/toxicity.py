"""Toxicity scoring with a k-nearest-neighbour (k-NN) classifier over TF-IDF vectors.

Toxic content is usually a few words in a text on any topic, so with the full vocabulary the nearest
neighbours would match on topic instead. Feature selection therefore keeps only the terms that are
significantly and substantially more common in toxic examples, as is usual for k-NN classifiers
(Yang and Pedersen, 1997). A term is a word or a short byte prefix of it, which acts as a
language-independent stem. Clean examples containing these terms stay in the index as negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import (
    Batches,
    KeyHashTable,
    KeyCounter,
    counts_to_bounds,
    count_values_per_list,
    from_list_array,
    map_batches,
    numbers,
    parent_indices,
    to_list_array,
)
from vitalake.llm.block_max import BlockMaxIndex
from vitalake.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, select_texts
from vitalake.llm.labelled import sample_labelled_texts, sigmoid
from vitalake.llm.words import (
    ALPHANUMERIC_BYTE_CLASSES,
    chunk_batches,
    hash_spans,
    map_texts,
    split_words,
)
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet, stored_meanwhile

_STEM_BYTES = range(4, 9)
_MIN_EXAMPLES_PER_TERM = 3

# Across n independent terms, the maximum G statistic reaches about 2 ln n by chance. A word and its
# stems are strongly correlated, so the threshold is lower.
_G_PER_LOG_TERMS = 1.4

# Pseudocount for the clean class, so that a few low-similarity neighbours can't dominate the vote.
_VOTE_SMOOTHING = 1.0

_VECTORS_SCHEMA = "terms array<int>, counts array<int>"
_EVIDENCE_COLUMNS = ["doc_id", "label", "similarity"]
_SCORES_SCHEMA = f"""{DOCUMENT_KEY_SCHEMA}, score double, vote double,
    evidence array<struct<doc_id: long, label: int, similarity: double>>"""


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    min_rate_ratio: float = 32,
) -> DataFrame:
    """Return a `score` per row: the estimated probability that it is toxic (1 in `labels`).

    The index holds up to `max_examples` examples from `sample_labelled_texts`. The vocabulary has
    up to `max_terms` terms that are at least `min_rate_ratio` times as common in toxic examples;
    weaker terms would outweigh the discriminative ones. Document frequencies are computed over all
    of `docs`. `evidence` lists the top `neighbours` examples by exact cosine similarity, and `vote`
    weights their labels by squared similarity. Platt scaling, fitted on the examples' leave-one-out
    votes, converts the vote to the score.

    Identical texts get the same score regardless of id, including null ids; ties between neighbours
    are broken deterministically. Null and empty texts have no evidence and the minimum vote.
    Without any labels all scores are 0. Other columns are ignored, and empty input returns no rows.
    """
    with stored_meanwhile(sample_labelled_texts(docs, labels, max_examples)) as sample:
        vocabulary = _select_toxic_terms(sample, max_terms, min_rate_ratio)
        count_terms = partial(_count_terms, vocabulary=KeyHashTable(vocabulary))
        examples = map_texts(sample, count_terms, _VECTORS_SCHEMA).toArrow()
    vectors = materialize_as_parquet(
        map_texts(select_texts(docs), count_terms, _VECTORS_SCHEMA), "term-counts"
    )
    classifier = _KnnClassifier(
        examples, _compute_idf(vectors, len(vocabulary)), neighbours
    )
    return map_batches(vectors, partial(map, classifier.judge), _SCORES_SCHEMA)


def fit_calibration(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Smoothed targets limit overfitting on few labels."""
    positives = labels.sum()
    if positives in (0, len(labels)):
        return np.array([0.0, math.inf if positives else -math.inf])
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        coefficients += step / max(1.0, abs(step).max())
    return coefficients


class _KnnClassifier:
    """A k-NN classifier over indexed examples, with votes calibrated to probabilities."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, neighbours: int):
        examples = examples.sort_by(
            [("text_hash", "ascending"), ("label", "ascending")]
        )
        self._ids = numbers(examples["doc_id"])
        self._labels = numbers(examples["label"])
        self._rarity, self._neighbours = idf, neighbours
        self._index = BlockMaxIndex(*self._unit_vectors(examples))
        leave_one_out_votes = self._votes(*self._search(examples, leave_one_out=True))
        self._slope, self._offset = fit_calibration(leave_one_out_votes, self._labels)

    def judge(self, batch: pa.RecordBatch) -> list:
        """Return the document key, score, vote and evidence columns for a batch of term counts."""
        indices, similarities, bounds = self._search(batch)
        votes = self._votes(indices, similarities, bounds)
        fields = [self._ids[indices], self._labels[indices], similarities]
        evidence = to_list_array(
            pa.StructArray.from_arrays(fields, _EVIDENCE_COLUMNS), bounds
        )
        scores = sigmoid(self._slope * votes + self._offset)
        return [*batch.select(list(DOCUMENT_KEY)).columns, scores, votes, evidence]

    def _unit_vectors(self, batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
        (terms, bounds), (counts, _) = from_list_array(batch["terms"]), from_list_array(
            batch["counts"]
        )
        weights = (1 + np.log(counts)) * self._rarity[terms]
        row_indices = parent_indices(bounds)
        return (
            terms,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
            bounds,
        )

    def _search(
        self, batch: pa.Table | pa.RecordBatch, leave_one_out: bool = False
    ) -> tuple[np.ndarray, ...]:
        terms, weights, bounds = self._unit_vectors(batch)
        indices = [np.empty(0, np.intp)]
        similarities = [np.empty(0)]
        counts = np.zeros(len(batch), int)
        k = self._neighbours + leave_one_out
        for row, (start, stop) in enumerate(pairwise(bounds.tolist())):
            if start < stop:
                nearest, cosines = self._index.search(
                    terms[start:stop], weights[start:stop], k
                )
                eligible = np.flatnonzero(nearest != (row if leave_one_out else -1))
                indices.append(nearest[eligible[: self._neighbours]])
                similarities.append(cosines[eligible[: self._neighbours]])
                counts[row] = len(indices[-1])
        return (
            np.concatenate(indices),
            np.concatenate(similarities),
            counts_to_bounds(counts),
        )

    def _votes(
        self, indices: np.ndarray, similarities: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        row_indices = parent_indices(bounds)
        weights = similarities**2
        row_count = len(bounds) - 1
        toxic_weights = np.bincount(
            row_indices, weights * self._labels[indices], row_count
        )
        return toxic_weights / (
            np.bincount(row_indices, weights, row_count) + _VOTE_SMOOTHING
        )


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's words and their prefix stems, returning the hashes and per-text bounds."""
    words = split_words(column, ALPHANUMERIC_BYTE_CLASSES)
    word_lengths = words.stops - words.starts
    lengths = np.column_stack(
        [
            word_lengths,
            *(np.where(word_lengths > stem, stem, 0) for stem in _STEM_BYTES),
        ]
    )
    term_indices = np.flatnonzero(lengths)
    word_indices = term_indices // lengths.shape[1]
    hashes = hash_spans(
        words.data, words.starts[word_indices], lengths.ravel()[term_indices]
    )
    return hashes.view(np.int64), np.searchsorted(word_indices, words.bounds)


def _count_terms(column: pa.Array, vocabulary: KeyHashTable) -> list[pa.Array]:
    hashes, bounds = _hash_terms(column)
    terms = vocabulary.find(hashes)
    known = np.flatnonzero(terms >= 0)
    terms, counts, bounds = count_values_per_list(
        terms[known], np.searchsorted(known, bounds)
    )
    return [to_list_array(terms, bounds), to_list_array(counts, bounds)]


def _count_terms_by_label(batches: Batches) -> Iterator[list]:
    counters = {0: KeyCounter(), 1: KeyCounter()}

    def to_columns(label: int, term_counts: Iterator[tuple]) -> Iterator[list]:
        return (
            [terms, counts * label, counts * (1 - label)]
            for terms, counts in term_counts
        )

    for chunk in chunk_batches(batches):
        terms, _, bounds = count_values_per_list(*_hash_terms(chunk["text"]))
        term_labels = np.repeat(numbers(chunk["label"]), np.diff(bounds))
        for label, counter in counters.items():
            yield from to_columns(label, counter.add(terms[term_labels == label]))
    for label, counter in counters.items():
        yield from to_columns(label, counter.close())


def _select_toxic_terms(
    sample: DataFrame, max_terms: int, min_rate_ratio: float
) -> np.ndarray:
    """Select terms associated with the toxic class by a G-test adjusted for multiple testing."""
    n_toxic, n_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64)
    partial_counts = map_batches(
        sample, _count_terms_by_label, "term long, toxic long, clean long"
    )
    counts = aggregate_by(
        partial_counts, ["term"], toxic="sum(toxic)", clean="sum(clean)"
    )

    def entropy_sql(a: str, b: str) -> str:
        parts = (f"if({n} = 0, 0, ({n}) * ln(({a} + {b}) / ({n})))" for n in (a, b))
        return f"({' + '.join(parts)})"

    split_entropy = f"{entropy_sql('toxic', 'clean')} + {entropy_sql(f'{n_toxic} - toxic', f'{n_clean} - clean')}"
    with stored_meanwhile(
        counts.filter(f"toxic + clean >= {_MIN_EXAMPLES_PER_TERM}")
    ) as candidates:
        selected = (
            candidates.withColumn(
                "g",
                F.expr(
                    f"2 * ({entropy_sql(str(n_toxic), str(n_clean))} - ({split_entropy}))"
                ),
            )
            .filter(F.col("g") >= _G_PER_LOG_TERMS * math.log(candidates.count() + 1))
            .filter(f"toxic / {n_toxic} >= {min_rate_ratio}D * clean / {n_clean}")
            .orderBy(F.desc("g"), "term")
            .limit(max_terms)
        )
        return np.array([row.term for row in selected.collect()], np.int64)


def _compute_idf(vectors: DataFrame, term_count: int) -> np.ndarray:
    doc_frequencies = np.zeros(term_count)
    for term, count in (
        vectors.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = count
    return 1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))
