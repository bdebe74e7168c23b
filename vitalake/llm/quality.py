"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). In
each epoch, every shard trains independently from the same initial state, and Spark averages the
resulting deltas (iterative parameter mixing).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import (
    Batches,
    count_values_per_list,
    from_list_array,
    map_batches,
    mix64,
    numbers,
    parent_indices,
    to_list_array,
)
from vitalake.llm.documents import select_texts
from vitalake.llm.labelled import sample_labelled_texts, sigmoid
from vitalake.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    TokenizedTexts,
    map_texts,
    split_words,
    text_bytes,
)
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import stored_meanwhile

_EXAMPLES_PER_SHARD = 5_000

# Each token yields a word unigram, a word bigram, a shape unigram and a shape bigram.
_NGRAMS_PER_TOKEN = 4

# Token class by first byte: punctuation, digit, uppercase letter or other letter.
_FIRST_BYTE_CLASSES = np.array(
    [
        (
            3
            if byte > 127
            else chr(byte).isdigit() + 2 * chr(byte).isupper() + 3 * chr(byte).islower()
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class FtrlParams:
    """Learning rate `alpha / (beta + sqrt(sum of squared gradients))` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(
        self, linear_terms: np.ndarray, squared_grads: np.ndarray
    ) -> np.ndarray:
        """Return the FTRL weights, which minimise the cumulative loss plus regularisation."""
        thresholded = np.clip(linear_terms, -self.l1, self.l1) - linear_terms
        return thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` (linear terms and squared gradient sums) in place with one example."""
        linear_terms = state[0, features]
        squared_grads = state[1, features]
        weights = self.weights(linear_terms, squared_grads)
        gradient = (sigmoid(weights @ values) - label) * values
        new_squared_grads = squared_grads + gradient**2
        sigma = (np.sqrt(new_squared_grads) - np.sqrt(squared_grads)) / self.alpha
        state[0, features], state[1, features] = (
            linear_terms + gradient - sigma * weights,
            new_squared_grads,
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    hash_bits: int = 18,
    epochs: int = 4,
    ftrl: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Train on `sample_labelled_texts` and return `2 ** hash_bits` weights, then the intercept.

    Sharding and example order are derived from the texts, so the result is independent of input
    partitioning. All weights are 0 if there are no usable labels.
    """
    state = np.zeros((2, (1 << hash_bits) + 1))
    with stored_meanwhile(sample_labelled_texts(docs, labels, max_examples)) as sample:
        num_shards = max(-(-sample.count() // _EXAMPLES_PER_SHARD), 1)
        sharded = sample.repartitionById(
            num_shards, F.pmod(F.hash("text_hash"), F.lit(num_shards))
        )
        featurize = partial(_extract_feature_lists, hash_bits=hash_bits)
        examples = map_texts(
            sharded, featurize, "features array<int>, counts array<int>"
        ).persist()
        try:
            for epoch in range(epochs):
                state = (
                    state + _sum_state_deltas(examples, state, ftrl, epoch) / num_shards
                )
        finally:
            examples.unpersist()
    return ftrl.weights(*state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute each row's `score`, the probability of label 1, in one scan without a shuffle.

    Identical texts get the same score regardless of id, including null ids. Null and empty texts
    are scored on the intercept alone. Other columns are ignored, and empty input returns no rows.
    """
    hash_bits = len(weights).bit_length() - 1

    def score_batch(column: pa.Array) -> list[np.ndarray]:
        features, counts, bounds = _extract_features(column, hash_bits)
        contributions = weights[features] * _normalize_counts(counts, bounds)
        return [
            sigmoid(
                np.bincount(parent_indices(bounds), contributions, len(column))
                + weights[-1]
            )
        ]

    return map_texts(select_texts(docs), score_batch, "score double")


def _extract_features(column: pa.Array, hash_bits: int) -> tuple[np.ndarray, ...]:
    """Return each text's distinct features, their counts, and the per-text bounds into both."""
    words = split_words(column, PUNCTUATION_BYTE_CLASSES)
    unigrams = words.hashes()
    bigrams = _extend_ngrams(unigrams, unigrams, words.bounds)
    shapes = _hash_token_shapes(
        column, words, _extend_ngrams(bigrams, unigrams, words.bounds)
    )
    ngrams = np.column_stack(
        [unigrams, bigrams, shapes, _extend_ngrams(shapes, shapes, words.bounds)]
    )
    features = (ngrams.ravel() >> (64 - hash_bits)).astype(np.int32)
    return count_values_per_list(features, words.bounds * _NGRAMS_PER_TOKEN)


def _extend_ngrams(
    ngrams: np.ndarray, tokens: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Hash each token together with the preceding n-gram in the same text."""
    prefixes = np.insert(ngrams, 0, 0)
    prefixes[bounds] = 0
    return mix64(prefixes[:-1] * 3 + tokens)


def _hash_token_shapes(
    column: pa.Array, words: TokenizedTexts, trigrams: np.ndarray
) -> np.ndarray:
    """Hash each token's class, length bucket, and whether it ends a line or a repeated trigram.

    Shapes capture all-caps text, lists and repetition independently of vocabulary.
    """
    data, _ = text_bytes(column)
    is_line_end = np.append(data == ord("\n"), True)
    is_line_end[words.text_bounds] = True
    keys = trigrams.view(np.int64) + parent_indices(words.bounds)
    order = np.argsort(keys)
    equals_previous = keys[order[1:]] == keys[order[:-1]]
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[1:][equals_previous]] = is_repeated[
        order[:-1][equals_previous]
    ] = True
    length_bucket = np.minimum(words.stops - words.starts, 9) // 3
    shape = (
        2 * (4 * _FIRST_BYTE_CLASSES[data[words.starts]] + length_bucket)
        + is_line_end[words.stops]
    )
    return mix64(2 * shape + is_repeated)


def _normalize_counts(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative frequencies, giving each text unit L2 norm."""
    text_indices = parent_indices(bounds)
    return np.sqrt(counts / np.bincount(text_indices, counts)[text_indices])


def _extract_feature_lists(column: pa.Array, hash_bits: int) -> list[pa.Array]:
    features, counts, bounds = _extract_features(column, hash_bits)
    return [to_list_array(features, bounds), to_list_array(counts, bounds)]


def _sum_state_deltas(
    examples: DataFrame, state: np.ndarray, ftrl: FtrlParams, epoch: int
) -> np.ndarray:
    """Train each partition for one epoch and return the sum of the state deltas."""
    shuffled = examples.sortWithinPartitions(
        F.xxhash64("text_hash", "label", F.lit(epoch))
    )
    train = partial(_train_partition, start=state, ftrl=ftrl)
    deltas = map_batches(shuffled, train, "feature int, linear float, squares float")
    feature_sums = aggregate_by(
        deltas, ["feature"], linear="sum(linear)", squares="sum(squares)"
    )
    features, *totals = map(numbers, feature_sums.toArrow().columns)
    total_delta = np.zeros_like(state)
    total_delta[:, features] = totals
    return total_delta


def _train_partition(
    batches: Batches, start: np.ndarray, ftrl: FtrlParams
) -> Iterator[list]:
    state = start.copy()
    intercept_index = start.shape[1] - 1
    for batch in batches:
        (features, bounds), (counts, _) = from_list_array(
            batch["features"]
        ), from_list_array(batch["counts"])
        for (begin, end), label in zip(pairwise(bounds), batch["label"].to_pylist()):
            values = _normalize_counts(counts[begin:end], np.array([0, end - begin]))
            active_features = np.append(features[begin:end], intercept_index)
            ftrl.learn(state, active_features, np.append(values, 1), label)
    updated_features = np.flatnonzero((state != start).any(axis=0))
    yield [updated_features, *(state - start)[:, updated_features].copy()]
