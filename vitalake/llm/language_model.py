"""Text likelihood scoring with a byte-level context-tree model and a unigram baseline.

Both models are tables that map a key (a byte n-gram or a word hash) to a log value. They are built
from corpus-wide counts and can be arbitrarily large. Frequent keys are bounded in number, so they
are broadcast for a map-side lookup. The remaining keys are joined, and are too rare to cause skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import (
    Batches,
    KeyHashTable,
    KeyCounter,
    map_batches,
    numbers,
    concat_ranges,
    to_list_array,
)
from vitalake.llm.context_tree import compute_ngram_probabilities
from vitalake.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, select_texts
from vitalake.llm.words import chunk_batches, sliding_uint64, split_words, text_bytes
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet, stores_only_result

# This byte never occurs in UTF-8. It pads the start of a text and marks its end.
_BOUNDARY_BYTE = b"\xff"

# Word keys are negative and byte n-gram keys are non-negative, so both can share one table.
_WORD_BIT = np.uint64(1 << 63)
_END_OF_TEXT_KEY = -1


@stores_only_result
def score_texts(
    docs: DataFrame, training: Column, depth: int = 3, broadcast_keys: int = 1 << 22
) -> DataFrame:
    """Train on the rows where `training` is true and score all rows, using ASCII-lowercased text.

    `score` is the log10 probability of a text's bytes and end marker, each conditioned on the
    previous `depth` bytes, and `bits_per_byte` is the average code length. `base_score` is the
    add-one smoothed unigram log10 probability of its `n_tokens` tokens (its words plus an end
    marker), of which `n_known` occur among the `train_tokens` training tokens. At most
    `broadcast_keys` keys per model are broadcast; this limit does not affect the result.

    A null text is treated as empty and has only the end marker. Rows with null ids and duplicate
    rows are scored and used for training like any others. With no training rows, the byte
    distribution is uniform. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= depth <= 6:
        raise ValueError("The depth must be between 0 and 6 bytes")
    texts = select_texts(docs, F.coalesce(training, F.lit(False)).alias("training"))
    partial_counts = map_batches(
        texts, partial(_count_keys, depth=depth), "key long, seen long, trained long"
    )
    counts = materialize_as_parquet(
        aggregate_by(partial_counts, ["key"], seen="sum(seen)", trained="sum(trained)"),
        "counts",
    )
    totals = aggregate_by(
        counts,
        [],
        words="coalesce(sum(seen) FILTER (WHERE key < 0), 0)",
        grams="coalesce(sum(seen) FILTER (WHERE key >= 0), 0)",
        tokens="coalesce(sum(trained) FILTER (WHERE key < 0), 0)",
        vocabulary="count_if(key < 0 AND trained > 0)",
    ).first()

    ngram_counts = counts.filter("key >= 0")
    unigram_model = counts.filter("key < 0").withColumn(
        "value", F.expr("log10(trained + 1)")
    )
    model = ngram_counts.join(
        compute_ngram_probabilities(ngram_counts, depth), "key"
    ).unionByName(unigram_model)
    is_frequent_sql = (
        f"seen >= if(key < 0, {totals.words}L, {totals.grams}L) / {broadcast_keys}"
    )
    model = materialize_as_parquet(
        model.selectExpr("key", "value", f"{is_frequent_sql} AS frequent"),
        "language-model",
    )

    return _sum_log_probabilities(texts.drop("training"), model, depth).selectExpr(
        *DOCUMENT_KEY,
        "n_tokens",
        "n_known",
        f"{totals.tokens}L AS train_tokens",
        f"word_sum - n_tokens * log10({totals.tokens + totals.vocabulary + 1}) AS base_score",
        "gram_sum AS score",
        "-gram_sum / log10(2) / n_grams AS bits_per_byte",
    )


def _word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(column)
    keys = np.insert(
        (words.hashes() | _WORD_BIT).view(np.int64), words.bounds[1:], _END_OF_TEXT_KEY
    )
    return keys, words.bounds + np.arange(len(words.bounds))


def _ngram_keys(column: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.ascii_lower(column).cast(pa.binary())
    data, bounds = text_bytes(
        pc.binary_join_element_wise(
            _BOUNDARY_BYTE * depth, lowercased, _BOUNDARY_BYTE, b""
        )
    )
    keys = (sliding_uint64(data) & np.uint64((1 << 8 * depth + 8) - 1)).view(np.int64)
    overrun_indices = concat_ranges(bounds[1:] - depth, np.full(len(column), depth))
    return np.delete(keys, overrun_indices), bounds - depth * np.arange(len(bounds))


def _count_keys(batches: Batches, depth: int) -> Iterator[list]:
    counters = {True: KeyCounter(), False: KeyCounter()}

    def to_output_batches(
        training: bool, key_counts: Iterator[tuple]
    ) -> Iterator[list]:
        return ([keys, counts, counts * training] for keys, counts in key_counts)

    for chunk in chunk_batches(batches):
        for training, counter in counters.items():
            column = chunk["text"].filter(pc.equal(chunk["training"], training))
            if len(column):
                yield from to_output_batches(
                    training, counter.add(_word_keys(column)[0])
                )
                yield from to_output_batches(
                    training, counter.add(_ngram_keys(column, depth)[0])
                )
    for training, counter in counters.items():
        yield from to_output_batches(training, counter.close())


def _sum_log_probabilities(texts: DataFrame, model: DataFrame, depth: int) -> DataFrame:
    """Sum the model's log values per row, separately for words and byte n-grams."""
    frequent_entries = model.filter("frequent").select("key", "value").toArrow()
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        [numbers(column) for column in frequent_entries.columns]
    )

    def score_frequent_keys(batches: Batches) -> Iterator[list]:
        hash_table = KeyHashTable(broadcast_model.value[0])
        values = np.append(broadcast_model.value[1], 0.0)

        def compute_partial_sums(keys: np.ndarray, bounds: np.ndarray) -> list:
            model_indices = hash_table.find(keys)
            rare_indices = np.flatnonzero(model_indices < 0)
            log_values = values[model_indices]
            sums = [
                np.add.reduceat(terms, bounds[:-1])
                for terms in (log_values, log_values > 0)
            ]
            return [
                np.diff(bounds),
                to_list_array(
                    keys[rare_indices], np.searchsorted(rare_indices, bounds)
                ),
                *sums,
            ]

        for chunk in chunk_batches(batches):
            word_columns = compute_partial_sums(*_word_keys(chunk["text"]))
            *ngram_columns, _ = compute_partial_sums(*_ngram_keys(chunk["text"], depth))
            yield [
                *chunk.select(list(DOCUMENT_KEY)).columns,
                *word_columns,
                *ngram_columns,
            ]

    schema = f"""{DOCUMENT_KEY_SCHEMA},
        n_tokens long, rare_words array<long>, word_sum double, n_known long,
        n_grams long, rare_grams array<long>, gram_sum double"""
    partial_scores = map_batches(texts, score_frequent_keys, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = materialize_as_parquet(partial_scores, "partial-scores")
    rare_keys = partial_scores.selectExpr(
        "row", "explode(concat(rare_words, rare_grams)) AS key"
    )
    rare_scores = aggregate_by(
        rare_keys.join(model.filter("NOT frequent"), "key"),
        ["row"],
        more_words="sum(value) FILTER (WHERE key < 0)",
        more_grams="sum(value) FILTER (WHERE key >= 0)",
        more_known="count_if(key < 0 AND value > 0)",
    )
    return partial_scores.join(rare_scores, "row", "left").selectExpr(
        *DOCUMENT_KEY,
        "n_tokens",
        "n_grams",
        "n_known + coalesce(more_known, 0) AS n_known",
        "word_sum + coalesce(more_words, 0) AS word_sum",
        "gram_sum + coalesce(more_grams, 0) AS gram_sum",
    )
