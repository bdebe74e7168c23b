"""Size-limited sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import parent_indices
from vitalake.llm.documents import select_texts
from vitalake.llm.words import map_texts, shingles, split_words
from vitalake.operators.reshape import latest_per_key, aggregate_by

_SHINGLE_WORDS = 5


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` texts with their `label`, selected by a hash of the id.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1 are ignored, and an id with
    both is labelled 1. Texts are deduplicated by label and MinHash so that near-duplicates are not
    overrepresented in training.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(label AS int) AS label"
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    shuffled_labels = aggregate_by(
        valid_labels, ["doc_id"], label="max(label)"
    ).orderBy(F.xxhash64("doc_id"))
    examples = select_texts(docs).join(
        F.broadcast(shuffled_labels.limit(max_examples)), "doc_id"
    )
    hashed_examples = map_texts(examples, _with_min_hash, "text string, family long")
    return latest_per_key(
        hashed_examples, ["family", "label"], ["text_hash", "doc_id"]
    ).drop("family")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _with_min_hash(column: pa.Array) -> list:
    words = split_words(column)
    shingle_hashes, bounds = shingles(words.hashes(), words.bounds, _SHINGLE_WORDS)
    min_hashes = np.full(len(column), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, parent_indices(bounds), shingle_hashes.view(np.int64))
    return [column, min_hashes]
