"""Paragraph and passage deduplication with MinHash LSH, keeping the earliest document's copy.

Paragraphs whose signatures collide in a band are verified by exact Jaccard similarity, and matches
are clustered into connected components. This misses passages embedded in otherwise unrelated
paragraphs, whose overall similarity is too low. A second pass therefore buckets the remaining text
by the MinHash of each sliding word window and compares the colliding windows in full.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_bounds,
    from_list_array,
    map_batches,
    mix64,
    numbers,
    parent_indices,
    concat_ranges,
    find_run_bounds,
    sliding_minimum,
)
from vitalake.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_on_document_key,
    merge_spans,
    select_texts,
    remove_spans,
)
from vitalake.llm.exchange import find_shared_keys, with_leaders
from vitalake.llm.tiles import cluster_similar_nodes
from vitalake.llm.words import (
    TokenizedTexts,
    chunk_batches,
    compute_digests,
    shingles,
    split_words,
)
from vitalake.operators.lookup import broadcast_if_small, fits_broadcast, lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet, stores_only_result

# Deliberately low, so that enough buckets are allocated.
_ESTIMATED_BYTES_PER_WORD = 4


class LshBanding(NamedTuple):
    """LSH parameters for a MinHash signature of `bands` bands with `rows` hashes each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class _Paragraphs(NamedTuple):
    """The `text` index, byte span, word count and shingles of each non-blank line in a batch."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    words: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray


def tune_banding(similarity: float, recall: float, max_hashes: int) -> LshBanding:
    """Return the most selective banding reaching `recall` at `similarity` within `max_hashes`."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if LshBanding(bands, rows).recall(similarity) >= recall:
                return LshBanding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes can't give a recall of {recall} at {similarity}"
    )


def deduplicate_passages(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    min_words: int = 50,
    recall: float = 0.999,
    max_hashes: int = 64,
) -> DataFrame:
    """Remove paragraphs and passages that already occur in a document with a smaller id.

    Each line is a paragraph. Two paragraphs match if their `width`-word shingles are at least
    `percent` percent similar, and each match is detected with probability at least `recall`. A
    paragraph is a duplicate if it transitively matches one in an earlier document. Consecutive
    duplicates are removed if they total at least `min_words`, which preserves isolated greetings
    and license lines. A second pass removes any `min_words` consecutive words still present in an
    earlier document. Matching ignores whitespace and ASCII case, and identifies word sequences by
    64-bit hashes.

    Returns the remaining `text`, `n_bytes`, `removed_bytes`, `removed_paragraphs` and
    `removed_passages` for each row. Null texts become empty. Rows with the same id are not
    deduplicated against each other, and nothing is removed from rows with a null id. Other columns
    are ignored, and empty input returns no rows.
    """
    rows = select_texts(docs).withColumn(
        "n_bytes", F.expr("bigint(octet_length(text))")
    )
    banding = tune_banding(percent / 100, recall, max_hashes)
    duplicate_spans = _repeated_paragraphs(
        _filter_non_null_ids(rows), banding, width, percent, min_words
    )
    rows = _remove_duplicate_spans(rows, duplicate_spans, "removed_paragraphs")
    if not fits_broadcast(duplicate_spans):
        # The join shuffles all texts. Materialize it so the four passes below don't each repeat it.
        rows = materialize_as_parquet(rows, "cut-texts")
    rows = _remove_duplicate_spans(
        rows,
        _repeated_passages(_filter_non_null_ids(rows), min_words),
        "removed_passages",
    )
    return rows.withColumn("removed_bytes", F.expr("n_bytes - octet_length(text)"))


def _filter_non_null_ids(rows: DataFrame) -> DataFrame:
    return rows.filter("doc_id IS NOT NULL").select(*DOCUMENT_KEY, "text")


def _remove_duplicate_spans(
    rows: DataFrame, spans: DataFrame, count_column: str
) -> DataFrame:
    deduplicated = remove_spans(join_on_document_key(rows, spans))
    return deduplicated.withColumn("text", F.col("kept").cast("string")).select(
        *rows.columns, F.coalesce("pieces", F.lit(0)).cast("long").alias(count_column)
    )


@stores_only_result
def _repeated_paragraphs(
    rows: DataFrame, banding: LshBanding, width: int, percent: int, min_words: int
) -> DataFrame:
    paragraphs = materialize_as_parquet(_explode_paragraphs(rows, width), "paragraphs")
    compute_band_keys = partial(_band_keys, width=width, banding=banding)
    collisions = materialize_as_parquet(
        find_shared_keys(rows, compute_band_keys, paragraphs.count() * banding.bands),
        "collisions",
    )
    components = _find_verified_components(rows, paragraphs, collisions, width, percent)
    return _find_duplicate_runs(paragraphs, components, min_words)


def _split_paragraphs(column: pa.Array, width: int) -> _Paragraphs:
    words = split_words(column)
    line_starts = np.union1d(
        np.flatnonzero(words.data == ord("\n")) + 1, words.text_bounds
    )
    word_counts = np.diff(np.searchsorted(words.starts, line_starts))
    starts = line_starts[:-1][word_counts > 0]
    stops = line_starts[1:][word_counts > 0]
    text_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    word_counts = word_counts[word_counts > 0]
    text_offsets = words.text_bounds[text_indices]
    shingle_arrays = shingles(words.hashes(), counts_to_bounds(word_counts), width)
    return _Paragraphs(
        text_indices,
        starts - text_offsets,
        stops - text_offsets,
        word_counts,
        *shingle_arrays,
    )


def _explode_paragraphs(rows: DataFrame, width: int) -> DataFrame:
    """Return one row per paragraph. Paragraphs with the same word sequence share a `node` id."""

    def build_paragraph_columns(chunk: pa.RecordBatch) -> list:
        paragraphs = _split_paragraphs(chunk["text"], width)
        positions = concat_ranges(0, np.diff(find_run_bounds(paragraphs.text)))
        key_columns = chunk.select(list(DOCUMENT_KEY)).take(paragraphs.text).columns
        nodes = compute_digests(paragraphs.shingles, paragraphs.bounds)
        return [
            *key_columns,
            positions,
            paragraphs.start,
            paragraphs.stop,
            paragraphs.words,
            nodes,
        ]

    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, place int, start int, stop int, words int, node long"
    )
    return map_batches(
        rows,
        lambda batches: map(build_paragraph_columns, chunk_batches(batches)),
        schema,
    )


def _band_keys(
    chunk: pa.RecordBatch, width: int, banding: LshBanding
) -> tuple[np.ndarray, ...]:
    paragraphs = _split_paragraphs(chunk["text"], width)
    shingle_hashes = paragraphs.shingles.astype(np.uint32)
    multipliers = (
        (mix64(np.arange(math.prod(banding))) | 1).astype(np.uint32).reshape(banding)
    )
    keys = np.empty((len(paragraphs.text), banding.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        key = np.full(len(paragraphs.text), band, np.uint64)
        for multiplier in band_multipliers:
            key = mix64(key) + np.minimum.reduceat(
                shingle_hashes * multiplier, paragraphs.bounds[:-1]
            )
        keys[:, band] = key
    return keys.ravel(), np.repeat(
        compute_digests(paragraphs.shingles, paragraphs.bounds), banding.bands
    )


def _find_verified_components(
    rows: DataFrame,
    paragraphs: DataFrame,
    collisions: DataFrame,
    width: int,
    percent: int,
) -> DataFrame:
    """Cluster the LSH candidates by exact Jaccard similarity.

    Buckets with the same minimum node id are verified as one group rather than once per band.
    """
    groups = with_leaders(collisions).selectExpr("leader AS group", "holder AS node")
    groups = materialize_as_parquet(groups.distinct(), "band-groups")
    locations = aggregate_by(
        lookup_join(paragraphs, groups.select("node"), ["node"], "semi"),
        ["node"],
        first="min(struct(doc_id, text_hash, start, stop, words AS size))",
    )
    locations = materialize_as_parquet(
        locations.select("node", "first.*"), "candidate-places"
    )
    candidate_spans = aggregate_by(
        locations, DOCUMENT_KEY, wanted="collect_list(struct(node, start, stop))"
    )
    nodes = (
        join_on_document_key(
            rows, materialize_as_parquet(candidate_spans, "candidate-ids"), "inner"
        )
        .selectExpr("binary(text) AS bytes", "wanted")
        .selectExpr("bytes", "inline(wanted)")
        .selectExpr("node", "string(substring(bytes, start + 1, stop - start)) AS text")
        .dropDuplicates(["node"])
    )
    members = materialize_as_parquet(
        groups.join(locations.select("node", "size"), "node"), "candidates"
    )
    return cluster_similar_nodes(
        members, materialize_as_parquet(nodes, "candidate-texts"), width, percent
    )


def _find_duplicate_runs(
    paragraphs: DataFrame, components: DataFrame, min_words: int
) -> DataFrame:
    """Return per-document spans and paragraph counts of duplicate runs of at least `min_words`."""
    clustered = lookup_join(paragraphs, components, ["node"], "left")
    clustered = clustered.withColumn("root", F.coalesce("root", "node"))
    doc_id_ranges = aggregate_by(
        clustered, ["root"], keeper="min(doc_id)", latest="max(doc_id)"
    )
    canonical_docs = materialize_as_parquet(
        doc_id_ranges.filter("keeper < latest").drop("latest"), "keepers"
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("place")
    duplicates = (
        lookup_join(clustered, canonical_docs, ["root"])
        .filter("doc_id > keeper")
        .distinct()
        .withColumn("run", F.col("place") - F.row_number().over(document_window))
    )
    runs = aggregate_by(
        duplicates,
        [*DOCUMENT_KEY, "run"],
        start="min(start)",
        stop="max(stop)",
        words="sum(words)",
        paragraphs="count(*)",
    )
    return merge_spans(
        runs.filter(F.col("words") >= min_words), DOCUMENT_KEY, pieces="sum(paragraphs)"
    )


def _hash_windows(words: TokenizedTexts, length: int) -> tuple[np.ndarray, ...]:
    """Return the text index, first word index, hash and MinHash of each `length`-word window.

    The MinHash uses shingles of half the window length, so adjacent windows usually share it
    while unrelated windows rarely collide.
    """
    window_counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    shingle_width = (length + 1) // 2
    shingle_hashes, _ = shingles(words.hashes(), words.bounds[[0, -1]], shingle_width)
    window_hashes = (
        mix64(shingle_hashes[window_starts]) * GOLDEN_GAMMA
        + shingle_hashes[window_starts + length - shingle_width]
    )
    minhashes = sliding_minimum(shingle_hashes, length - shingle_width + 1)[
        window_starts
    ]
    return (
        parent_indices(counts_to_bounds(window_counts)),
        window_starts,
        window_hashes.view(np.int64),
        minhashes.view(np.int64),
    )


@stores_only_result
def _repeated_passages(rows: DataFrame, length: int) -> DataFrame:
    """Return per-document merged spans of windows seen in an earlier document, and their count."""

    def compute_band_keys(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text_indices, _, _, minhashes = _hash_windows(
            split_words(chunk["text"]), length
        )
        run_starts = find_run_bounds(text_indices, minhashes)[:-1]
        return minhashes[run_starts], numbers(chunk["doc_id"])[text_indices[run_starts]]

    def hash_candidate_windows(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text_indices, _, window_hashes, minhashes = _hash_windows(
            split_words(chunk["text"]), length
        )
        is_candidate = _is_in_key_list(minhashes, text_indices, chunk["keys"])
        return (
            window_hashes[is_candidate],
            numbers(chunk["doc_id"])[text_indices[is_candidate]],
        )

    def extract_duplicate_spans(chunk: pa.RecordBatch) -> list:
        words = split_words(chunk["text"])
        text_indices, window_starts, window_hashes, _ = _hash_windows(words, length)
        is_duplicate = _is_in_key_list(window_hashes, text_indices, chunk["keys"])
        text_indices = text_indices[is_duplicate]
        window_starts = window_starts[is_duplicate]
        text_offsets = words.text_bounds[text_indices]
        starts = words.starts[window_starts] - text_offsets
        stops = words.stops[window_starts + length - 1] - text_offsets
        return [
            *chunk.select(list(DOCUMENT_KEY)).take(text_indices).columns,
            starts,
            stops,
        ]

    windows_per_key = max(length // 4, 1)
    estimated_words = (
        rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _ESTIMATED_BYTES_PER_WORD
    collisions = _collect_keys_by_document(
        find_shared_keys(rows, compute_band_keys, estimated_words // windows_per_key)
    )
    estimated_windows = (
        collisions.agg(F.sum(F.size("keys"))).first()[0] or 0
    ) * windows_per_key
    candidates = rows.join(broadcast_if_small(collisions), "doc_id")
    candidates = materialize_as_parquet(candidates, "suspect-texts")
    duplicate_keys = _collect_keys_by_document(
        find_shared_keys(
            candidates, hash_candidate_windows, estimated_windows, with_first=False
        )
    )
    duplicate_spans = map_batches(
        candidates.drop("keys").join(broadcast_if_small(duplicate_keys), "doc_id"),
        lambda batches: map(extract_duplicate_spans, chunk_batches(batches)),
        f"{DOCUMENT_KEY_SCHEMA}, start int, stop int",
    )
    return merge_spans(duplicate_spans, DOCUMENT_KEY).withColumn(
        "pieces", F.size("starts")
    )


def _collect_keys_by_document(shared_keys: DataFrame) -> DataFrame:
    doc_keys = shared_keys.withColumnRenamed("holder", "doc_id")
    return materialize_as_parquet(
        aggregate_by(doc_keys, ["doc_id"], keys="collect_set(key)"), "window-keys"
    )


def _is_in_key_list(
    keys: np.ndarray, text_indices: np.ndarray, key_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the keys that appear in their own text's key list."""
    flat_keys, bounds = from_list_array(key_lists)
    return np.isin(keys + text_indices, flat_keys + parent_indices(bounds))
