"""Exact substring deduplication across documents, using a distributed sparse suffix array.

Each minimum-length window is anchored at its minimizer, the 16-byte gram with the lowest hash.
Identical windows have their anchor at the same offset, so sorting only the anchored suffixes (about
one in eighteen) finds every match. Each suffix stores the bytes of the windows it anchors, so
matches are verified on bytes rather than hashes.

Suffixes are range-partitioned on their leading bytes using sampled splitters, and each bucket is
sorted with multikey quicksort. A splitter can separate suffixes with the same prefix, which spreads
a very frequent passage over several buckets. Unmatched windows at a bucket boundary are therefore
compared again across buckets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    map_batches,
    mix64,
    numbers,
    find_run_bounds,
    sliding_minimum,
)
from vitalake.llm.documents import (
    DOCUMENT_KEY,
    merge_spans,
    with_global_rank,
    get_shuffle_partitions,
    select_texts,
    remove_spans,
)
from vitalake.llm.exchange import shuffle_records
from vitalake.llm.multikey import bytes_to_digits, multikey_ranks
from vitalake.llm.words import sliding_uint64, text_bytes
from vitalake.operators.lookup import broadcast_if_small, lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet, stores_only_result

_GRAM_BYTES = 16
_PARTITION_KEY_DTYPE = np.dtype(f"S{_GRAM_BYTES + 8}")
_BLOCK_BYTES = 1 << 16
_SAMPLES_PER_BUCKET = 64
_MIN_SAMPLES_PER_BUCKET = 8
_SPANS_SCHEMA = "doc_id long, variant long, start int, stop int, window binary"


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_suffixes: int = 250_000,
    max_buckets: int = 1 << 21,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never span document boundaries and are all evaluated
    against the original input. Returns each row's `n_bytes`, the `starts` and `stops` of its
    maximal removed spans, and the `kept` bytes, which may contain partial characters. Each task
    sorts about `bucket_suffixes` suffixes of roughly 120 bytes each, or more if needed to stay
    within `max_buckets`. Neither setting affects the result.

    Null texts are treated as empty. Rows with the same id are not deduplicated against each other,
    and nothing is removed from rows with a null id. Other columns are ignored, and empty input
    returns no rows.
    """
    if not _GRAM_BYTES <= min_bytes <= 1024:
        raise ValueError(
            f"The minimum length must be between {_GRAM_BYTES} and 1024 bytes"
        )
    rows = _with_variants(select_texts(docs))
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    spans = _repeated_spans(rows_with_id, min_bytes, bucket_suffixes, max_buckets)
    return remove_spans(
        rows.join(broadcast_if_small(spans), ["doc_id", "variant"], "left")
    ).selectExpr(
        *DOCUMENT_KEY,
        "bigint(octet_length(text)) AS n_bytes",
        "coalesce(starts, array()) AS starts",
        "coalesce(stops, array()) AS stops",
        "kept",
    )


@stores_only_result
def _repeated_spans(
    rows: DataFrame, length: int, bucket_suffixes: int, max_buckets: int
) -> DataFrame:
    splitters = sample_splitters(rows, length, bucket_suffixes, max_buckets)
    bucket_spans = shuffle_records(
        rows,
        partial(_extract_anchored_suffixes, length=length),
        _suffix_dtype(length),
        lambda suffixes: np.searchsorted(
            splitters, _build_partition_keys(suffixes, length)
        ),
        len(splitters) + 1,
        partial(
            _search_bucket, length=length, cut_grams=splitters.astype(f"S{_GRAM_BYTES}")
        ),
        _SPANS_SCHEMA,
    )
    duplicate_spans = _resolve_cross_bucket_spans(
        materialize_as_parquet(bucket_spans, "repeated-strings")
    )
    return merge_spans(duplicate_spans, ["doc_id", "variant"])


def _with_variants(rows: DataFrame) -> DataFrame:
    """Add a `variant` column that distinguishes different texts with the same id.

    It is 0 for all other rows, so it takes up no space there.
    """
    id_flags = aggregate_by(rows, ["doc_id"], varies="min(text_hash) != max(text_hash)")
    conflicting_ids = broadcast_if_small(
        materialize_as_parquet(id_flags.filter("varies"), "reused-ids")
    )
    flagged = rows.join(conflicting_ids, "doc_id", "left")
    return flagged.select(*rows.columns, F.expr("if(varies, text_hash, 0L) AS variant"))


def _suffix_dtype(length: int) -> np.dtype:
    """Return the record dtype for a suffix anchored at byte offset `place`.

    Its windows start between `nearest` and `farthest` bytes before the anchor. `context` holds the
    bytes of those windows, zero-padded and centred on the anchor gram.
    """
    offset_dtype = np.min_scalar_type(length)
    return np.dtype(
        [
            ("context", "u1", 2 * length - _GRAM_BYTES),
            ("doc_id", "i8"),
            ("variant", "i8"),
            ("place", "i4"),
            ("nearest", offset_dtype),
            ("farthest", offset_dtype),
        ]
    )


def _extract_anchored_suffixes(batches: Batches, length: int) -> Iterator[np.ndarray]:
    max_offset = length - _GRAM_BYTES
    columns = np.arange(max_offset + length)
    offsets = np.arange(max_offset + 1)[:, None]
    start_masks = (columns >= max_offset - offsets).astype(np.uint8)
    stop_masks = (columns < max_offset - offsets + length).astype(np.uint8)
    for batch in filter(len, batches):
        data, bounds = text_bytes(batch["text"])
        doc_ids = numbers(batch["doc_id"])
        variants = numbers(batch["variant"])
        for block_start in range(0, len(data) - length + 1, _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + length - 1]
            anchors, first_starts, last_starts = (
                block_start + positions
                for positions in _find_anchor_runs(block, max_offset)
            )
            text_indices = np.searchsorted(bounds, anchors, "right") - 1
            first_starts = np.maximum(first_starts, bounds[text_indices])
            last_starts = np.minimum(last_starts, bounds[text_indices + 1] - length)
            in_bounds = first_starts <= last_starts
            anchors = anchors[in_bounds]
            first_starts = first_starts[in_bounds]
            last_starts = last_starts[in_bounds]
            text_indices = text_indices[in_bounds]

            context = sliding_window_view(
                np.pad(block, max_offset), max_offset + length
            )[anchors - block_start]
            context *= start_masks.take(anchors - first_starts, axis=0)
            context *= stop_masks.take(anchors - last_starts, axis=0)
            suffixes = np.empty(len(anchors), _suffix_dtype(length))
            suffixes["context"], suffixes["place"] = (
                context,
                anchors - bounds[text_indices],
            )
            suffixes["doc_id"], suffixes["variant"] = (
                doc_ids[text_indices],
                variants[text_indices],
            )
            suffixes["nearest"], suffixes["farthest"] = (
                anchors - last_starts,
                anchors - first_starts,
            )
            yield suffixes


def _find_anchor_runs(block: np.ndarray, max_offset: int) -> tuple[np.ndarray, ...]:
    """Return each anchor with its first and last window start. Ties go to the leftmost gram."""
    half_hashes = sliding_uint64(block) * GOLDEN_GAMMA
    num_grams = len(block) - _GRAM_BYTES + 1
    hashes = (
        half_hashes[:num_grams] >> 29 ^ half_hashes[8 : 8 + num_grams]
    ) * GOLDEN_GAMMA
    packed_keys = hashes >> 20 << 20 | np.arange(num_grams, dtype=np.uint64)
    minimizers = sliding_minimum(packed_keys, max_offset + 1)
    run_bounds = find_run_bounds(minimizers)
    return (
        (minimizers[run_bounds[:-1]] % (1 << 20)).view(np.int64),
        run_bounds[:-1],
        run_bounds[1:] - 1,
    )


def _get_leading_grams(suffixes: np.ndarray, length: int) -> np.ndarray:
    return suffixes["context"][:, length - _GRAM_BYTES : length]


def _compute_salts(suffixes: np.ndarray) -> np.ndarray:
    return mix64(mix64(suffixes["doc_id"]).view(np.int64) + suffixes["place"])


def _build_partition_keys(suffixes: np.ndarray, length: int) -> np.ndarray:
    """Concatenate each suffix's leading bytes and salt into a sortable partition key."""
    salts = _compute_salts(suffixes).view(np.uint8).reshape(-1, 8)
    return (
        np.hstack([_get_leading_grams(suffixes, length), salts])
        .view(_PARTITION_KEY_DTYPE)
        .ravel()
    )


def sample_splitters(
    rows: DataFrame, length: int, bucket_suffixes: int, max_buckets: int
) -> np.ndarray:
    """Return fewer than `max_buckets` sorted keys that split the suffixes into balanced ranges.

    The sample grows with the corpus, so it is sorted and downsampled in Spark. Only the splitters
    are collected to the driver.
    """
    sample_one_in = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)

    def sample_partition_keys(batches: Batches) -> Iterator[list]:
        key_batches = (
            _build_partition_keys(
                suffixes[mix64(_compute_salts(suffixes)) % sample_one_in == 0], length
            ).tolist()
            for suffixes in _extract_anchored_suffixes(batches, length)
        )
        yield [pa.array(chain.from_iterable(key_batches), pa.binary())]

    sampled_keys = materialize_as_parquet(
        map_batches(rows, sample_partition_keys, "route binary"), "sampled-suffixes"
    )
    sample_size = sampled_keys.count()
    samples_per_partition = sample_size // get_shuffle_partitions(rows.sparkSession)
    step = min(max(samples_per_partition, _MIN_SAMPLES_PER_BUCKET), _SAMPLES_PER_BUCKET)
    step = max(step, -(-sample_size // max_buckets))
    splitters = with_global_rank(sampled_keys, F.col("route")).filter(
        f"rank > 0 AND rank % {step} = 0"
    )
    return np.sort(
        np.array(
            splitters.select("route").toArrow()["route"].to_pylist(),
            _PARTITION_KEY_DTYPE,
        )
    )


def _search_bucket(
    suffixes: np.ndarray, length: int, cut_grams: np.ndarray
) -> Iterator[list]:
    """Yield a bucket's duplicate spans, plus the windows (with bytes) to check across buckets."""
    max_offset = length - _GRAM_BYTES
    context = suffixes["context"]
    grams = np.ascontiguousarray(_get_leading_grams(suffixes, length))
    gram_ranks = multikey_ranks(bytes_to_digits(grams))
    boundary_indices = [gram_ranks.argmin(), gram_ranks.argmax()]
    boundary_grams = grams[boundary_indices].view(f"S{_GRAM_BYTES}").ravel()
    is_split = np.searchsorted(cut_grams, boundary_grams) < np.searchsorted(
        cut_grams, boundary_grams, "right"
    )
    at_splitter = np.isin(gram_ranks, gram_ranks[boundary_indices][is_split])
    indices = np.flatnonzero(_has_duplicate_rank(gram_ranks) | at_splitter)

    # Suffixes that share a window match on at least half its non-gram bytes, either directly after
    # the gram or directly before it.
    half_width = max_offset // 2
    right_ranks = multikey_ranks(
        bytes_to_digits(context[indices, length : length + half_width]),
        gram_ranks[indices],
    )
    remaining_bytes = [
        context[indices, length + half_width :],
        context[indices, :max_offset],
    ]
    remaining_bytes += [
        suffixes[field][indices, None].view(np.uint8)
        for field in ("nearest", "farthest")
    ]
    full_ranks = multikey_ranks(
        bytes_to_digits(np.hstack(remaining_bytes)), right_ranks
    )
    is_duplicate = _occurs_in_earlier_doc(full_ranks, suffixes["doc_id"][indices])
    duplicates = suffixes[indices[is_duplicate]]
    yield _build_span_columns(
        duplicates, duplicates["farthest"], duplicates["nearest"], length
    )

    indices, right_ranks = indices[~is_duplicate], right_ranks[~is_duplicate]
    left_ranks = multikey_ranks(
        bytes_to_digits(context[indices, max_offset - half_width : max_offset]),
        gram_ranks[indices],
    )
    indices = indices[
        _has_duplicate_rank(right_ranks)
        | _has_duplicate_rank(left_ranks)
        | at_splitter[indices]
    ]
    yield from _search_windows(
        suffixes[indices], gram_ranks[indices], at_splitter[indices], length
    )


def _search_windows(
    suffixes: np.ndarray, gram_ranks: np.ndarray, at_splitter: np.ndarray, length: int
) -> Iterator[list]:
    """Compare partially matching suffixes window by window. All windows of a suffix overlap."""
    max_offset = length - _GRAM_BYTES
    nearest = np.full(len(suffixes), length)
    farthest = np.full(len(suffixes), -1)
    for offset in range(max_offset + 1):
        indices = np.flatnonzero(
            (suffixes["nearest"] <= offset) & (offset <= suffixes["farthest"])
        )
        windows = suffixes["context"][
            indices, max_offset - offset : max_offset - offset + length
        ]
        ranks = multikey_ranks(bytes_to_digits(windows), gram_ranks[indices])
        is_duplicate = _occurs_in_earlier_doc(ranks, suffixes["doc_id"][indices])
        duplicate_indices = indices[is_duplicate]
        nearest[duplicate_indices], farthest[duplicate_indices] = (
            np.minimum(nearest[duplicate_indices], offset),
            offset,
        )

        is_unresolved = at_splitter[indices] & ~is_duplicate
        if is_unresolved.any():
            *span_columns, _ = _build_span_columns(
                suffixes[indices[is_unresolved]], offset, offset, length
            )
            yield [
                *span_columns,
                pa.array([window.tobytes() for window in windows[is_unresolved]]),
            ]
    has_match = farthest >= 0
    yield _build_span_columns(
        suffixes[has_match], farthest[has_match], nearest[has_match], length
    )


def _has_duplicate_rank(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks)[ranks] > 1


def _occurs_in_earlier_doc(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids[ranks]


def _build_span_columns(
    suffixes: np.ndarray,
    farthest: np.ndarray | int,
    nearest: np.ndarray | int,
    length: int,
) -> list:
    starts = suffixes["place"] - farthest
    stops = suffixes["place"] - nearest + length
    key_columns = [suffixes["doc_id"].copy(), suffixes["variant"].copy()]
    return [*key_columns, starts, stops, pa.nulls(len(suffixes), pa.binary())]


def _resolve_cross_bucket_spans(bucket_spans: DataFrame) -> DataFrame:
    """Union the within-bucket duplicates with unresolved windows found in an earlier document."""
    unresolved = bucket_spans.filter("window IS NOT NULL")
    doc_id_ranges = aggregate_by(
        unresolved, ["window"], earliest="min(doc_id)", latest="max(doc_id)"
    )
    shared_windows = materialize_as_parquet(
        doc_id_ranges.filter("earliest < latest"), "contested-windows"
    )
    duplicates = lookup_join(unresolved, shared_windows, ["window"]).filter(
        "doc_id > earliest"
    )
    return bucket_spans.filter("window IS NULL").unionByName(
        duplicates.select(bucket_spans.columns)
    )
