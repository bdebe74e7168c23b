"""Vectorized tokenization into words and word n-grams, as 64-bit hashes of their UTF-8 bytes."""

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalake.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    counts_to_bounds,
    count_values_per_list,
    map_batches,
    mix64,
    parent_indices,
    concat_ranges,
    find_run_bounds,
)

WHITESPACE = " \t\n\x0b\x0c\r"

# A word is a run of bytes of the same class; class 0 marks delimiters.
WHITESPACE_BYTE_CLASSES = bytes(chr(byte) not in WHITESPACE for byte in range(256))
ALPHANUMERIC_BYTE_CLASSES = bytes(
    byte > 127 or chr(byte).isalnum() for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(ALPHANUMERIC_BYTE_CLASSES)
)

# Texts are processed in chunks of about this size so that the arrays fit in the CPU cache.
_CHUNK_BYTES = 256 * 1024
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word offsets into `data`, which holds the concatenated texts with ASCII letters lowercased.

    `bounds` gives each text's range of words, and `text_bounds` its range of bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.stops - self.starts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and per-text bounds of an Arrow string column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def chunk_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into small chunks by the byte size of `text`, without splitting any text."""
    for batch in filter(len, batches):
        _, bounds = text_bytes(batch["text"])
        for start, stop in pairwise(find_run_bounds(bounds[:-1] // _CHUNK_BYTES)):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame, transform: Callable[[pa.Array], Sequence], new_columns: str
) -> DataFrame:
    """Replace the `text` column with the `new_columns` that `transform` derives from it."""
    passthrough_schema = df.drop("text").schema
    passthrough_columns = passthrough_schema.names

    def process_batches(batches: Batches) -> Iterator[list]:
        for chunk in chunk_batches(batches):
            yield [
                *chunk.select(passthrough_columns).columns,
                *transform(chunk["text"]),
            ]

    return map_batches(
        df, process_batches, f"{passthrough_schema.toNullable().toDDL()}, {new_columns}"
    )


def split_words(
    column: pa.Array, class_table: bytes = WHITESPACE_BYTE_CLASSES
) -> TokenizedTexts:
    """Tokenize each text using a lookup table that maps every byte to its class."""
    data, text_bounds = text_bytes(column)
    raw = data.tobytes()
    byte_classes = np.frombuffer(raw.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bounds] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
    lowercased = np.frombuffer(raw.lower(), np.uint8)
    return TokenizedTexts(
        lowercased, starts, stops, np.searchsorted(starts, text_bounds), text_bounds
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span. Spans must be non-empty."""
    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, tail_block_counts)
    offset = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = (
        blocks[starts[span] + offset]
        & _PREFIX_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    np.add.at(hashes, span, mix64(mix64(tail_blocks) + offset.view(np.uint64)))
    return mix64(hashes + lengths.view(np.uint64))


def shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of `width` words in each list, returning the hashes and their bounds.

    A list shorter than `width` produces a single shingle, and an empty list produces none.
    """
    padding = width - 1
    padded = np.zeros(len(hashes) + padding * len(bounds), np.uint64)
    padded[np.arange(len(hashes)) + padding * parent_indices(bounds)] = hashes
    rolling_hashes = padded[: len(padded) - padding].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - padding, lengths > 0)
    starts = bounds[:-1] + padding * np.arange(len(lengths))
    return mix64(rolling_hashes[concat_ranges(starts, counts)]), counts_to_bounds(
        counts
    )


def build_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word `shingles` of each text and their bounds."""
    words = split_words(column)
    values, _, bounds = count_values_per_list(
        *shingles(words.hashes(), words.bounds, width)
    )
    return values, bounds


def compute_digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Combine each list of hashes into one signed, order-independent digest."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return mix64(np.diff(prefix_sums[bounds])).view(np.int64)
