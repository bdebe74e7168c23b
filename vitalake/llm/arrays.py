"""NumPy and Arrow utilities for ragged arrays: many short lists stored in one flat array.

List `i` of a ragged array is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer and return them as uint64."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def count_values_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each list's sorted distinct values, their counts, and the new bounds."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    run_bounds = find_run_bounds(values, parent_indices(bounds))
    return (
        values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, bounds),
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and the bounds of an Arrow list column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return numbers(column.flatten()), counts_to_bounds(numbers(column.value_lengths()))


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean Arrow column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by an integer `key` so that no group spans two batches.

    The caller must ensure that group sizes are bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        last_group_start = find_run_bounds(numbers(combined[key]))[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield lists of columns in `schema` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(process_partition, spark_schema)


class KeyCounter:
    """Bounded-memory counter for 64-bit keys. Emits partial counts that the caller must sum."""

    _PENDING_KEYS = 1 << 21
    _DISTINCT_KEYS = 1 << 20

    def __init__(self):
        self._pending: list[np.ndarray] = []
        self._keys = self._counts = np.empty(0, np.int64)

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count the keys, yielding partial counts if the distinct key limit is reached."""
        self._pending.append(keys)
        if sum(map(len, self._pending)) >= self._PENDING_KEYS:
            self._merge()
            if len(self._keys) >= self._DISTINCT_KEYS:
                yield from self.close()

    def close(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the remaining distinct keys and their counts, then reset the counter."""
        self._merge()
        yield self._keys, self._counts
        self._keys = self._counts = np.empty(0, np.int64)

    def _merge(self) -> None:
        new_keys = np.sort(np.concatenate([self._keys[:0], *self._pending]))
        self._pending = []
        run_bounds = find_run_bounds(new_keys)
        keys = np.append(self._keys, new_keys[run_bounds[:-1]])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        counts = np.append(self._counts, np.diff(run_bounds))[order]
        starts = find_run_bounds(keys)[:-1]
        self._keys, self._counts = keys[starts], np.add.reduceat(counts, starts)


class KeyHashTable:
    """Immutable open-addressing hash table of distinct 64-bit keys, with vectorised lookups."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        bits = (4 * len(keys) + 1).bit_length()
        self._shift = 64 - bits
        home_slots = self._homes(keys)
        order = np.argsort(home_slots)
        ranks = np.arange(len(keys))
        self._slots = np.full((1 << bits) + len(keys) + 1, -1, np.int32)
        self._slots[np.maximum.accumulate(home_slots[order] - ranks) + ranks] = order

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the table's key array, or -1 if it is absent."""
        keys = keys.view(np.uint64)
        slots = self._homes(keys)
        indices = self._slots[slots]
        probing = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        while len(probing):
            slots[probing] += 1
            indices[probing] = candidates = self._slots[slots[probing]]
            probing = probing[
                (candidates >= 0) & (self._keys[candidates] != keys[probing])
            ]
        return indices

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> self._shift).view(np.int64)
