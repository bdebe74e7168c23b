"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized across all active partitions."""

import numpy as np


def bytes_to_digits(strings: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into order-preserving 8-byte digits, zero-padding the last digit."""
    n_rows, length = strings.shape
    padded = np.zeros((n_rows, -(-length // 8) * 8), np.uint8)
    padded[:, :length] = strings
    return padded.view(">u8").astype(np.uint64)


def multikey_ranks(
    digits: np.ndarray, partition_keys: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's lexicographic rank (the number of smaller rows). Equal rows share a rank.

    Each partition is split three ways, using the current digit of a random row as the pivot. Only
    rows equal to the pivot advance to the next digit. If `partition_keys` is given (for example,
    ranks from an earlier sort on preceding digits), it is the primary sort key.
    """
    n_rows, width = digits.shape
    if partition_keys is None:
        ranks = np.zeros(n_rows, np.intp)
    else:
        ranks = np.searchsorted(np.sort(partition_keys), partition_keys)
    row_indices = np.random.default_rng(0).permutation(n_rows)
    starts, partition_ids = np.unique(ranks[row_indices], return_inverse=True)
    depths = np.zeros(len(starts), np.intp)
    while len(row_indices) and width:
        digit = digits[row_indices, depths[partition_ids]]
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = digit
        pivot = pivots[partition_ids]
        partition_ids = 3 * partition_ids + (digit >= pivot) + (digit > pivot)

        sizes = np.bincount(partition_ids, minlength=3 * len(starts))
        starts = np.repeat(starts, 3)
        depths = np.repeat(depths, 3)
        starts[1::3] += sizes[::3]
        starts[2::3] += sizes[::3] + sizes[1::3]
        depths[1::3] += 1

        is_active_partition = (sizes > 1) & (depths < width)
        is_active_row = is_active_partition[partition_ids]
        if not is_active_row.all():
            ranks[row_indices[~is_active_row]] = starts[partition_ids[~is_active_row]]
            row_indices = row_indices[is_active_row]
            partition_ids = partition_ids[is_active_row]
        partition_ids = (np.cumsum(is_active_partition) - 1)[partition_ids]
        starts = starts[is_active_partition]
        depths = depths[is_active_partition]
    return ranks
