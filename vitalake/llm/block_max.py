"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from vitalake.llm.arrays import parent_indices, concat_ranges, find_run_bounds

_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """Inverted index of sparse vectors with positive weights, split into aligned blocks.

    A cell holds one term's postings within one block and stores their maximum weight. These maxima
    give an upper bound on the score of any vector in a block, so blocks are scored in descending
    order of that bound until the next can't beat the k-th score. Vectors are sorted by their
    highest-weighted term, which keeps the bounds tight.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        block_size: int = 64,
    ):
        vector_ids = parent_indices(bounds)
        top_terms = np.full(len(bounds) - 1, -1)
        non_empty = np.diff(bounds) > 0
        top_terms[non_empty] = terms[
            np.lexsort([weights, vector_ids])[bounds[1:][non_empty] - 1]
        ]
        self._vectors = np.argsort(top_terms, kind="stable")
        slots = np.argsort(self._vectors)[vector_ids]

        order = np.lexsort([slots, terms])
        terms = terms[order]
        self._weights = weights[order]
        blocks, self._seats = np.divmod(slots[order], block_size)
        self._block_size = block_size
        self._cell_bounds = find_run_bounds(terms, blocks)
        self._cell_terms = terms[self._cell_bounds[:-1]]
        self._cell_blocks = blocks[self._cell_bounds[:-1]]
        self._cell_maxima = np.maximum.reduceat(self._weights, self._cell_bounds[:-1])

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return ids and scores of the top `k` vectors with a query term, breaking ties by id."""
        start, stop = (
            np.searchsorted(self._cell_terms, terms, side) for side in ("left", "right")
        )
        cells = concat_ranges(start, stop - start)
        query_weights = np.repeat(weights, stop - start)
        blocks = self._cell_blocks[cells]
        upper_bounds = np.bincount(blocks, query_weights * self._cell_maxima[cells])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        ids = np.empty(0, np.intp)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            new_ids, new_scores = self._score_blocks(
                batch, cells, query_weights, len(upper_bounds)
            )
            eligible = new_scores >= scores[-1] if len(ids) == k else new_scores > 0
            ids = np.append(ids, new_ids[eligible])
            scores = np.append(scores, new_scores[eligible])
            top_k = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _score_blocks(
        self,
        blocks: np.ndarray,
        cells: np.ndarray,
        query_weights: np.ndarray,
        block_count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        rank_by_block = np.full(block_count, -1)
        rank_by_block[blocks] = np.arange(len(blocks))
        rank = rank_by_block[self._cell_blocks[cells]]
        cells = cells[rank >= 0]
        query_weights = query_weights[rank >= 0]
        rank = rank[rank >= 0]
        counts = self._cell_bounds[cells + 1] - self._cell_bounds[cells]
        postings = concat_ranges(self._cell_bounds[cells], counts)
        scores = np.bincount(
            np.repeat(rank * self._block_size, counts) + self._seats[postings],
            np.repeat(query_weights, counts) * self._weights[postings],
        )
        hits = np.flatnonzero(scores)
        rank, offsets = np.divmod(hits, self._block_size)
        return self._vectors[blocks[rank] * self._block_size + offsets], scores[hits]
