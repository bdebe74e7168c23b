"""Test the executor-side NumPy kernels against pure-Python references on generated input."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import brute_force_components, shingles_of, tokenize
from vitalake.llm.arrays import (
    KeyHashTable,
    KeyCounter,
    counts_to_bounds,
    mix64,
    sliding_minimum,
)
from vitalake.llm.block_max import BlockMaxIndex
from vitalake.llm.multikey import bytes_to_digits, multikey_ranks
from vitalake.llm.tiles import find_similar_sets
from vitalake.llm.words import build_shingle_sets, split_words

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
TEXTS = st.lists(st.text("aAb \n\x00é", max_size=40), max_size=8)
KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["sliced off", *texts]).slice(1))
    expected = [word for text in texts for word in tokenize(text)]
    assert np.diff(words.bounds).tolist() == [len(tokenize(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_overlaps_match_reference(texts, width):
    values, bounds = build_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(values[start:stop]) for start, stop in pairwise(bounds)]
    expected = [shingles_of(text, width) for text in texts]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (actual, expected)]
    assert overlaps[0] == overlaps[1]


@hypothesis_settings
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_hash_table_finds_only_inserted_keys(keys, probes):
    indices = KeyHashTable(np.array(keys, np.int64)).find(
        np.array(keys + probes, np.int64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probes
    ]


def test_key_counter_preserves_counts_across_flushes():
    counter, totals = KeyCounter(), Counter()
    counter._PENDING_KEYS, counter._DISTINCT_KEYS = 50, 70
    batches = np.random.default_rng(1).integers(-50, 50, (40, 30))
    partials = [partial for keys in batches for partial in counter.add(keys)] + list(
        counter.close()
    )
    for keys, counts in partials:
        totals.update(dict(zip(keys.tolist(), counts.tolist())))
    assert len(partials) > 2 and totals == Counter(batches.ravel().tolist())


@hypothesis_settings
@given(st.lists(st.integers(0, 99)), st.integers(1, 9))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values), width).tolist() == expected


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0" * 7, b"abcdefg", b"\xff" * 7]), min_size=3)
    )
)
def test_multikey_quicksort_ranks_strings_in_byte_order(chunk_lists):
    strings = [b"".join(chunks[:3]) for chunks in chunk_lists]
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 21)
    expected = [sorted(strings).index(string) for string in strings]
    assert multikey_ranks(bytes_to_digits(matrix)).tolist() == expected
    prefix_ranks = multikey_ranks(bytes_to_digits(matrix[:, :5]))
    assert (
        multikey_ranks(bytes_to_digits(matrix[:, 5:]), prefix_ranks).tolist()
        == expected
    )


@hypothesis_settings
@given(st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, unique=True))
def test_bitmap_filter_has_no_false_negatives(sets):
    arrays = [np.sort(mix64(np.array(list(elements)))) for elements in sets]
    edges = list(find_similar_sets(arrays, np.arange(len(sets)), 60, spanning=True))
    roots = brute_force_components(sets, 60)
    assert all(roots[sets[src]] == roots[sets[dst]] for src, dst, _ in edges)
    assert len(edges) == len(sets) - len(set(roots.values()))


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 9, (3000, 30)) * (rng.random((3000, 30)) < 0.06) / 8
    rows, terms = np.nonzero(matrix)
    bounds = counts_to_bounds(np.bincount(rows, minlength=len(matrix)))
    index = BlockMaxIndex(terms, matrix[rows, terms], bounds, block_size=10)
    scored_blocks = []
    score_blocks = index._score_blocks

    def score_blocks_spy(blocks, *args):
        scored_blocks.extend(blocks)
        return score_blocks(blocks, *args)

    monkeypatch.setattr(index, "_score_blocks", score_blocks_spy)
    for query in matrix[:100]:
        actual, scores = index.search(np.flatnonzero(query), query[query > 0], 7)
        products = matrix @ query
        expected = [
            row for row in np.argsort(-products, kind="stable")[:7] if products[row]
        ]
        assert (
            actual.tolist() == expected
            and scores.tolist() == products[expected].tolist()
        )
    assert len(scored_blocks) < 100 * 300 / 4
