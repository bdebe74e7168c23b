"""Find similar pairs and clusters among candidate texts by exact Jaccard similarity.

Candidates are compared in tiles of bounded size. Each shingle set is hashed into a bitmap by
flipping one bit per shingle. The Hamming distance of two bitmaps can't exceed the size of their
sets' symmetric difference, so a popcount gives an upper bound on the overlap (Sandes et al.,
"Bitmap Filter", 2020). Only pairs that pass this filter are intersected. Clustering also skips
pairs that are already connected, since a spanning forest is sufficient.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import (
    Batches,
    map_batches,
    numbers,
    find_run_bounds,
    rebatch_by_group,
)
from vitalake.llm.words import chunk_batches, build_shingle_sets
from vitalake.operators.components import connected_components
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet

# Approximate shingle and text limits for each block (`piece`) of a group. The first pass uses small
# blocks for parallelism. The second uses large ones, as each block is compared with all the others.
PIECE_SHINGLES = 2_000_000
_FIRST_PIECE_TEXTS, _SECOND_PIECE_TEXTS = 64, 512

# One in this many texts is replicated to another block, to connect clusters that span blocks.
_BRIDGE_SAMPLE_ONE_IN = 8
_BITS_PER_SHINGLE = 4


def cluster_similar_nodes(
    members: DataFrame, nodes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Map each matched `node` to `root`, the smallest node in its cluster. Roots are omitted.

    `members` has one row per distinct `group` and `node`, with the node's `size`. `nodes` has each
    node's `text`. Two nodes in a group match if their `width`-word shingles are at least `percent`
    percent similar.

    Large groups are first searched block by block, which is enough to connect large numbers of near
    duplicates. Only texts outside a group's largest cluster are then compared with all other blocks.
    """
    block_counts = aggregate_by(
        members, ["group"], pieces=f"ceil({_fractional_blocks_sql(_FIRST_PIECE_TEXTS)})"
    )
    large_groups = materialize_as_parquet(
        block_counts.filter("pieces > 1"), "large-groups"
    )

    def find_spanning_edges(tiles: DataFrame) -> DataFrame:
        return _find_similarity_edges(tiles, nodes, width, percent, spanning=True).drop(
            "similarity"
        )

    clusters = connected_components(
        find_spanning_edges(_build_diagonal_tiles(members, large_groups))
    )
    large_group_members = lookup_join(members, large_groups, ["group"], "semi").join(
        clusters, "node", "left"
    )
    large_group_members = large_group_members.withColumn(
        "class", F.coalesce("root", "node")
    )
    multi_cluster_groups = materialize_as_parquet(
        _find_multi_cluster_groups(large_group_members), "divided-groups"
    )
    if multi_cluster_groups.isEmpty():
        return clusters
    return connected_components(
        clusters.union(
            find_spanning_edges(
                _build_cross_tiles(large_group_members, multi_cluster_groups)
            )
        )
    )


def find_similar_pairs(
    members: DataFrame, nodes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return distinct (`node`, `other`, `similarity`) matches. See `cluster_similar_nodes`."""
    block_count_sql = f"ceil({_fractional_blocks_sql(_SECOND_PIECE_TEXTS)})"
    block_counts = aggregate_by(
        members,
        ["group"],
        main="bigint(NULL)",
        main_pieces="0",
        loose_pieces=block_count_sql,
    )
    tiles = _build_cross_tiles(
        members.withColumn("class", F.col("node")),
        materialize_as_parquet(block_counts, "groups"),
    )
    return _find_similarity_edges(
        tiles, nodes, width, percent, spanning=False
    ).distinct()


def find_similar_sets(
    sets: list[np.ndarray], cluster_ids: np.ndarray, percent: int, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and similarity of each pair of similar sorted sets in different clusters.

    If `spanning` is true, each match merges its two clusters, so only the edges of a spanning
    forest are yielded.
    """
    order = np.argsort([len(shingles) for shingles in sets], kind="stable")
    sets, cluster_ids = [sets[index] for index in order], cluster_ids[order]
    sizes = np.array([len(shingles) for shingles in sets])
    candidate_stops = np.searchsorted(sizes * percent, sizes * 100, "right")
    bitmaps = np.array([_build_bitmap(shingles, int(sizes[-1])) for shingles in sets])
    for left, left_set in enumerate(sets[:-1]):
        candidates = (
            left
            + 1
            + np.flatnonzero(
                cluster_ids[left + 1 : candidate_stops[left]] != cluster_ids[left]
            )
        )
        if not len(candidates):
            continue
        size_sums = sizes[left] + sizes[candidates]
        min_overlaps = -(-percent * size_sums // (100 + percent))
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
            axis=1, dtype=np.int64
        )
        passes_filter = (size_sums - hamming_distances) // 2 >= min_overlaps
        for right, min_overlap in zip(
            candidates[passes_filter].tolist(), min_overlaps[passes_filter].tolist()
        ):
            if (
                cluster_ids[right] == cluster_ids[left]
                or (overlap := _intersection_size(left_set, sets[right])) < min_overlap
            ):
                continue
            if spanning:
                cluster_ids[cluster_ids == cluster_ids[right]] = cluster_ids[left]
            yield order[left], order[right], overlap / (
                sizes[left] + sizes[right] - overlap
            )


def _build_bitmap(shingles: np.ndarray, max_set_size: int) -> np.ndarray:
    num_bits = max(64, 1 << (_BITS_PER_SHINGLE * max_set_size).bit_length())
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(other.take(np.searchsorted(other, one), mode="clip") == one)


def _find_similarity_edges(
    tiles: DataFrame, nodes: DataFrame, width: int, percent: int, spanning: bool
) -> DataFrame:
    tile_texts = tiles.select("tile", "node", "class").join(
        nodes.select("node", "text"), "node"
    )
    sorted_tiles = tile_texts.repartition("tile").sortWithinPartitions("tile", "node")
    search = partial(_search_tiles, width=width, percent=percent, spanning=spanning)
    return map_batches(sorted_tiles, search, "node long, other long, similarity double")


def _search_tiles(
    batches: Batches, width: int, percent: int, spanning: bool
) -> Iterator[list]:
    for batch in rebatch_by_group(batches, "tile"):
        shingle_sets = (
            values[start:stop]
            for values, bounds in (
                build_shingle_sets(chunk["text"], width)
                for chunk in chunk_batches([batch])
            )
            for start, stop in pairwise(bounds)
        )
        nodes, cluster_ids = numbers(batch["node"]), numbers(batch["class"])
        edges = []
        for start, stop in pairwise(find_run_bounds(numbers(batch["tile"]))):
            tile_sets = [next(shingle_sets) for _ in range(start, stop)]
            pairs = find_similar_sets(
                tile_sets, cluster_ids[start:stop], percent, spanning
            )
            edges += [
                (nodes[start + left], nodes[start + right], similarity)
                for left, right, similarity in pairs
            ]
        if edges:
            yield list(map(np.array, zip(*edges)))


def _fractional_blocks_sql(texts_per_block: int) -> str:
    return f"sum(size) / {PIECE_SHINGLES} + count(*) / {texts_per_block}"


def _build_diagonal_tiles(members: DataFrame, large: DataFrame) -> DataFrame:
    """Build one tile per block.

    Sampled bridge texts are replicated to a lower-numbered parent block, forming a tree of blocks.
    """
    is_bridge_sql = (
        f"piece > 0 AND pmod(hash(node, group), {_BRIDGE_SAMPLE_ONE_IN}) = 0"
    )
    target_blocks_sql = f"if({is_bridge_sql}, array(piece, piece DIV {_BRIDGE_SAMPLE_ONE_IN}), array(piece))"
    return (
        lookup_join(members, large, ["group"], "left")
        .selectExpr("*", "pmod(xxhash64(node, group), coalesce(pieces, 1)) AS piece")
        .selectExpr("*", f"explode({target_blocks_sql}) AS visited")
        .selectExpr("xxhash64(group, visited) AS tile", "node", "node AS class")
    )


def _find_multi_cluster_groups(members: DataFrame) -> DataFrame:
    """Return multi-cluster groups with block counts for the largest (`main`) and other clusters."""
    return aggregate_by(
        aggregate_by(
            members,
            ["group", "class"],
            filled=_fractional_blocks_sql(_SECOND_PIECE_TEXTS),
        ),
        ["group"],
        main="max(struct(filled, class)).class",
        main_pieces="ceil(max(filled))",
        loose_pieces="ceil(sum(filled) - max(filled))",
    ).filter("loose_pieces > 0")


def _build_cross_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a group, unless both belong to its main cluster."""
    return (
        lookup_join(members, block_counts, ["group"])
        .selectExpr(
            "*",
            """if(class = main, loose_pieces + pmod(xxhash64(node), main_pieces),
                pmod(xxhash64(node), loose_pieces)) AS piece""",
            "explode(sequence(0, loose_pieces + if(class = main, 0, main_pieces) - 1)) AS met",
        )
        .withColumn(
            "tile", F.expr("xxhash64(group, least(piece, met), greatest(piece, met))")
        )
    )
