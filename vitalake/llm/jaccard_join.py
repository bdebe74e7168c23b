"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Blocking by size band alone would still compare a fixed fraction of all pairs, so each tile holds
only the sets in one band that have a rare shingle with the same leader. Two prefix filters select
these shingles, and neither introduces false negatives:

1. Similar sets must share a minimum number of shingles within their prefixes (their lowest hashes).
   Only the prefixes are shuffled, and hashes that occur in a single set are dropped.
2. If two prefixes share k shingles, at least one remains after each drops its k - 1 most frequent
   shingles. This keeps boilerplate from generating candidate pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import concat_ranges
from vitalake.llm.documents import DOCUMENT_KEY, join_on_document_key, select_texts
from vitalake.llm.exchange import find_shared_keys, with_leaders
from vitalake.llm.tiles import cluster_similar_nodes, find_similar_pairs
from vitalake.llm.words import compute_digests, map_texts, build_shingle_sets
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet, stores_only_result

# Prefixes are sized to guarantee this minimum overlap, or size / divisor for large sets.
_MIN_PREFIX_OVERLAP = 48
_PREFIX_OVERLAP_DIVISOR = 16


@stores_only_result
def jaccard_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Cluster documents whose `width`-word shingle sets have at least `percent` Jaccard similarity.

    Texts are ASCII-lowercased and split on whitespace; a text with fewer than `width` words is a
    single shingle. Shingles and shingle sets are identified by 64-bit hashes. Each row gets
    `n_shingles`, `component_id` (the smallest id in its connected component) and `component_size`
    in rows. One row per component, with that id, is flagged as `kept`.

    Null and empty texts match nothing. Rows with a null id are matched normally but never supply
    the component id, and duplicate rows match each other. Other columns are ignored, and empty
    input returns no rows.
    """
    shingle_sets, candidates, candidate_texts = _generate_candidates(
        docs, width, percent
    )
    return _assign_component_ids(
        shingle_sets, cluster_similar_nodes(candidates, candidate_texts, width, percent)
    )


@stores_only_result
def jaccard_pairs(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return the edges behind `jaccard_classes`: `doc_id`, a greater `other_id`, and `similarity`.

    Documents with identical shingle sets are represented by their smallest id, and the others are
    paired only with that representative. Every match between distinct sets is returned, so the
    output is quadratic in the size of a near-duplicate cluster. Rows with a null id or a null or
    empty text are excluded.
    """
    shingle_sets, candidates, candidate_texts = _generate_candidates(
        docs.filter("doc_id IS NOT NULL"), width, percent
    )
    representatives = materialize_as_parquet(
        aggregate_by(shingle_sets.filter("size > 0"), ["node"], one="min(doc_id)"),
        "set-names",
    )
    exact_matches = lookup_join(shingle_sets, representatives, ["node"]).selectExpr(
        "one", "doc_id", "1D"
    )
    edges = find_similar_pairs(candidates, candidate_texts, width, percent).join(
        representatives, "node"
    )
    edges = edges.join(representatives.toDF("other", "two"), "other").select(
        "one", "two", "similarity"
    )
    return (
        edges.union(exact_matches)
        .filter("one != two")
        .selectExpr(
            "least(one, two) AS doc_id", "greatest(one, two) AS other_id", "similarity"
        )
        .distinct()
    )


def _generate_candidates(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, ...]:
    """Return per-row shingle set summaries, candidate groups, and one text per candidate set."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    texts = select_texts(docs)
    summarize = partial(_summarize_shingle_sets, width=width, percent=percent)
    shingle_sets = map_texts(
        texts, summarize, "node long, size long, prefix long, common long"
    )
    shingle_sets = materialize_as_parquet(
        shingle_sets.withColumn("row", F.monotonically_increasing_id()), "shingle-sets"
    )

    extract_prefixes = partial(_extract_prefixes, width=width, percent=percent)
    expected_key_count = shingle_sets.agg(F.sum("prefix")).first()[0] or 0
    shared_shingles = materialize_as_parquet(
        find_shared_keys(texts, extract_prefixes, expected_key_count), "shared-shingles"
    )
    candidates = materialize_as_parquet(
        _group_by_size_band(shared_shingles, shingle_sets, percent), "candidates"
    )
    candidate_ids = materialize_as_parquet(
        candidates.select("node", "first.*").distinct(), "candidate-ids"
    )
    candidate_texts = (
        join_on_document_key(texts, candidate_ids, "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return (
        shingle_sets,
        candidates,
        materialize_as_parquet(candidate_texts, "candidate-texts"),
    )


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def _required_prefix_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    target_overlap = np.maximum(_MIN_PREFIX_OVERLAP, sizes // _PREFIX_OVERLAP_DIVISOR)
    return np.minimum(target_overlap, _min_overlap(sizes, percent))


def _prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    return (
        sizes - _min_overlap(sizes, percent) + _required_prefix_overlap(sizes, percent)
    )


def _summarize_shingle_sets(
    column: pa.Array, width: int, percent: int
) -> list[np.ndarray]:
    """Return each set's digest, size, prefix length and minimum prefix overlap with any match."""
    hashes, bounds = build_shingle_sets(column, width)
    sizes = np.diff(bounds)
    min_match_sizes = _min_overlap(sizes, percent)
    required_overlap = _required_prefix_overlap(min_match_sizes, percent)
    return [
        compute_digests(hashes, bounds),
        sizes,
        _prefix_lengths(sizes, percent),
        required_overlap,
    ]


def _extract_prefixes(
    chunk: pa.RecordBatch, width: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = build_shingle_sets(chunk["text"], width)
    lengths = _prefix_lengths(np.diff(bounds), percent)
    return hashes[concat_ranges(bounds[:-1], lengths)], np.repeat(
        compute_digests(hashes, bounds), lengths
    )


def _group_by_size_band(
    shared_shingles: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Build a candidate `group` per leader and size band, listing each `node` and its `first` row.

    A shingle's leader is the set with the lowest digest that contains it. Sizes double from band to
    band, and each set is replicated to the lower bands that could hold a match, so a pair is
    compared in the smaller set's band.
    """
    ranked_leaders = aggregate_by(
        with_leaders(shared_shingles).repartition("holder"),
        ["holder"],
        rare_first="sort_array(collect_set(struct(holders, key, leader))).leader",
    )
    distinct_sets = aggregate_by(
        shingle_sets, ["node", "size", "common"], first="min(struct(doc_id, text_hash))"
    )
    assignments = (
        distinct_sets.join(ranked_leaders, F.col("node") == F.col("holder"))
        .filter("size(rare_first) >= common")
        .withColumn(
            "leaders",
            F.expr("slice(rare_first, 1, int(size(rare_first) - common + 1))"),
        )
        .withColumn("leader", F.explode(F.array_distinct("leaders")))
        .withColumn("home", F.expr("length(bin(size))"))
        .withColumn("lowest", F.expr(f"length(bin((size * {percent} + 99) DIV 100))"))
        .withColumn("band", F.explode(F.sequence("lowest", "home")))
        .withColumn("group", F.xxhash64("leader", "band"))
        .selectExpr("group", "node", "size", "first", "band = home AS own")
    )
    assignments = materialize_as_parquet(assignments, "band-visits")
    groups = aggregate_by(assignments, ["group"], useful="count(*) > 1 AND any(own)")
    groups_to_prune = materialize_as_parquet(
        groups.filter("NOT useful").select("group"), "idle-groups"
    )
    return lookup_join(assignments, groups_to_prune, ["group"], "anti").drop("own")


def _assign_component_ids(shingle_sets: DataFrame, clusters: DataFrame) -> DataFrame:
    sets_with_roots = lookup_join(shingle_sets, clusters, ["node"], "left")
    sets_with_roots = sets_with_roots.withColumn("root", F.coalesce("root", "node"))
    components = aggregate_by(
        sets_with_roots.filter("size > 0"),
        ["root"],
        first="min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash, row))",
        rows="count(*)",
    )
    components = materialize_as_parquet(components.filter("rows > 1"), "components")
    return lookup_join(sets_with_roots, components, ["root"], "left").selectExpr(
        *DOCUMENT_KEY,
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(rows, 1L) AS component_size",
        "coalesce(first.row, row) = row AS kept",
    )
