"""Connected components of a graph of any size and diameter.

Alternates large-star and small-star steps until every component is a star centered on its minimum
node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). In practice the number
of iterations is logarithmic in the length of the longest path. Path compression within each
partition runs between steps and eliminates most of the iterations.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import (
    checkpointed,
    materialize_as_parquet,
    stored_meanwhile,
)

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each `node` to `root`, the minimum node of its connected component.

    `edges` is an undirected edge list with two columns. Root nodes have no row of their own in the
    result. A larger `edges_per_task` reduces the number of iterations.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    oriented_edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    with stored_meanwhile(oriented_edges) as stored_edges:
        num_partitions = stored_edges.count() // edges_per_task + 1
        current_edges = _compress_paths(stored_edges, num_partitions)
    while not _is_star_forest(current_edges):
        current_edges = _compress_paths(
            _small_star(_compress_paths(_large_star(current_edges), num_partitions)),
            num_partitions,
        )
    return current_edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return checkpointed(aggregate_by(edges, ["node"], least="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    joined = lookup_join(edges, _get_min_roots(edges), ["node"])
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points_on)"
    )
    degrees = aggregate_by(
        endpoints, ["member"], links="count(*)", points_on="any(points_on)"
    )
    return degrees.filter("points_on AND links > 1").isEmpty()


def _compress_paths(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Compress paths within each partition and materialize the resulting edges as Parquet.

    A checkpoint would retain Spark's size estimate. Every step squares that estimate, so after a
    few steps it has so many digits that query planning stalls.
    """
    partitioned = edges.distinct().coalesce(num_partitions)
    return materialize_as_parquet(
        partitioned.mapInArrow(_compress_batch_paths, edges.schema), "links"
    )


def _compress_batch_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Use union-find to replace each bounded chunk of edges with stars of the same connectivity."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        parents: dict = {}
        for batch in chunk:
            for edge in zip(*(column.to_pylist() for column in batch.columns)):
                min_root, max_root = sorted(_find_root(parents, node) for node in edge)
                if min_root != max_root:
                    parents[max_root] = min_root
        nodes = list(parents)
        roots = [_find_root(parents, node) for node in nodes]
        yield pa.record_batch([nodes, roots], schema=chunk[0].schema)


def _find_root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
