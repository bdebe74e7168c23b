"""Source mixing to target weights, with integer copy counts chosen by pivotal dependent rounding.

A source's target gives each of its documents the same expected copy count. Documents with
fractional counts are paired, and word budget is randomly transferred between them until one count
is an integer. The transfer preserves both expected values and the total word count (Deville and
Tillé, "Unequal probability sampling without replacement through a splitting method", 1998).
Rounding runs as a tree reduction: each node rounds a few dozen documents and passes the remaining
fractional one to its parent.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import (
    Batches,
    map_batches,
    mix64,
    numbers,
    concat_ranges,
    find_run_bounds,
    rebatch_by_group,
)
from vitalake.llm.documents import DOCUMENT_KEY, with_global_rank, select_texts
from vitalake.llm.words import map_texts, split_words
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by, union_by_name
from vitalake.storage.workspace import materialize_as_parquet

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_FAN_IN = 64
_INTEGER_TOLERANCE = 1e-12


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles `pattern` over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_sources = with_global_rank(sources, F.asc_nulls_last("source"))
        weight = F.lit([float(value) for value in pattern])[
            F.expr(f"int(rank % {len(pattern)})")
        ]
        return ranked_sources.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def named_weights(weights: dict[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up each source by name, defaulting to 0."""
    weight = F.lit(0.0)
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each document needed for every `source` to reach its word target.

    A total of `budget` times the corpus word count is allocated by weight. Each source is capped at
    `max_copies` times its own word count, and the excess is redistributed to the others. Each row
    gets its `source`, its `size` in words, the `source_size`, the source's `target` and `copies`.
    A source deviates from its target by at most half the size of its longest document. The result
    is deterministic for the same rows and `seed`, regardless of partitioning.

    Null is treated as its own source. Null texts and texts without words get zero copies. Rows with
    null ids and duplicate rows are included. Other columns are ignored, and empty input returns no
    rows.
    """
    texts = select_texts(docs, F.col("source").cast("string"))
    doc_sizes = materialize_as_parquet(
        map_texts(texts, _count_words, "size long"), "document-sizes"
    )
    source_totals = aggregate_by(
        doc_sizes, ["source"], source_size="sum(size)", documents="count(*)"
    )
    sources = _allocate_source_targets(
        materialize_as_parquet(weight_fn(source_totals), "sources"), budget, max_copies
    )

    join_key = F.struct("source")
    expected_copies = lookup_join(
        doc_sizes.withColumn("key", join_key),
        sources.withColumn("key", join_key).drop("source"),
        ["key"],
    ).selectExpr(
        *doc_sizes.columns,
        "source_size",
        "target",
        f"xxhash64(doc_id, text_hash, {seed}L) AS draw",
        f"pmod(xxhash64(text_hash, doc_id, {seed}L), ceil(documents / {_FAN_IN})) AS node",
        "if(size = 0, 0D, target / source_size) AS copies",
    )
    max_docs_per_source = sources.agg(F.max("documents")).first()[0] or 0
    return _round_hierarchically(expected_copies, max_docs_per_source).selectExpr(
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "int(round(copies)) AS copies",
    )


def round_copies(
    copies: np.ndarray, sizes: np.ndarray, groups: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round all but at most one of each group's `copies`, preserving the sum of `copies * sizes`.

    Each group's rows must be contiguous. `draws` are random 64-bit integers, one per row.
    """
    integer_parts, fractions = np.divmod(copies, 1.0)
    while True:
        fractional_indices = np.flatnonzero((fractions > 0) & (fractions < 1))
        group_bounds = find_run_bounds(groups[fractional_indices])
        pair_counts = np.diff(group_bounds) // 2
        if not pair_counts.any():
            return integer_parts + fractions
        pair_indices = concat_ranges(0, pair_counts)
        pair_starts = np.repeat(group_bounds[:-1], pair_counts) + 2 * pair_indices
        left = fractional_indices[pair_starts]
        right = fractional_indices[pair_starts + 1]

        max_increase = np.minimum(
            (1 - fractions[left]) * sizes[left], fractions[right] * sizes[right]
        )
        max_decrease = np.minimum(
            fractions[left] * sizes[left], (1 - fractions[right]) * sizes[right]
        )
        uniform_draws = (
            mix64(mix64(draws[left] + pair_indices).view(np.int64) + draws[right])
            / 2.0**64
        )
        transfer = np.where(
            uniform_draws * (max_increase + max_decrease) < max_decrease,
            max_increase,
            -max_decrease,
        )
        fractions[left] += transfer / sizes[left]
        fractions[right] -= transfer / sizes[right]
        fractions = np.where(
            abs(fractions - fractions.round()) < _INTEGER_TOLERANCE,
            fractions.round(),
            fractions,
        )


def _count_words(column: pa.Array) -> list[np.ndarray]:
    return [np.diff(split_words(column).bounds)]


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.coalesce("weight", F.lit(0.0))
    word_cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= word_cap)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, word_cap)
            )
        words_per_weight = next_words_per_weight


def _round_hierarchically(
    pending_rows: DataFrame, max_docs_per_source: int
) -> DataFrame:
    """Round `copies` by tree reduction, leaving at most one fractional row per source."""
    rounded_dfs, node_count = [], max_docs_per_source
    while node_count > 1:
        grouped = pending_rows.withColumn(
            "group", F.xxhash64(F.isnull("source"), "source", "node")
        )
        ordered = grouped.repartition("group").sortWithinPartitions(
            "group", "draw", "copies"
        )
        level_result = map_batches(
            ordered, _round_node_batches, pending_rows.schema.toNullable().toDDL()
        )
        level_result = materialize_as_parquet(level_result, "rounding")
        rounded_dfs.append(level_result.filter("copies = floor(copies)"))
        pending_rows = level_result.filter("copies != floor(copies)")
        pending_rows = pending_rows.withColumn("node", F.expr(f"node DIV {_FAN_IN}"))
        node_count = -(-node_count // _FAN_IN)
    return union_by_name([*rounded_dfs, pending_rows])


def _round_node_batches(batches: Batches) -> Iterator[list]:
    for batch in rebatch_by_group(batches, "group"):
        copies = round_copies(
            *(numbers(batch[name]) for name in ("copies", "size", "group", "draw"))
        )
        yield [*batch.drop_columns(["copies", "group"]).columns, copies]
