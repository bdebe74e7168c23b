"""Context-tree weighting of byte contexts, computed from counts with joins and aggregations.

A byte is decomposed into eight binary decisions, each with its own tree of preceding bytes. Every
node computes the Krichevsky-Trofimov probability of its bits and averages it with the product of
its children's probabilities (Willems, Shtarkov and Tjalkens, 1995). These probabilities don't
depend on bit order, so training only needs counts. A node has at most 256 children, so no
aggregation or join here has a hot key.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet

_NODE_KEY = ["context", "decided"]
_KT_ESTIMATOR_SQL = "({} + 0.5D) / (zeros + ones + 1)"


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram `key` with the conditional log10 probability of its last byte as `value`.

    A key packs `depth` context bytes followed by the predicted byte, in little-endian order.
    `trained` is the n-gram's count in the training texts, and may be 0.
    """
    bits = ngrams.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "key",
        "trained",
        f"key & {(1 << 8 * depth) - 1}L AS context",
        f"int((256 + (key >> {8 * depth})) >> (place + 1)) AS decided",
        f"(key >> ({8 * depth} + place)) & 1 = 1 AS is_one",
    )
    leaves = aggregate_by(
        bits,
        _NODE_KEY,
        zeros="sum(if(is_one, 0, trained))",
        ones="sum(if(is_one, trained, 0))",
    )
    levels = [_compute_weighted_probabilities(leaves, children="own")]
    for _ in range(depth):
        parents = aggregate_by(
            levels[-1].withColumn("context", F.expr("context >> 8")),
            _NODE_KEY,
            zeros="sum(zeros)",
            ones="sum(ones)",
            children="sum(weighted)",
        )
        levels.append(_compute_weighted_probabilities(parents, children="children"))
    predictions = bits.join(_compute_leaf_mixtures(levels), _NODE_KEY)
    return aggregate_by(predictions, ["key"], value="sum(log10(if(is_one, one, zero)))")


def _log_gamma_sql(value: str) -> str:
    """Build log-gamma SQL from Stirling's series, shifted by 6 for 1e-10 accuracy from 0.5 up."""
    x = f"({value} + 6)"
    product = " * ".join(f"({value} + {offset})" for offset in range(6))
    terms = {1: 12, 3: -360, 5: 1260, 7: -1680}
    series = " + ".join(
        f"1 / ({divisor} * pow({x}, {power}))" for power, divisor in terms.items()
    )
    return (
        f"(({x} - 0.5D) * ln({x}) - {x} + ln(2 * pi()) / 2 + {series} - ln({product}))"
    )


def _compute_weighted_probabilities(nodes: DataFrame, children: str) -> DataFrame:
    """Compute each node's `weighted` log probability and the log `odds` favouring its children."""
    kt_log_prob_sql = (
        f"{_log_gamma_sql('zeros + 0.5D')} + {_log_gamma_sql('ones + 0.5D')}"
        f" - {_log_gamma_sql('zeros + ones + 1D')} - {math.log(math.pi)}D"
    )
    weighted = (
        nodes.withColumn("own", F.expr(f"if(zeros + ones = 0, 0D, {kt_log_prob_sql})"))
        .withColumn("odds", F.expr(f"{children} - own"))
        .withColumn(
            "weighted",
            F.expr("own + greatest(odds, 0) + log1p(exp(-abs(odds))) - ln(2)"),
        )
    )
    return materialize_as_parquet(
        weighted.select(*_NODE_KEY, "zeros", "ones", "odds", "weighted"),
        "context-level",
    )


def _compute_leaf_mixtures(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's probabilities of `zero` and `one`, mixed along its path from the root.

    `left` is the remaining mixture weight. Inner nodes take a share of it, and leaves take it all.
    """
    mixtures = None
    for level in reversed(levels):
        if mixtures is None:
            nodes = level.selectExpr("*", "0D AS zero", "0D AS one", "1D AS left")
        else:
            parents = mixtures.withColumnRenamed("context", "parent")
            nodes = level.withColumn("parent", F.expr("context >> 8"))
            nodes = nodes.join(parents, ["parent", "decided"])
        weight_sql = "left" if level is levels[0] else "left / (1 + exp(odds))"
        mixtures = nodes.selectExpr(
            *_NODE_KEY,
            f"zero + {weight_sql} * {_KT_ESTIMATOR_SQL.format('zeros')} AS zero",
            f"one + {weight_sql} * {_KT_ESTIMATOR_SQL.format('ones')} AS one",
            "left / (1 + exp(-odds)) AS left",
        )
    return mixtures
