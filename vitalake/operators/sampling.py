"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import checkpointed

_HASH_BUCKETS = 1024


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Sample 1/`one_in` of each stratum, rounded up, and add `stratum_size` and `weight` columns.

    Selects the rows with the lowest hashes of the unique key `id_cols`, regardless of input order.
    To avoid sorting a whole stratum, hashes are counted in narrow range buckets to find the cutoff,
    and rows are ranked only within a bucket. Strata columns must not be null.
    """
    partition_by = ", ".join(strata)
    row_key = ", ".join(id_cols)
    uniform_sql = f"xxhash64({row_key}, {seed}) / pow(2, 64) + 0.5"
    # The buckets cover twice the sampling fraction. All higher hashes go to one overflow bucket,
    # which is only ever sampled for small strata.
    bucketed = df.withColumn("_draw", F.expr(uniform_sql)).withColumn(
        "_slice",
        F.expr(f"least(floor(_draw * {_HASH_BUCKETS * one_in // 2}), {_HASH_BUCKETS})"),
    )
    cutoffs = (
        aggregate_by(bucketed, [*strata, "_slice"], _size="count(*)")
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {partition_by} ORDER BY _slice) - _size AS _before",
            f"sum(_size) OVER (PARTITION BY {partition_by}) AS stratum_size",
        )
        .withColumn("_wanted", F.expr(f"(stratum_size + {one_in - 1}) DIV {one_in}"))
        .filter("_before < _wanted AND _wanted <= _before + _size")
        .selectExpr(
            *strata,
            "_slice AS _last_slice",
            "_wanted - _before AS _from_last_slice",
            "stratum_size",
            "stratum_size / _wanted AS weight",
        )
    )
    rank_sql = f"row_number() OVER (PARTITION BY _slice, {partition_by} ORDER BY _draw, {row_key})"
    return (
        lookup_join(bucketed, checkpointed(cutoffs), strata)
        .filter("_slice <= _last_slice")
        .withColumn("_rank", F.expr(rank_sql))
        .filter("_slice < _last_slice OR _rank <= _from_last_slice")
        .select(*df.columns, "stratum_size", "weight")
    )
