"""Helpers to union, aggregate, deduplicate and reshape DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.sqltext import identifier, literal, to_sql_literals

# Keys are hashed into buckets to detect skew. A bucket is skewed if it has more than
# _CROWDED_ROWS rows and more than 1/_CROWDED_ONE_IN of all rows.
_KEY_BUCKETS = 32_768
_CROWDED_ROWS, _CROWDED_ONE_IN = 1000, 4096


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no tables to combine")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by `keys` and compute one column for each named SQL aggregate."""
    agg_cols = [
        F.expr(f"{sql} AS {identifier(name)}") for name, sql in aggregations.items()
    ]
    return rows.groupBy(*keys).agg(*agg_cols)


def wide_to_long(
    rows: DataFrame, keys: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot all non-key columns into `name_col` and `value_col`.

    Rows with null values are retained.
    """
    unpivot_cols = [identifier(column) for column in rows.columns if column not in keys]
    return rows.unpivot(list(keys), unpivot_cols, name_col, value_col)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `version_cols`.

    Spark deduplicates within each task before the shuffle, so hot keys don't cause skew. This
    sorts all of a task's rows; use `get_latest_records` to avoid that when scanning a large table.
    """
    partition_by = ", ".join(map(identifier, keys))
    order_by = ", ".join(f"{identifier(column)} DESC" for column in version_cols)
    rank_sql = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _place"
    )
    return rows.selectExpr("*", rank_sql).filter("_place = 1").drop("_place")


def get_latest_records(
    records: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    per: Sequence[str] = (),
    mark_crowded: str | None = None,
) -> DataFrame:
    """Deduplicate a large materialized table on `keys` plus `per`, keeping the latest record.

    One split of a compressed file can hold gigabytes of records, so sorting is deferred until after
    the shuffle. The result stays partitioned by `keys`. An initial pass detects skewed keys, and
    only their records are also deduplicated before the shuffle.

    If a key may have too many `per` values for one task, set `mark_crowded` to the name of a new
    flag column. It is true for skewed keys, which then stay distributed across partitions; only
    the remaining records are partitioned by `keys`.
    """
    bucket_sql = f"pmod(xxhash64({', '.join(map(identifier, keys))}), {_KEY_BUCKETS})"
    partition_cols = [identifier(key) for key in keys]
    dedup_keys = [*keys, *per]
    skewed_df = None
    if skewed_buckets := _find_skewed_buckets(records, bucket_sql):
        is_skewed = F.expr(f"{bucket_sql} IN ({to_sql_literals(skewed_buckets)})")
        skewed_df = records.filter(is_skewed)
        records = records.filter(~is_skewed)
    if mark_crowded is None:
        if skewed_df is not None:
            records = records.union(latest_per_key(skewed_df, dedup_keys, version_cols))
        return latest_per_key(
            records.repartition(*partition_cols), dedup_keys, version_cols
        )

    # Downstream steps run in these tasks. An explicit partition count prevents AQE coalescing.
    partitioned = records.repartition(_get_shuffle_partitions(records), *partition_cols)
    latest = latest_per_key(partitioned, dedup_keys, version_cols).withColumn(
        mark_crowded, F.lit(False)
    )
    if skewed_df is None:
        return latest
    latest_skewed = get_latest_records(skewed_df, dedup_keys, version_cols)
    return latest.union(latest_skewed.withColumn(mark_crowded, F.lit(True)))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _find_skewed_buckets(records: DataFrame, bucket_sql: str) -> list[int]:
    counts = aggregate_by(
        records.selectExpr(f"{bucket_sql} AS bucket"), ["bucket"], n="count(*)"
    )
    candidates_sql = (
        f"collect_list(struct(bucket, n)) FILTER (WHERE n > {_CROWDED_ROWS})"
    )
    skewed_sql = f"filter(candidates, one -> one.n * {_CROWDED_ONE_IN} > total).bucket"
    return (
        aggregate_by(counts, [], candidates=candidates_sql, total="sum(n)")
        .selectExpr(skewed_sql)
        .first()[0]
    )


def profile_columns(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Compute the named SQL aggregates, with one row per key and profiled column (`column_name`).

    Use `{column}` in an aggregate as a placeholder for the profiled column. All columns are
    aggregated together and only the result is unpivoted, which avoids exploding the input rows.
    """
    profile_exprs = (
        f"named_struct('column_name', {literal(column)}, "
        + ", ".join(
            f"'{name}', {sql.format(column=column)}"
            for name, sql in aggregations.items()
        )
        + ")"
        for column in columns
    )
    wide_df = aggregate_by(rows, keys, profiles=f"array({', '.join(profile_exprs)})")
    return wide_df.select(*keys, F.inline("profiles"))
