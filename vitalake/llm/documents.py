"""Helpers for selecting the common input columns and applying operator results to documents."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.lookup import broadcast_if_small
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet

# Composite key that distinguishes documents even when an id is null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash long"


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text_hash`, a non-null `text`, and any `extra_cols`."""
    return docs.select(
        *_document_key_columns(), _text_column().alias("text"), *extra_cols
    )


def join_on_document_key(
    df: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join materialised `results` to `df` on `DOCUMENT_KEY`, with null-safe equality."""
    join_key = F.struct(*DOCUMENT_KEY)
    lookup = (
        broadcast_if_small(results)
        .withColumn("_identity", join_key)
        .drop(*DOCUMENT_KEY)
    )
    return (
        df.withColumn("_identity", join_key)
        .join(lookup, "_identity", how)
        .drop("_identity")
    )


def filter_documents(
    docs: DataFrame, results: DataFrame, condition: Column
) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose operator result satisfies `condition`."""
    return _explode_copies(docs, results, condition.cast("int")).select("row.*")


def replicate_documents(
    docs: DataFrame, results: DataFrame, num_copies: Column
) -> DataFrame:
    """Repeat each row of `docs` `num_copies` times, numbering the copies from 1 in `copy_no`.

    An existing `copy_no` column in `docs` is replaced.
    """
    columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "copy_no"
    ]
    return _explode_copies(docs, results, num_copies).select(*columns, "copy_no")


def merge_spans(spans: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Merge overlapping or adjacent byte spans per key into sorted `starts` and `stops` arrays."""
    endpoints = {
        f"{end}s": f"sort_array(collect_list({end}))" for end in ("start", "stop")
    }
    merged_endpoints = {
        "starts": F.expr(
            "filter(starts, (start, i) -> (start <= get(stops, i - 1)) IS NOT true)"
        ),
        "stops": F.expr(
            "filter(stops, (stop, i) -> (stop >= get(starts, i + 1)) IS NOT true)"
        ),
    }
    return aggregate_by(spans, keys, **endpoints, **measures).withColumns(
        merged_endpoints
    )


def remove_spans(df: DataFrame) -> DataFrame:
    """Add a `kept` column with the bytes of `text` outside any spans from `merge_spans`."""
    segments_sql = """zip_with(array_prepend(stops, 0), array_append(starts, length(bytes)),
        (start, stop) -> string(substring(bytes, start + 1, stop - start)))"""
    retained = F.expr(
        f"if(starts IS NULL, bytes, binary(array_join({segments_sql}, '')))"
    )
    return (
        df.withColumn("bytes", F.expr("binary(text)"))
        .withColumn("kept", retained)
        .drop("bytes")
    )


def with_global_rank(df: DataFrame, order_by: Column) -> DataFrame:
    """Add a zero-based global `rank` by `order_by`, avoiding a single-partition window."""
    sorted_df = df.orderBy(order_by).withColumns(
        {
            "part": F.spark_partition_id(),
            "place": F.monotonically_increasing_id() % (1 << 33),
        }
    )
    sorted_df = materialize_as_parquet(sorted_df, "ordered")
    counts = dict(sorted_df.groupBy("part").count().collect())
    partition_sizes = (
        counts.get(partition, 0) for partition in range(max(counts, default=0))
    )
    rank = F.lit(list(accumulate(partition_sizes, initial=0)))[F.col("part")] + F.col(
        "place"
    )
    return sorted_df.select(*df.columns, rank.alias("rank"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _text_column() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_text_column()).alias("text_hash"),
    ]


def _explode_copies(
    docs: DataFrame, results: DataFrame, num_copies: Column
) -> DataFrame:
    """Return each input row as a `row` struct, once per `copy_no`.

    Keys with a copy count of 1 are left out of the lookup, so texts aren't shuffled while it is
    small. Duplicate rows with different copy counts are indistinguishable, so one gets their sum.
    """
    copy_counts = aggregate_by(
        results.select(*DOCUMENT_KEY, num_copies.alias("copies")),
        DOCUMENT_KEY,
        alike="min(copies) = max(copies)",
        copies="int(if(min(copies) = max(copies), min(copies), sum(copies)))",
    )
    copy_counts = materialize_as_parquet(
        copy_counts.filter("NOT alike OR copies != 1"), "verdicts"
    )
    joined = join_on_document_key(
        docs.select(*_document_key_columns(), F.struct("*").alias("row")), copy_counts
    )
    resolved = joined.filter("alike IS NOT false")
    if not copy_counts.filter("NOT alike").isEmpty():
        resolved = resolved.unionByName(
            joined.filter("NOT alike").dropDuplicates(list(DOCUMENT_KEY))
        )
    retained = resolved.fillna(1, ["copies"]).filter("copies > 0")
    return retained.selectExpr("row", "explode(sequence(1, copies)) AS copy_no")
