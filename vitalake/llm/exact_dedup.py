"""Exact duplicates, found by sorting the texts themselves. Only built-in functions are used.

Splitters drawn from a sample cut the order of normalised texts into buckets. Each bucket is sorted,
on disk if need be, and every text is compared in full with the one before it. A splitter can fall
inside a large group of copies, which then fills several buckets instead of one task; the runs that
touch a splitter are compared once more, again in full, to join them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.documents import DOCUMENT_KEY, get_shuffle_partitions, select_texts
from vitalake.llm.words import WHITESPACE
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet

_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 1 << 17
_SAMPLES_PER_BUCKET = 8

# A route is the text's leading bytes, its digest and a hash of its id, all in hexadecimal.
# Equal texts agree in the first two parts, which take this many characters.
_PREFIX_BYTES = 16
_SHARED_ROUTING_KEY_LENGTH = 2 * _PREFIX_BYTES + 16


def find_exact_duplicates(docs: DataFrame, ignored: str = WHITESPACE) -> DataFrame:
    """Group the texts that are identical once the `ignored` characters are deleted.

    Each row gets `keep_id`, `group_size`, `kept` and the `text_sha256` of its normalised text. The
    row with the longest original text stays, then the one with the smallest id; a null id comes
    last. Exactly one row of a group is `kept`, also among repeats of one row. Null, empty and blank
    texts form one group. Other columns are ignored, and an empty table gives no rows.
    """
    rows = select_texts(docs)
    splitters = _sample_splitters(rows, ignored)
    runs = materialize_as_parquet(
        _find_duplicate_runs(_with_routing_key(rows, ignored), splitters), "sorted-runs"
    )
    # At most two runs of each bucket touch a splitter, and the buckets are limited.
    joined = runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["bucket", "run"], "left"
    )
    return joined.selectExpr(
        *DOCUMENT_KEY,
        "if(best IS NULL, keep_id, best.doc_id) AS keep_id",
        "coalesce(joined_size, group_size) AS group_size",
        "opens AND (best IS NULL OR best.bucket = bucket) AS kept",
        "text_sha256",
    )


def _with_routing_key(rows: DataFrame, ignored: str) -> DataFrame:
    content = reduce(
        lambda text, one: F.replace(text, F.lit(one)), ignored, F.col("text")
    )
    route = F.concat(
        F.rpad(F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"),
        F.substring("text_sha256", 1, 16),
        F.hex(F.xxhash64("doc_id")),
    )
    return (
        rows.withColumns(
            {"length": F.length("text"), "content": content.cast("binary")}
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("route", route)
    )


def _sample_splitters(rows: DataFrame, ignored: str) -> list[str]:
    buckets = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), _MAX_BUCKETS
    )
    fraction = min(1.0, _SAMPLES_PER_BUCKET * buckets / max(rows.count(), 1))
    sample = (
        _with_routing_key(rows.sample(fraction, seed=0), ignored)
        .select("route")
        .collect()
    )
    routes = sorted(row.route for row in sample)
    return sorted(set(routes[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]))


def _assign_bucket(splitters: list[str]) -> Column:
    """How many of the splitters are at most the route, by binary search."""
    listed = F.split(F.lit(",".join(splitters)), ",")
    steps = [1 << power for power in range(len(splitters).bit_length(), -1, -1)]

    def advance(passed: Column, step: Column) -> Column:
        reached = F.get(listed, passed + step - 1) <= F.col("route")
        return F.when(reached, passed + step).otherwise(passed)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _find_duplicate_runs(routed: DataFrame, splitters: list[str]) -> DataFrame:
    """Each row's `run` of equal texts in its `bucket`, without the texts.

    Only the row that `opens` a run at a splitter keeps its text, as `edge`.
    """
    cut_texts = ", ".join(
        f"'{splitter[:_SHARED_ROUTING_KEY_LENGTH]}'" for splitter in splitters or [""]
    )
    at_splitter = F.expr(f"left(route, {_SHARED_ROUTING_KEY_LENGTH}) IN ({cut_texts})")
    bucketed = routed.withColumns(
        {"bucket": _assign_bucket(splitters), "at_splitter": at_splitter}
    )

    bucket = Window.partitionBy("bucket")
    best_first = [F.desc("length"), F.asc_nulls_last("doc_id"), "text_hash"]
    by_content = bucket.orderBy("content", *best_first)
    differs = ~F.lag("content").over(by_content).eqNullSafe(F.col("content"))
    compared = bucketed.withColumns(
        {"opens": differs, "place": F.row_number().over(by_content)}
    )
    narrow = compared.select(
        *DOCUMENT_KEY,
        "text_sha256",
        "length",
        "bucket",
        "place",
        "opens",
        F.expr("if(opens AND at_splitter, content, NULL) AS edge"),
    )

    opener = F.max(F.when(F.col("opens"), F.col("place"))).over(bucket.orderBy("place"))
    run = Window.partitionBy("bucket", "run")
    return narrow.withColumn("run", opener).withColumns(
        {
            "keep_id": F.min_by("doc_id", "place").over(run),
            "group_size": F.count("*").over(run),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """For each run at a splitter, the size and the `best` row of all runs with its text."""
    groups = aggregate_by(
        runs.filter("edge IS NOT NULL"),
        ["edge"],
        joined_size="sum(group_size)",
        best="min(struct(-length, doc_id IS NULL, doc_id, bucket))",
        parts="collect_list(struct(bucket, run))",
    )
    return groups.selectExpr("inline(parts)", "joined_size", "best")
