"""Streaming jobs for the discharge detail table and weekly admission counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalake.domain import DIED_IN_HOSPITAL
from vitalake.functions.fingerprints import FINGERPRINT_COLUMNS, compute_fingerprint
from vitalake.operators.reshape import aggregate_by
from vitalake.plans.discharges import DETAIL, DETAIL_COLUMNS, clean_stays, label_stays
from vitalake.sources.catalogs import Catalogs, load_catalogs
from vitalake.sources.schemas import DISCHARGE_FILE
from vitalake.storage.versions import VersionedTables
from vitalake.storage.workspace import new_scratch_path
from vitalake.streaming.replay import replay
from vitalake.streaming.runtime import start, state_on_disk
from vitalake.streaming.totals import RunningTotals

WEEKLY_ADMISSIONS = "weekly_admissions"


def start_discharge_detail(
    records: DataFrame, catalogs: Catalogs, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each cleaned, labelled circulatory stay to the detail table exactly once."""
    stays_df = label_stays(clean_stays(records), catalogs)
    writer = stays_df.select(
        "source_name", "line_no", *DETAIL_COLUMNS
    ).writeStream.format("parquet")
    return start(writer.option("path", f"{output_dir}/{DETAIL}"), output_dir, interval)


def start_weekly_admissions(
    records: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts deduplicated circulatory admissions and deaths per entity and week.

    Duplicates can arrive years later, so there is no watermark and every stay's fingerprint is kept
    in disk-backed state. Deduplication uses an aggregation which, unlike `dropDuplicates`, combines
    rows before the shuffle, so a heavily duplicated record can't overload one task.
    """
    group_columns = ["entidad", "week_start"]
    weekly_totals = RunningTotals(
        records.sparkSession, output_dir, WEEKLY_ADMISSIONS, group_columns
    )
    fingerprinted_df = records.withColumns(
        compute_fingerprint(["source_name", *DISCHARGE_FILE.names])
    )
    stays_df = clean_stays(fingerprinted_df).selectExpr(
        *FINGERPRINT_COLUMNS,
        "entidad",
        "date_sub(ingre, weekday(ingre)) AS week_start",
        f"int(motegre <=> {DIED_IN_HOSPITAL}) AS died",
        "current_timestamp() AS batch_time",
    )
    # Each micro-batch emits the stays it contains. A stay is new if no earlier batch contained it.
    deduplicated_df = aggregate_by(
        stays_df,
        [*FINGERPRINT_COLUMNS, *group_columns, "died"],
        is_new="min(batch_time) = max(batch_time)",
    )
    new_admissions_df = deduplicated_df.filter("is_new").selectExpr(
        *group_columns, "1 AS admissions", "died"
    )
    writer = new_admissions_df.writeStream.outputMode("update").foreachBatch(
        weekly_totals.add
    )
    with state_on_disk(records.sparkSession):
        return start(writer, output_dir, interval)


def stream_discharge_detail(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored discharges into the detail table, writing each record exactly once."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    start_query = partial(
        start_discharge_detail, catalogs=load_catalogs(spark, tables_dir)
    )
    replay(spark, tables_dir, ["discharges"], start_query, output_dir)
    return spark.read.parquet(f"{output_dir}/{DETAIL}")


def stream_weekly_admissions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored discharges into weekly admission counts, ignoring duplicates."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    replay(spark, tables_dir, ["discharges"], start_weekly_admissions, output_dir)
    return VersionedTables(spark, output_dir).read(WEEKLY_ADMISSIONS)
