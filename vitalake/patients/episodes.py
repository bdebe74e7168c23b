"""Episodes of care, which merge stays so each illness counts once, and time to recurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.reshape import aggregate_by
from vitalake.patients.stays import (
    deduplicate_stays,
    transform_per_patient,
    read_patient_stays,
    find_invalid_records,
)
from vitalake.sources.catalogs import CAUSES, load_catalog
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import make_publisher
from vitalake.storage.workspace import checkpointed, new_scratch_path, stored_meanwhile

EPISODES = "care_episodes"
INVALID_RECORDS = "unplaceable_records"


def join_episodes(stays: DataFrame) -> DataFrame:
    """Merge each patient's overlapping stays into episodes. A transfer extends a stay by one day.

    Stays are pre-aggregated by admission date, so the number of calendar days bounds the rows per
    window partition, even for a hot patient key that was assigned to many people.
    """
    daily_admissions = aggregate_by(
        stays,
        ["paciente", "ingre"],
        covered_to="max(date_add(egreso, int(transferred)))",
        end_date="max(egreso)",
        stays="count(*)",
        hospitals="collect_set(unidad)",
        first_unidad="min(struct(egreso, unidad)).unidad",
        afecprin="min(if(circulatory, struct(egreso, unidad, afecprin), NULL)).afecprin",
        died="any(died)",
    )
    window_spec = "PARTITION BY paciente ORDER BY ingre"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sessionized = daily_admissions.selectExpr(
        "*",
        f"if(ingre <= max(covered_to) {preceding_window}, 0, 1) AS opens",
        f"datediff(ingre, max(end_date) {preceding_window}) AS days_since_previous",
    ).selectExpr("*", f"int(sum(opens) OVER ({window_spec})) AS episode_no")
    return aggregate_by(
        sessionized,
        ["paciente", "episode_no"],
        start_date="min(ingre)",
        end_date="max(end_date)",
        stays="sum(stays)",
        hospitals="bigint(size(array_distinct(flatten(collect_list(hospitals)))))",
        first_unidad="min_by(first_unidad, ingre)",
        afecprin="min_by(afecprin, ingre) FILTER (WHERE afecprin IS NOT NULL)",
        died="any(died)",
        days_since_previous="min_by(days_since_previous, ingre)",
    )


def care_episodes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish episodes of care, merging each patient's transfers and overlapping stays.

    Records with a missing patient, a missing hospital or implausible dates are published
    separately, with the rejection reason.
    """
    publish = make_publisher(output_dir or new_scratch_path(spark, "episodes"))
    records = read_table(spark, tables_dir, "patient_stays")
    publish(find_invalid_records(records), INVALID_RECORDS)
    return publish(
        transform_per_patient(deduplicate_stays(records), join_episodes), EPISODES
    )


def recurrence_free_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier recurrence-free survival curves by cause group.

    Follow-up starts when a patient is discharged alive from their first circulatory episode. The
    event is the next circulatory or fatal episode. Patients without an event are censored at the
    last date in the data.
    """
    stays = read_patient_stays(spark, tables_dir)
    with stored_meanwhile(
        transform_per_patient(stays, lambda df: _get_index_episodes(join_episodes(df)))
    ) as index_episodes:
        censor_date = index_episodes.agg(F.max("last_seen")).scalar()
        cohort = index_episodes.filter("NOT entry.died").select(
            "entry.afecprin",
            F.datediff(F.coalesce("event_date", censor_date), "entry.end_date").alias(
                "days"
            ),
            "event_date",
        )
        classified = load_catalog(spark, tables_dir, CAUSES).classify(
            cohort, "afecprin", "grupo"
        )
        event_table = checkpointed(
            aggregate_by(
                classified,
                ["grupo", "days"],
                leaving="count(*)",
                events="count(event_date)",
            )
        )
    at_risk_sql = "sum(leaving) OVER (PARTITION BY grupo ORDER BY days DESC) AS at_risk"
    survival_sql = (
        "exp(sum(log1p(-events / at_risk)) OVER (PARTITION BY grupo ORDER BY days))"
    )
    return (
        event_table.selectExpr("grupo", "days", at_risk_sql, "events")
        .filter("events > 0")
        .selectExpr("*", f"if(events = at_risk, 0D, {survival_sql}) AS survival")
    )


def _get_index_episodes(episodes: DataFrame) -> DataFrame:
    """Return each patient's first circulatory episode as `entry`.

    `event_date` is the start date of the next circulatory or fatal episode, if any.
    """
    index_episode_sql = (
        "min(if(afecprin IS NULL, NULL, episode_no)) OVER (PARTITION BY paciente)"
    )
    is_event = "episode_no > entry_no AND (afecprin IS NOT NULL OR died)"
    return aggregate_by(
        episodes.selectExpr("*", f"{index_episode_sql} AS entry_no"),
        ["paciente"],
        entry="min(struct(end_date, afecprin, died)) FILTER (WHERE episode_no = entry_no)",
        event_date=f"min(start_date) FILTER (WHERE {is_event})",
        last_seen="max(end_date)",
    )
