"""Length-of-stay and bed occupancy indicators.

Stays are pre-aggregated into counts by length, or by admission and discharge date, before sorting.
They are never exploded into daily rows, so the number of rows to sort is bounded regardless of a
hospital's volume.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import FIRST_YEAR, LAST_YEAR
from vitalake.operators.reshape import aggregate_by
from vitalake.operators.series import fill_calendar, histogram_percentiles
from vitalake.plans.discharges import read_stays
from vitalake.sources.catalogs import CAUSES, load_catalog

_LENGTH_MATCHES_DATES_SQL = "dias_esta = datediff(egreso, ingre)"


def length_of_stay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute bed days and exact length-of-stay percentiles by year, cause group and age band."""
    causes = load_catalog(spark, tables_dir, CAUSES)
    stays = read_stays(spark, tables_dir).filter("dias_esta >= 0")
    classified_stays = causes.classify(stays, "afecprin", "grupo")
    group_cols = ["anio", "grupo", "rango_edad"]
    return histogram_percentiles(
        aggregate_by(classified_stays, [*group_cols, "dias_esta"], cases="count(*)"),
        group_cols,
        "dias_esta",
        "cases",
        {"median_days": 50, "p90_days": 90, "max_days": 100},
        stays="sum(cases)",
        bed_days="sum(cases * dias_esta)",
        mean_days="sum(cases * dias_esta) / sum(cases)",
    )


def approx_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute length-of-stay percentiles per hospital and nationally (null `unidad`).

    Lengths are small, low-cardinality integers, so a histogram is cheaper than a quantile sketch
    and also happens to be exact.
    """
    stays = read_stays(spark, tables_dir).filter(
        "unidad IS NOT NULL AND dias_esta >= 0"
    )
    stays_by_length = stays.groupingSets(
        [["unidad", "dias_esta"], ["dias_esta"]], "unidad", "dias_esta"
    )
    return histogram_percentiles(
        stays_by_length.agg(F.expr("count(*) AS cases")),
        ["unidad"],
        "dias_esta",
        "cases",
        {"p50_days": 50, "p90_days": 90, "p99_days": 99},
        stays="sum(cases)",
    )


def daily_bed_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count inpatients with circulatory disease by day and entity of residence."""
    start_date = date(FIRST_YEAR, 1, 1)
    end_date = date(LAST_YEAR, 12, 31)
    stays = read_stays(spark, tables_dir).filter(
        f"dias_esta >= 0 AND {_LENGTH_MATCHES_DATES_SQL}"
    )
    bed_events = stays.selectExpr(
        "entidad", "stack(2, ingre, 1, egreso, -1) AS (day, beds)"
    )
    # Events before the period are clamped to its first day, where they set the initial occupancy.
    clamped_date = F.expr(f"least(greatest(day, DATE'{start_date}'), DATE'{end_date}')")
    daily_counts = aggregate_by(
        bed_events.withColumn("census_date", clamped_date),
        ["entidad", "census_date"],
        admitted="count_if(day = census_date AND beds > 0)",
        discharged="count_if(day = census_date AND beds < 0)",
        change="sum(if(day <= census_date, beds, 0))",
    )
    return fill_calendar(
        daily_counts, "entidad", "census_date", start_date, end_date, "DAY"
    ).selectExpr(
        "* EXCEPT (change)",
        "sum(change) OVER (PARTITION BY entidad ORDER BY census_date) AS in_hospital",
    )


def hospital_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute peak bed occupancy by circulatory patients for each hospital and year."""
    stays = read_stays(spark, tables_dir).filter(
        f"unidad IS NOT NULL AND dias_esta > 0 AND {_LENGTH_MATCHES_DATES_SQL}"
    )
    stays_by_year = stays.withColumn(
        "anio", F.expr("explode(sequence(year(ingre), year(egreso - 1)))")
    )
    start_date_sql = "greatest(ingre, make_date(anio, 1, 1))"
    end_date_sql = "least(egreso, make_date(anio + 1, 1, 1))"
    bed_events = stays_by_year.selectExpr(
        "unidad",
        "anio",
        f"stack(2, {start_date_sql}, 1, {end_date_sql}, -1) AS (day, beds)",
    )
    year_partition = "PARTITION BY unidad, anio"
    occupancy_intervals = (
        aggregate_by(bed_events, ["unidad", "anio", "day"], change="sum(beds)")
        .selectExpr(
            "*",
            f"sum(change) OVER ({year_partition} ORDER BY day ROWS UNBOUNDED PRECEDING) AS beds",
            f"datediff(lead(day) OVER ({year_partition} ORDER BY day), day) AS days",
        )
        .withColumn("peak", F.expr(f"max(beds) OVER ({year_partition})"))
    )
    return aggregate_by(
        occupancy_intervals,
        ["unidad", "anio"],
        bed_days="sum(beds * days)",
        peak_beds="max(beds)",
        peak_date="min(day) FILTER (WHERE beds = peak)",
        days_at_peak="int(sum(days) FILTER (WHERE beds = peak))",
    )
