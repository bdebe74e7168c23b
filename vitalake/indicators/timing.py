"""Monthly excess mortality and death registration delay indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import FIRST_YEAR, LAST_YEAR
from vitalake.functions.codes import UNKNOWN_YEAR
from vitalake.indicators.strata import in_period
from vitalake.operators.reshape import aggregate_by
from vitalake.operators.series import fill_calendar
from vitalake.plans.mortality import read_deaths

BASELINE_YEARS = 5


def excess_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare monthly deaths from 2020 on with the 2015-2019 mean for the same calendar month."""
    deaths = _read_dated_deaths(spark, tables_dir)
    monthly_counts = aggregate_by(
        deaths.withColumn("month_start", F.trunc("fecha_ocurr", "month")),
        ["ent_resid", "month_start"],
        observed="count(*)",
    )
    start_date = date(FIRST_YEAR, 1, 1)
    end_date = date(LAST_YEAR, 12, 1)
    in_baseline_sql = f"year(month_start) < {FIRST_YEAR + BASELINE_YEARS}"
    month_window = "OVER (PARTITION BY ent_resid, month(month_start))"
    expected_sql = (
        f"sum(if({in_baseline_sql}, observed, 0)) {month_window} / {BASELINE_YEARS}"
    )
    cumulative_window = "OVER (PARTITION BY ent_resid ORDER BY month_start)"
    return (
        fill_calendar(
            monthly_counts, "ent_resid", "month_start", start_date, end_date, "MONTH"
        )
        .withColumn("expected", F.expr(expected_sql))
        .filter(f"NOT {in_baseline_sql}")
        .selectExpr(
            "*",
            "try_divide(observed, expected) AS ratio",
            f"sum(observed) {cumulative_window} AS observed_to_date",
            f"sum(expected) {cumulative_window} AS expected_to_date",
        )
    )


def registration_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cumulative share of each year's deaths registered after each month of delay."""
    valid_registration_sql = (
        f"mes_regis BETWEEN 1 AND 12 AND anio_regis BETWEEN 1 AND {UNKNOWN_YEAR - 1}"
    )
    delay_sql = "12 * (anio_regis - anio_ocur) + mes_regis - mes_ocurr"
    deaths_with_delay = (
        _read_dated_deaths(spark, tables_dir)
        .withColumn(
            "months", F.expr(f"if({valid_registration_sql}, {delay_sql}, NULL)")
        )
        .withColumn("delay_months", F.expr("if(months >= 0, months, NULL)"))
    )
    delay_counts = aggregate_by(
        deaths_with_delay, ["ent_resid", "anio_ocur", "delay_months"], deaths="count(*)"
    )
    known_delay_count_sql = "sum(if(delay_months IS NULL, NULL, deaths))"
    cohort_partition = "PARTITION BY ent_resid, anio_ocur"
    share_sql = f"{known_delay_count_sql} OVER ({cohort_partition} ORDER BY delay_months NULLS FIRST) / {known_delay_count_sql} OVER ({cohort_partition})"
    return delay_counts.withColumn("registered_share", F.expr(share_sql))


def _read_dated_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    deaths = read_deaths(spark, tables_dir)
    return deaths.filter(f"{in_period('anio_ocur')} AND fecha_ocurr IS NOT NULL")
