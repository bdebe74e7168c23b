"""Hospital readmission rates."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.reshape import aggregate_by
from vitalake.patients.stays import read_patient_stays
from vitalake.storage.workspace import checkpointed, stored_meanwhile


def thirty_day_readmissions(
    spark: SparkSession, tables_dir: str, days: int = 30
) -> DataFrame:
    """Compute each hospital's readmission rate for circulatory stays, within 30 days by default.

    Stays that ended in a transfer or death have no follow-up and are excluded as index stays. A
    readmission may be at any hospital, from the day after discharge onward. The next admission is
    found with a window over each patient's dates, which avoids joining all pairs of stays.
    """
    with stored_meanwhile(read_patient_stays(spark, tables_dir)) as stays:
        index_stays = stays.filter("circulatory AND NOT transferred AND NOT died")
        hospital_counts = aggregate_by(
            index_stays.join(
                _compute_days_to_readmission(stays, index_stays), ["paciente", "egreso"]
            ),
            ["unidad"],
            index_stays="count(*)",
            readmitted=f"count_if(to_any <= {days})",
            readmitted_circulatory=f"count_if(to_circulatory <= {days})",
        )
        return checkpointed(hospital_counts).selectExpr(
            "*",
            "readmitted / index_stays AS share",
            "readmitted_circulatory / index_stays AS circulatory_share",
        )


def _compute_days_to_readmission(stays: DataFrame, index_stays: DataFrame) -> DataFrame:
    """Compute days from each discharge to the next all-cause and next circulatory admission."""
    events = stays.selectExpr(
        "paciente", "ingre AS day", "true AS admitted", "circulatory"
    ).union(index_stays.selectExpr("paciente", "egreso", "false", "false"))
    daily_events = aggregate_by(
        events,
        ["paciente", "day"],
        admitted="any(admitted)",
        circulatory="any(circulatory)",
    )
    lookahead_window = """OVER (PARTITION BY paciente ORDER BY day DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return daily_events.selectExpr(
        "paciente",
        "day AS egreso",
        f"datediff(min(if(admitted, day, NULL)) {lookahead_window}, day) AS to_any",
        f"datediff(min(if(circulatory, day, NULL)) {lookahead_window}, day) AS to_circulatory",
    )
