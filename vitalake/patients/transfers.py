"""Analyze patient transfers between hospitals."""

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.pagerank import page_rank
from vitalake.operators.reshape import aggregate_by
from vitalake.patients.stays import read_patient_stays
from vitalake.storage.workspace import checkpointed, stored_meanwhile


def count_transfers(stays: DataFrame) -> DataFrame:
    """Count the `transfers` from each `sender` to each `receiver`.

    The receiver is the next hospital, other than the sender, to admit the patient on the day of
    discharge or the day after. Same-day ties go to the first hospital by name. Keeping two
    candidates per day is enough, since at most one of them is the sender.
    """
    admissions = aggregate_by(
        stays,
        ["paciente", "ingre"],
        hospitals="slice(sort_array(collect_set(unidad)), 1, 2)",
    )
    candidate_receivers = aggregate_by(
        admissions.selectExpr("*", "explode(array(ingre, ingre - 1)) AS egreso"),
        ["paciente", "egreso"],
        candidates="flatten(sort_array(collect_list(struct(ingre, hospitals))).hospitals)",
    )
    transfer_pairs = (
        stays.filter("transferred")
        .join(candidate_receivers, ["paciente", "egreso"])
        .selectExpr(
            "unidad AS sender", "get(array_remove(candidates, unidad), 0) AS receiver"
        )
    )
    return aggregate_by(
        transfer_pairs.dropna(), ["sender", "receiver"], transfers="count(*)"
    )


def hospital_transfer_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each hospital's transfer totals and PageRank in the transfer graph."""
    with stored_meanwhile(read_patient_stays(spark, tables_dir)) as stays:
        transfers = checkpointed(count_transfers(stays))
    endpoints_sql = "stack(2, sender, transfers, 0L, receiver, 0L, transfers)"
    hospital_totals = aggregate_by(
        transfers.selectExpr(f"{endpoints_sql} AS (unidad, outgoing, incoming)"),
        ["unidad"],
        sent="sum(outgoing)",
        received="sum(incoming)",
        senders="count_if(incoming > 0)",
    )
    return hospital_totals.join(
        page_rank(transfers).withColumnRenamed("node", "unidad"), "unidad"
    )
