"""Frequent itemset mining of diagnoses that co-occur in the same patients."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import CIRCULATORY_PREFIX
from vitalake.functions.codes import cause_category
from vitalake.operators.reshape import aggregate_by
from vitalake.sources.tables import read_table
from vitalake.storage.workspace import checkpointed, stored_meanwhile


def comorbidity_patterns(
    spark: SparkSession, tables_dir: str, min_patients: int = 5, one_in: int = 10_000
) -> DataFrame:
    """Find frequent sets of co-occurring diagnoses that include a circulatory diagnosis.

    A set of categories is reported if at least `min_patients` patients, and at least 1/`one_in` of
    all patients, have had every category in it at some point. `lift` is the ratio of the observed
    patient count to the count expected if the categories were independent.
    """
    records = read_table(spark, tables_dir, "patient_stays")
    valid_records = records.filter(
        "paciente IS NOT NULL AND afecprin RLIKE '^[A-Z][0-9]{2}'"
    )
    diagnoses = valid_records.select(
        "paciente", cause_category("afecprin").alias("category")
    )
    histories = aggregate_by(
        diagnoses, ["paciente"], items="collect_set(category)"
    ).drop("paciente")
    with stored_meanwhile(histories) as patients:
        num_patients = patients.count()
        min_count = max(min_patients, math.ceil(num_patients / one_in))
        # Subtract 0.5 so that rounding error in the support fraction can't raise the minimum count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / max(num_patients, min_count)
        )
        itemsets = checkpointed(
            fp_growth.fit(
                patients.filter(F.lit(num_patients >= min_count))
            ).freqItemsets
        )

    # The frequency map stays small: a letter and two digits allow at most 2,600 categories.
    singletons = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS category", "freq"
    )
    category_counts = singletons.agg(
        F.map_from_entries(F.collect_list(F.struct("category", "freq")))
    ).scalar()
    expected_count_sql = f"aggregate(items, {num_patients}D, (expected, item) -> expected * sizes[item] / {num_patients})"
    return (
        itemsets.filter(
            f"size(items) > 1 AND exists(items, item -> item LIKE '{CIRCULATORY_PREFIX}%')"
        )
        .withColumns({"sizes": category_counts, "items": F.sort_array("items")})
        .selectExpr(
            "array_join(items, ';') AS categories",
            "size(items) AS category_count",
            "freq AS patients",
            f"freq / {expected_count_sql} AS lift",
        )
    )
