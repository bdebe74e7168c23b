"""Clustering of hospitals into peer groups by diagnosis case mix."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.sqltext import literal
from vitalake.operators.reshape import aggregate_by
from vitalake.session import run_concurrently
from vitalake.sources.catalogs import CAUSES, load_catalog
from vitalake.sources.tables import read_table
from vitalake.storage.workspace import checkpointed

MIN_STAYS = 30
SEEDS = range(4)

_HOSPITALS_PER_TASK = 100_000


def hospital_case_mix_clusters(
    spark: SparkSession, tables_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster hospitals with k-means on their share of stays in each diagnosis chapter."""
    profiles = checkpointed(_build_hospital_profiles(spark, tables_dir))
    hospital_count, chapter_count = profiles.selectExpr(
        "count(*)", "max(size(profile))"
    ).first()
    if not hospital_count:
        return profiles.selectExpr("unidad", "stays", "0 AS cluster", "0D AS distance")

    # Seeded k-means is deterministic only if its input is partitioned and ordered the same way.
    partition_count = 1 + hospital_count // _HOSPITALS_PER_TASK
    ordered = profiles.repartition(partition_count, "unidad").sortWithinPartitions(
        "unidad"
    )
    features = checkpointed(ordered.withColumn("features", array_to_vector("profile")))
    k_means = partial(
        KMeans, k=groups, predictionCol="cluster", initSteps=3, tol=0.0, maxIter=100
    )
    models = run_concurrently(
        spark, *(partial(k_means(seed=seed).fit, features) for seed in SEEDS)
    )
    assignments = min(
        models, key=lambda model: np.float32(model.summary.trainingCost)
    ).transform(features)

    means = ", ".join(f"avg(profile[{index}])" for index in range(chapter_count))
    centroids = aggregate_by(assignments, ["cluster"], centre=f"array({means})")
    squared_distance = " + ".join(
        f"pow(profile[{index}] - centre[{index}], 2)" for index in range(chapter_count)
    )
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "unidad", "stays", "cluster", f"sqrt({squared_distance}) AS distance"
    )


def _build_hospital_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the share of stays per catalog chapter for hospitals with at least `MIN_STAYS`."""
    causes = load_catalog(spark, tables_dir, CAUSES)
    discharges = read_table(spark, tables_dir, "discharges")
    stays = causes.classify(discharges, "afecprin", "capitulo")
    group_keys = ["unidad", "capitulo"]
    counts = checkpointed(
        aggregate_by(stays.dropna(subset=group_keys), group_keys, stays="count(*)")
    )
    chapters = sorted(counts.agg(F.collect_set("capitulo")).first()[0])
    shares = ", ".join(
        f"sum(if(capitulo = {literal(chapter)}, stays, 0)) / sum(stays)"
        for chapter in chapters
    )
    hospitals = aggregate_by(
        counts, ["unidad"], stays="sum(stays)", profile=f"array({shares})"
    )
    return hospitals.filter(f"stays >= {MIN_STAYS}")
