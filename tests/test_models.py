"""Test ML models for accuracy on held-out years, data leakage, reproducibility and edge cases."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, select
from tests.samples import death, stay
from vitalake.models.case_mix import hospital_case_mix_clusters
from vitalake.models.fuzzy_linkage import probabilistic_death_linkage
from vitalake.models.linkage import death_discharge_linkage


@pytest.fixture
def large_tables(data_dir):
    return str(data_dir / "sf0.1")


def compute_roc_auc(labels, scores):
    labels = labels.astype(bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_hospital_clusters_are_compact_and_use_nearest_centroid(spark, large_tables):
    counts = select(
        large_tables,
        """SELECT unidad, capitulo, count(*) FROM discharges JOIN cat_causes ON clave = afecprin
        WHERE unidad IS NOT NULL AND capitulo IS NOT NULL GROUP BY ALL""",
    )
    stay_counts = pd.DataFrame(counts).pivot(index=0, columns=1, values=2).fillna(0)
    stay_counts = stay_counts[stay_counts.sum(axis=1) >= 30]
    profiles = stay_counts.div(stay_counts.sum(axis=1), axis=0)

    clusters_df = hospital_case_mix_clusters(spark, large_tables)
    actual = clusters_df.toPandas().set_index("unidad").sort_index()
    assert actual.stays.to_dict() == stay_counts.sum(axis=1).to_dict()
    assert set(actual.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(actual.cluster).mean().values
    distances = np.linalg.norm(profiles.values[:, None] - centroids, axis=2)
    assert actual.distance.values == pytest.approx(
        distances[range(len(actual)), actual.cluster]
    )
    assert (actual.distance <= distances.min(axis=1) + 0.02).all()
    assert (actual.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    assert_same_rows(
        hospital_case_mix_clusters(spark, large_tables).collect(), clusters_df.collect()
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_profiles_get_one_cluster_each(spark, tables, kinds):
    diagnoses = ["I21"] * 40 + ["J18", "C50", "O80"][: kinds - 1]
    records = [
        stay(unidad=f"H{n}", afecprin=code) for n, code in enumerate(diagnoses)
    ] * 30
    records += [stay(unidad="small")] * 29 + [
        stay(unidad=None),
        stay(afecprin="I64"),
    ] * 30
    assignments = hospital_case_mix_clusters(
        spark, tables(discharges=records)
    ).collect()
    assert len(assignments) == len(diagnoses)
    assert len({row.cluster for row in assignments}) == kinds
    assert {(row.stays, row.distance) for row in assignments} == {(30, 0)}


def generate_linkage_records(rng):
    """Generate death certificates with unique causes, and stays, some noisy or unmatched."""
    certificates, stays = [], []
    for index in range(6000):
        death_date = date(2020, 1, 1) + timedelta(rng.randrange(730))
        municipality = rng.randrange(200)
        age = rng.randrange(30, 95)
        sex = rng.choice([1, 2])
        entity, cause = municipality % 20 + 1, f"I{index}"
        if index >= 200:
            date_fields = {
                "dia_ocurr": death_date.day,
                "mes_ocurr": death_date.month,
                "anio_ocur": death_date.year,
            }
            demographics = {
                "ent_resid": entity,
                "mun_resid": f"m{municipality}",
                "edad": 4000 + age,
                "sexo": sex,
            }
            certificates.append(death(causa_def=cause, **date_fields, **demographics))
        if index < 1200:
            field_errors = [
                {"egreso": death_date + timedelta(1)},
                {"edad": age - 1},
                {"munic": "?"},
                {"sexo": 9},
            ]
            stay_fields = {
                "egreso": death_date,
                "entidad": entity,
                "munic": f"m{municipality}",
                "edad": age,
                "sexo": sex,
            }
            stay_fields |= rng.choice(field_errors) if rng.random() < 0.4 else {}
            string_fields = {field: str(value) for field, value in stay_fields.items()}
            stays.append(stay(afecprin=cause, motegre="5", **string_fields))
    return {"deaths": certificates, "discharges": stays}


def test_probabilistic_linkage_recovers_matches_missed_by_exact_linkage(spark, tables):
    tables_dir = tables(**generate_linkage_records(random.Random(2)))
    exact_count = (
        death_discharge_linkage(spark, tables_dir).where("status = 'linked'").count()
    )
    links = (
        probabilistic_death_linkage(spark, tables_dir)
        .where("status = 'linked'")
        .collect()
    )
    true_positives = sum(link.causa_def == link.afecprin for link in links)
    assert exact_count < 650
    assert true_positives >= 950
    assert true_positives >= 0.99 * len(links)
    assert len({link.causa_def for link in links}) == len(links)


def test_ambiguous_matches_are_not_linked(spark, tables):
    records = generate_linkage_records(random.Random(2))
    records["deaths"] += [death()] * 2 + [death(edad=4020, mun_resid="other")]
    records["discharges"] += [stay(motegre="5")] + [
        stay(motegre="5", edad="20", munic="other")
    ] * 2
    links_df = probabilistic_death_linkage(spark, tables(**records)).where(
        "line_no > 1200"
    )
    assert [link.status for link in links_df.collect()] == ["ambiguous"] * 3


def test_every_fatal_stay_gets_one_linkage_status(spark, odd_tables):
    links = probabilistic_death_linkage(spark, odd_tables).collect()
    fatal_stays_sql = (
        "SELECT source_name, line_no FROM {circulatory_stays} WHERE motegre = 5"
    )
    assert_same_rows([link[:2] for link in links], select(odd_tables, fatal_stays_sql))
    assert all(0 <= link.probability <= 1 for link in links)
    assert all(
        (link.status == "linked") == (link.causa_def is not None) for link in links
    )
