"""Test patient history jobs against hand-computed results and brute-force references."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_table_records,
    select,
)
from tests.samples import stay
from vitalake.definitions import load_sql_definitions
from vitalake.indicators.publication import stay_microdata_release
from vitalake.operators import pagerank
from vitalake.patients import episodes
from vitalake.patients.comorbidity import comorbidity_patterns
from vitalake.patients.episodes import (
    INVALID_RECORDS,
    care_episodes,
    recurrence_free_survival,
)
from vitalake.patients.readmissions import thirty_day_readmissions
from vitalake.patients.stays import read_patient_stays
from vitalake.patients.transfers import hospital_transfer_hubs
from vitalake.storage.workspace import checkpointed, stored_meanwhile


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def make_patient_stay(
    patient_id, admission_day, discharge_day, hospital="A", **overrides
):
    dates = {"ingre": str(day(admission_day)), "egreso": str(day(discharge_day))}
    return stay(paciente=patient_id, unidad=hospital, **dates | overrides)


def test_readmission_window_is_1_to_30_days_after_discharge(spark, tables):
    records = [
        make_patient_stay(1, 0, 2),
        make_patient_stay(1, 32, 33, "B", afecprin="J18"),
        make_patient_stay(1, 33, 34, motegre="5"),
    ]
    records += [
        make_patient_stay(2, 0, 2),
        make_patient_stay(2, 2, 3, "B"),
        make_patient_stay(2, 0, 2, source_name="egresos_b"),
    ]
    records += [
        make_patient_stay(3, 0, 2, "B"),
        make_patient_stay(3, 3, 4, motegre="4"),
        make_patient_stay(None, 0, 1),
    ]
    actual = thirty_day_readmissions(spark, tables(patient_stays=records)).collect()
    assert_same_rows(actual, [("A", 2, 1, 0, 0.5, 0.0), ("B", 2, 1, 1, 0.5, 0.5)])


def test_nested_stays_and_transfers_merge_into_one_episode(spark, tables, tmp_path):
    records = [
        make_patient_stay(1, 0, 10, "B", afecprin="J18"),
        make_patient_stay(1, 2, 3, afecprin="I10"),
    ]
    records += [
        make_patient_stay(1, 10, 12, motegre="04"),
        make_patient_stay(1, 13, 15, "C", motegre="5"),
    ]
    records += [make_patient_stay(1, 16, 16), make_patient_stay(1, 5, 4)]
    records += [
        make_patient_stay(1, 0, 30, ingre="1900-01-01"),
        make_patient_stay(1, 0, 30, None),
    ]
    actual = care_episodes(
        spark, tables(patient_stays=records), str(tmp_path)
    ).collect()
    first_episode = (1, 1, day(0), day(15), 4, 3, "B", "I10", True, None)
    assert_same_rows(
        actual, [first_episode, (1, 2, day(16), day(16), 1, 1, "A", "I219", False, 1)]
    )
    invalid_rows = spark.read.parquet(str(tmp_path / INVALID_RECORDS)).collect()
    reasons = sorted(row.reason for row in invalid_rows)
    assert reasons == [
        "admission_unknown",
        "discharged_before_admission",
        "no_hospital",
    ]


def test_survival_accounts_for_right_censoring(spark, tables):
    # One patient has an event at 10 days, one is censored at 15, and two have events at 40.
    records = [
        make_patient_stay(1, 0, 0),
        make_patient_stay(1, 10, 11),
        make_patient_stay(2, 24, 25),
        make_patient_stay(5, 0, 1, motegre="5"),
    ]
    records += [
        make_patient_stay(3, 0, 0),
        make_patient_stay(3, 5, 6, afecprin="J18"),
        make_patient_stay(3, 40, 40),
    ]
    records += [
        make_patient_stay(4, 0, 0),
        make_patient_stay(4, 40, 40, afecprin="C50", motegre="5"),
    ]
    actual = recurrence_free_survival(spark, tables(patient_stays=records)).collect()
    assert_same_rows(
        actual, [("Isquemias", 10, 4, 1, 0.75), ("Isquemias", 40, 2, 2, 0.0)]
    )


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Return a function that reads the query plans used to materialize patient timelines."""

    def explain_and_materialize(df):
        df.explain()
        return stored_meanwhile(df)

    monkeypatch.setattr(episodes, "stored_meanwhile", explain_and_materialize)
    return lambda: capsys.readouterr().out


@pytest.fixture
def crowded_tables(tables):
    """Build synthetic tables with edge-case histories and a skewed key shared by many patients."""
    records = [
        make_patient_stay(0, n % 40 * 3, n % 40 * 3 + n % 2, f"H{n // 40}")
        for n in range(1200)
    ]
    records += [make_patient_stay(0, 0, 0, "H0", afecprin="J18", line_no=5000)] * 1100
    records += [make_patient_stay(1, 0, 2, line_no=6000)] * 2 + [
        make_patient_stay(1, 0, 1, "B", afecprin=None)
    ]
    records += [
        make_patient_stay(1, 9, 9),
        make_patient_stay(1, 9, 9, afecprin="J18", source_name="egresos_b"),
    ]
    records += [
        make_patient_stay(1, 20, 30, afecprin="", motegre=None),
        make_patient_stay(1, 21, 22),
        make_patient_stay(1, 35, 35),
    ]
    records += [
        make_patient_stay(2, 0, 0, "", afecprin="I?"),
        make_patient_stay(2, 4, 4),
        make_patient_stay(2, 2, 2, None),
    ]
    return tables(
        patient_stays=[
            *records,
            make_patient_stay(None, 0, 500),
            make_patient_stay(3, 0, 0, egreso=None),
        ]
    )


def test_patient_timeline_uses_one_shuffle_and_two_sorts(spark, tables, stored_plans):
    recurrence_free_survival(
        spark,
        tables(patient_stays=[make_patient_stay(1, 0, 0), make_patient_stay(1, 5, 6)]),
    )
    plan = stored_plans()
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)


def test_only_skewed_keys_need_extra_shuffles(spark, crowded_tables, stored_plans):
    skew_flags_df = (
        read_patient_stays(spark, crowded_tables)
        .select("paciente", "crowded")
        .distinct()
    )
    assert_same_rows(skew_flags_df.collect(), [(0, True), (1, False), (2, False)])
    recurrence_free_survival(spark, crowded_tables)
    regular_plan, _, skewed_plan = stored_plans().partition("FileScan")
    assert regular_plan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(paciente#\w+, ingre#\w+, \d+\)", skewed_plan
    )


@pytest.mark.parametrize(
    "job", [care_episodes, recurrence_free_survival, thirty_day_readmissions]
)
def test_skewed_and_edge_case_histories_match_sql_definition(
    spark, crowded_tables, job
):
    assert_matches_sql(
        job(spark, crowded_tables), crowded_tables, load_sql_definitions()[job.__name__]
    )


def test_hub_scores_match_exact_pagerank_solution(spark, any_tables):
    transfers_sql = """
        SELECT sent.unidad, first(next.unidad ORDER BY next.ingre, next.unidad)
        FROM {distinct_patient_stays} sent JOIN {distinct_patient_stays} next USING (paciente)
        WHERE sent.motegre = 4 AND next.unidad != sent.unidad AND next.ingre - sent.egreso IN (0, 1)
        GROUP BY paciente, sent.unidad, sent.ingre, sent.egreso
    """
    transfers = Counter(select(any_tables, transfers_sql))
    hospitals = sorted({hospital for pair in transfers for hospital in pair})
    counts = np.array([[transfers[src, dst] for dst in hospitals] for src in hospitals])
    weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    coefficients = (
        np.eye(len(hospitals)) - 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    )
    scores = np.linalg.solve(
        coefficients, np.full(len(hospitals), 0.15 / len(hospitals))
    )
    metrics = (counts.sum(axis=1), counts.sum(axis=0), (counts > 0).sum(axis=0), scores)
    expected = zip(hospitals, *(metric.tolist() for metric in metrics))
    assert_same_rows(
        hospital_transfer_hubs(spark, any_tables).collect(), expected, tolerance=1e-3
    )


def test_pagerank_iterations_do_not_broadcast_graph(spark, monkeypatch, capsys):
    def checkpoint_and_explain(df):
        checkpointed_df = checkpointed(df)
        df.explain()
        return checkpointed_df

    monkeypatch.setattr(pagerank, "checkpointed", checkpoint_and_explain)
    cycle_edges_df = spark.range(4).selectExpr("id", "(id + 1) % 4", "1")
    scores = pagerank.page_rank(cycle_edges_df, damping=0.3).collect()
    assert_same_rows(scores, [(node, 0.25) for node in range(4)])
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_comorbidity_patterns_match_brute_force_itemset_counts(spark, any_tables):
    histories = defaultdict(set)
    for record in read_table_records(any_tables, "patient_stays"):
        category = (record["afecprin"] or "")[:3]
        is_valid_code = (
            len(category) == 3 and "A" <= category[0] <= "Z" and category[1:].isdigit()
        )
        if record["paciente"] is not None and is_valid_code:
            histories[record["paciente"]].add(category)
    patient_counts = Counter(
        category for history in histories.values() for category in history
    )

    expected, candidates = [], set(patient_counts)
    for size in range(2, len(patient_counts)):
        patient_itemsets = (
            combinations(sorted(history & candidates), size)
            for history in histories.values()
        )
        counts = Counter(
            itemset for itemsets in patient_itemsets for itemset in itemsets
        )
        frequent_itemsets = {
            itemset: count for itemset, count in counts.items() if count >= 5
        }
        candidates = {category for itemset in frequent_itemsets for category in itemset}
        for itemset, count in frequent_itemsets.items():
            count_if_independent = len(histories) * math.prod(
                patient_counts[code] / len(histories) for code in itemset
            )
            if any(code.startswith("I") for code in itemset):
                expected.append(
                    (";".join(itemset), size, count, count / count_if_independent)
                )
    assert expected
    assert_same_rows(comorbidity_patterns(spark, any_tables).collect(), expected)


def test_microdata_release_suppresses_fields_for_k_anonymity(spark, tables):
    records = [stay()] * 5 + [stay(egreso=f"2020-0{month}-05") for month in range(4, 9)]
    records += [stay(entidad=str(entity)) for entity in range(2, 7)]
    records += [stay(egreso=f"{year}-03-05") for year in range(2021, 2026)] + [
        stay(sexo="2")
    ] * 4
    released_rows = stay_microdata_release(spark, tables(discharges=records)).collect()
    assert Counter(row[:6] for row in released_rows) == {
        (0, "HOMBRES", "70-74", 2020, 1, 3): 5,
        (1, "HOMBRES", "70-74", 2020, 1, None): 5,
        (2, "HOMBRES", "70-74", 2020, None, None): 5,
        (3, "HOMBRES", "70-74", None, None, None): 5,
        (4, None, None, None, None, None): 4,
    }
