"""Tests comparing iterative fits, sketches and samples with row-by-row reference results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, read_table_records, select
from tests.samples import death, projection, stay
from vitalake.functions.ages import AGE_BANDS
from vitalake.indicators.publication import WIDE_EXPORT_TABLE, age_band_wide_export
from vitalake.models.raking import population_raking
from vitalake.models.redistribution import unknown_deaths_redistribution
from vitalake.models.smoothing import municipal_smoothed_risk
from vitalake.quality.discharges import discharge_audit_sample
from vitalake.sources.schemas import POPULATION_BAND_COLUMNS

OBSERVED_AND_EXPECTED_SQL = """
    WITH exposure AS (
        SELECT clave, sexo, rango_edad, sum(people) AS years FROM {municipal_age_bands}
        WHERE people > 0 AND ano BETWEEN 2015 AND 2024 AND sexo IN ('HOMBRES', 'MUJERES')
            AND clave IS NOT NULL
        GROUP BY ALL
    ), died AS (
        SELECT mun_resid AS clave, sexo, rango_edad, count(*) AS n FROM {circulatory_deaths}
        WHERE anio_ocur BETWEEN 2015 AND 2024 GROUP BY ALL
    ), strata AS (
        SELECT clave, n, years * sum(n) OVER alike / sum(years) OVER alike AS expected
        FROM exposure LEFT JOIN died USING (clave, sexo, rango_edad)
        WINDOW alike AS (PARTITION BY sexo, rango_edad)
    )
    SELECT clave, coalesce(sum(n), 0), sum(expected)
    FROM strata GROUP BY ALL HAVING sum(expected) > 0
"""


def get_age_band(age_code):
    if age_code is None or 120 < age_code < 1000 or age_code > 4120:
        return None
    return AGE_BANDS[min(max(age_code - 4000, 0) // 5, 17)]


def test_raking_matches_iterative_proportional_fitting_reference(spark, any_tables):
    groups = defaultdict(lambda: defaultdict(float))
    for row in read_table_records(any_tables, "population"):
        group_key = (row["clave_ent"], row["ano"], row["sexo"])
        if None not in (*group_key, row["clave"]) and row["clave_ent"] <= 32:
            counts = [
                max(row[name] or 0, 0)
                for name in ("pob_total", *POPULATION_BAND_COLUMNS)
            ]
            groups[group_key][row["clave"]] += np.array(counts, float)

    expected = []
    for (entity, year, sex), municipalities in groups.items():
        municipalities = {
            municipality: counts
            for municipality, counts in municipalities.items()
            if counts[0] and counts[1:].any()
        }
        if not municipalities:
            continue
        row_targets, cells = np.hsplit(np.array(list(municipalities.values())), [1])
        column_targets = cells.sum(axis=0) / cells.sum() * row_targets.sum()
        for _ in range(10):
            cells *= column_targets / np.where(column_targets > 0, cells.sum(axis=0), 1)
            cells *= row_targets / cells.sum(axis=1, keepdims=True)
        for municipality, band_counts in zip(municipalities, cells.tolist()):
            expected += [
                (entity, municipality, year, sex, *cell)
                for cell in zip(AGE_BANDS, band_counts)
            ]
    assert_same_rows(population_raking(spark, any_tables).collect(), expected)


def test_redistribution_matches_proportional_allocation_reference(spark, any_tables):
    death_counts = Counter(
        (
            row["anio_ocur"],
            None if row["ent_resid"] == 99 else row["ent_resid"],
            {1: "HOMBRES", 2: "MUJERES"}.get(row["sexo"]),
            get_age_band(row["edad"]),
        )
        for row in read_table_records(any_tables, "deaths")
        if (row["causa_def"] or "").startswith("I")
        and row["anio_ocur"] in range(2015, 2025)
        and row["ent_resid"] in (None, 99, *range(1, 33))
    )
    estimates = known_counts = {
        cell: float(count) for cell, count in death_counts.items() if None not in cell
    }
    matching_cells = {
        partial_key: [
            cell
            for cell in known_counts
            if all(a in (None, b) for a, b in zip(partial_key, cell))
        ]
        for partial_key in death_counts.keys() - known_counts.keys()
    }
    for _ in range(10):
        previous, estimates = estimates, dict(known_counts)
        for partial_key, cells in matching_cells.items():
            for cell in cells:
                estimates[cell] += (
                    death_counts[partial_key]
                    * previous[cell]
                    / sum(map(previous.get, cells))
                )
    assert estimates != known_counts
    expected = [
        (*cell, death_counts[cell], estimate) for cell, estimate in estimates.items()
    ]
    assert_same_rows(
        unknown_deaths_redistribution(spark, any_tables).collect(), expected
    )


def test_smoothing_matches_empirical_bayes_reference(spark, any_tables):
    municipalities = select(any_tables, OBSERVED_AND_EXPECTED_SQL)
    observed, expected = np.array([row[1:] for row in municipalities], float).T
    shape = rate = 1.0
    for _ in range(30):
        risks = (observed + shape) / (expected + rate)
        variance = ((1 + rate / expected) * (risks - risks.mean()) ** 2).sum() / (
            len(municipalities) - 1
        )
        if variance < 1e-9:
            break
        shape, rate = risks.mean() ** 2 / variance, risks.mean() / variance
    expected_rows = [
        (*row, float((row[1] + shape) / (row[2] + rate))) for row in municipalities
    ]
    assert_same_rows(
        municipal_smoothed_risk(spark, any_tables).collect(), expected_rows
    )


def test_single_municipality_has_relative_risk_of_one(spark, tables):
    risks_df = municipal_smoothed_risk(
        spark, tables(deaths=[death()] * 3, population=[projection()])
    )
    assert_same_rows(risks_df.collect(), [("010001", 3, 3.0, 1.0)])


def test_audit_sample_is_stratified_and_representative(spark, any_tables):
    stays = select(
        any_tables,
        "SELECT source_name, line_no, entidad, anio, sexo, afecprin FROM {circulatory_stays}",
    )
    stratum_sizes = Counter(row[2:4] for row in stays)
    sample = discharge_audit_sample(spark, any_tables).collect()
    assert len({row[:6] for row in sample} & set(stays)) == len(sample)
    sample_sizes = Counter(row[2:4] for row in sample)
    assert sample_sizes == {
        stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[6:]
        == (stratum_sizes[row[2:4]], stratum_sizes[row[2:4]] / sample_sizes[row[2:4]])
        for row in sample
    )
    estimated_female_stays = sum(row.weight for row in sample if row.sexo == "MUJERES")
    error = abs(
        estimated_female_stays - sum(row[4] == "MUJERES" for row in stays)
    ) / len(stays)
    assert error <= 3 / math.sqrt(len(sample))


def test_exported_csv_files_match_returned_rows(spark, odd_tables, tmp_path):
    wide_df = age_band_wide_export(spark, odd_tables, str(tmp_path))
    read_csv_sql = f"read_csv('{tmp_path / WIDE_EXPORT_TABLE}/*/*/*.csv', union_by_name = true, escape = '\"')"
    exported_rows = select(
        odd_tables, f"SELECT {', '.join(wide_df.columns)} FROM {read_csv_sql}"
    )
    assert_same_rows(exported_rows, wide_df.collect())
