"""Tests that reports detect injected data quality issues. All of the issues are synthetic."""

import pytest

from tests.compare import assert_same_rows
from tests.samples import death, projection, stay
from vitalake.indicators.rates import mortality_change_decomposition
from vitalake.quality import reporting
from vitalake.quality.codes import miswritten_circulatory_codes
from vitalake.quality.deaths import death_age_heaping


def test_repaired_dates_match_reported_length_of_stay(spark, data_dir):
    repairs = reporting.month_first_date_repair(
        spark, str(data_dir / "sf0.1")
    ).toPandas()
    assert len(repairs) > 100
    assert repairs.length_fitted.mean() < 0.3
    assert repairs.length_fits.mean() > 0.9


def test_source_drift_detects_renumbered_code_and_null_column(spark, tables):
    records = [stay(source_name=name) for name in "abcdefgh"] * 5
    records += [
        stay(source_name="renumbered", cveedad="5"),
        stay(source_name="blank", vez=None),
    ]
    drift_df = reporting.discharge_source_drift(spark, tables(discharges=records))
    assert_same_rows(
        drift_df.where("distance > 0.1").collect(),
        [("renumbered", "cveedad", 1, 0, 1.0, 5), ("blank", "vez", 1, 1, 1.0, None)],
    )


def test_source_drift_distinguishes_out_of_range_codes_from_null(spark, tables):
    records = [stay(vez=None)] * 9 + [
        stay(source_name="renumbered", motegre="102", vez="-1")
    ]
    drift_df = reporting.discharge_source_drift(spark, tables(discharges=records))
    assert_same_rows(
        drift_df.where("source_name = 'renumbered' AND distance > 0").collect(),
        [
            ("renumbered", "motegre", 1, 0, 1.0, 102),
            ("renumbered", "vez", 1, 0, 1.0, -1),
        ],
    )


def test_reporting_gaps_are_detected_in_any_year(spark, tables):
    records = [
        stay(egreso=day) for day in ("2024-10-05", "2025-01-05", "2025-04-05")
    ] * 10
    gaps = reporting.hospital_reporting_gaps(
        spark, tables(discharges=records)
    ).collect()
    assert sorted(str(gap.first_month) for gap in gaps) == ["2024-11-01", "2025-02-01"]


def test_age_heaping_includes_deaths_without_birth_date(spark, tables):
    deaths = [death(edad=4000 + age) for age in range(23, 63)]
    deaths += [death(edad=4050, anio_nacim=9999, causa_def=None)] * 40
    heaping_df = death_age_heaping(spark, tables(deaths=deaths))
    assert_same_rows(heaping_df.collect(), [(1, 2020, 80, 48, 300.0)])


def test_reporting_gaps_flag_only_high_volume_hospitals(spark, tables):
    days = ["2019-11-05", "2020-02-05"]
    records = [
        stay(unidad=name, egreso=day)
        for day in days
        for name in ["quiet"] + ["busy"] * 10
    ]
    [gap] = reporting.hospital_reporting_gaps(
        spark, tables(discharges=records)
    ).collect()
    assert list(map(str, gap)) == ["busy", "2019-12-01", "2020-01-01", "2", "10.0"]


def test_stay_in_following_year_source_counts_as_late(spark, tables):
    records = [stay()] * 3 + [stay(source_name="b")]
    records += [stay(source_name="b", egreso="2021-01-05")] * 2
    late_df = reporting.late_reported_stays(spark, tables(discharges=records))
    assert_same_rows(late_df.collect(), [(1, 2020, 4, 1, 0.25), (1, 2021, 2, 0, 0.0)])


def test_malformed_codes_are_counted_only_for_otherwise_valid_records(spark, tables):
    deaths = [death(causa_def=code) for code in ("i219", "I219 ", "j18")]
    stays = [stay(afecprin=" I10"), stay(afecprin=" I10", edad="x")]
    malformed_df = miswritten_circulatory_codes(
        spark, tables(deaths=deaths, discharges=stays)
    )
    assert_same_rows(
        malformed_df.collect(),
        [
            ("deaths", "i219", "I219", 1, "Infarto agudo"),
            ("discharges", " I10", "I10", 1, "Hipertensión"),
        ],
    )


@pytest.mark.parametrize(
    ("later_people", "effects"),
    [
        ({"per_band": 200}, (4, 0, 0)),
        ({"pob_70_74": 200, "pob_00_04": 50, "pob_05_09": 50}, (0, 4, 0)),
        ({}, (0, 0, 4)),
    ],
    ids=["growth", "ageing", "risk"],
)
def test_decomposition_attributes_change_to_single_factor(
    spark, tables, later_people, effects
):
    tables_dir = tables(
        deaths=[death(anio_ocur=2015)] * 4 + [death(anio_ocur=2024)] * 8,
        population=[projection(ano=2015), projection(ano=2024, **later_people)],
    )
    [decomposition] = mortality_change_decomposition(spark, tables_dir).collect()
    assert decomposition[2:] == pytest.approx((4, 8, *effects))


def test_decomposition_supports_end_year_after_published_period(spark, tables):
    tables_dir = tables(
        deaths=[death(anio_ocur=2025)] * 3,
        population=[projection(ano=2015), projection(ano=2025)],
    )
    [decomposition] = mortality_change_decomposition(
        spark, tables_dir, last=2025
    ).collect()
    assert decomposition[2:] == pytest.approx((0, 3, 0, 0, 3))
