"""Indicator tests on small synthetic datasets with hand-calculated expected values."""

import math
from datetime import date

from tests.compare import assert_same_rows
from tests.samples import death, projection, stay
from vitalake.incremental.catalog_editions import catalog_refresh
from vitalake.indicators import beds, life_tables, rates, timing
from vitalake.quality.population import population_checks


def make_dated_stay(admitted, discharged, length_of_stay, **overrides):
    return stay(
        ingre=admitted, egreso=discharged, dias_esta=str(length_of_stay), **overrides
    )


def test_standardized_mortality_weights_age_bands_by_2020_population(spark, tables):
    # Band 70-74 has weight (100 + 500) / 4,000. There are 4 deaths among its 100 men.
    population = [projection(), projection(sexo="MUJERES", pob_70_74=500)]
    actual = rates.age_standardized_mortality(
        spark, tables(deaths=[death()] * 4, population=population)
    )
    male_row = (1, 2020, "HOMBRES", 18, 4, 100_000 * 0.15 * 0.04, 100_000 * 0.15 * 0.02)
    assert_same_rows(
        actual.collect(), [male_row, (1, 2020, "MUJERES", 18, 0, 0.0, 0.0)]
    )


def test_mortality_trend_skips_zero_death_years_and_requires_three_years(spark, tables):
    # Deaths halve each year, so the 2024 projection is one death among 1,800 men.
    counts = {2019: 32, 2020: 16, 2021: 0, 2022: 4}
    deaths = [
        death(anio_ocur=year) for year, count in counts.items() for _ in range(count)
    ]
    population = [projection(ano=year) for year in counts] + [
        projection(sexo="MUJERES")
    ]
    actual = rates.mortality_trend(
        spark, tables(deaths=[*deaths, death(sexo=2)], population=population)
    )
    expected = [(1, "HOMBRES", 3, 0.5, 100_000 / 1800), (1, "MUJERES", 1, None, None)]
    assert_same_rows(actual.collect(), expected, tolerance=1e-7)


def test_life_expectancy_with_and_without_circulatory_deaths(spark, tables):
    # Mortality rates are 0.1 at ages 70-74 (all circulatory) and 0.5 at 85+ (half circulatory).
    deaths = [death()] * 10 + [death(edad=4090), death(edad=4090, causa_def="J18")] * 25
    population = [projection()]
    actual = life_tables.life_expectancy_gain(
        spark, tables(deaths=deaths, population=population)
    )
    survival_prob = math.exp(-0.5)
    expectancy = (
        70 + (1 - survival_prob) / 0.1 + survival_prob * 10 + survival_prob / 0.5
    )
    assert_same_rows(actual.collect(), [(1, "HOMBRES", 60, expectancy, 85 + 1 / 0.25)])


def test_premature_death_risk_requires_all_eight_age_bands(spark, tables):
    # Rates of 0.1 and 0.08 give 5-year death probabilities of 0.4 and 1/3; survival is 0.6 * 2/3.
    deaths = (
        [death(edad=4030)] * 10 + [death(edad=4069)] * 8 + [death(edad=4029), death()]
    )
    population = [projection(), projection(sexo="MUJERES", pob_40_44=0)]
    actual = life_tables.premature_death_risk(
        spark, tables(deaths=deaths, population=population)
    )
    expected = [(1, 2020, "HOMBRES", 8, 18, 0.6), (1, 2020, "MUJERES", 7, 0, None)]
    assert_same_rows(actual.collect(), expected)


def test_years_of_life_lost_before_age_75(spark, tables):
    deaths = [
        death(),
        death(edad=3006),
        death(edad=4075),
        death(edad=4060, causa_def="I999"),
    ]
    population = [projection(), projection(sexo="MUJERES")]
    actual = life_tables.years_of_life_lost(
        spark, tables(deaths=deaths, population=population)
    )
    expected = [
        (1, 2020, "Isquemias", 2, 80, 3000, 8000 / 3),
        (1, 2020, None, 1, 15, 3000, 500.0),
    ]
    assert_same_rows(actual.collect(), expected)


def test_population_ageing_treats_null_and_negative_bands_as_zero(spark, tables):
    # 100 children, 1,000 adults and 550 elderly. The median (825th) is a quarter into band 50-54.
    population = [
        projection(pob_00_04=None, pob_05_09=-7, pob_85_mm=150),
        projection(0, ano=2030),
    ]
    actual = life_tables.population_ageing(spark, tables(population=population))
    expected = [(1, 2020, 1650, 1 / 3, 0.65, 51.25), (1, 2030, 0, None, None, None)]
    assert_same_rows(actual.collect(), expected)


def test_excess_deaths_use_five_year_same_month_baseline(spark, tables):
    deaths = (
        [death(anio_ocur=2015)] * 7
        + [death(anio_ocur=2019)] * 3
        + [death(anio_ocur=2014)]
    )
    deaths += [death()] * 3 + [death(mes_ocurr=4), death(mes_ocurr=2, dia_ocurr=30)]
    actual = timing.excess_deaths(spark, tables(deaths=deaths)).collect()
    by_month = {row.month_start: row[2:] for row in actual}
    assert len(actual) == len(by_month) == 60
    assert by_month[date(2020, 3, 1)] == (3, 2, 1.5, 3, 2)
    assert by_month[date(2020, 4, 1)] == (1, 0, None, 4, 2)
    assert by_month[date(2024, 12, 1)] == (0, 0, None, 4, 10)


def test_registration_delay_excludes_invalid_delays_from_cumulative_share(
    spark, tables
):
    deaths = [death()] * 3 + [death(anio_regis=2021, mes_regis=1)]
    deaths += [death(mes_regis=2), death(anio_regis=9999), death(mes_regis=13)]
    actual = timing.registration_delay(spark, tables(deaths=deaths))
    expected = [(1, 2020, 0, 3, 0.75), (1, 2020, 10, 1, 1.0), (1, 2020, None, 3, None)]
    assert_same_rows(actual.collect(), expected)


def test_bed_census_includes_stays_admitted_before_period(spark, tables):
    stays = [
        make_dated_stay("2014-12-30", "2015-01-03", 4),
        make_dated_stay("2015-01-02", "2015-01-04", 2),
    ]
    stays += [
        make_dated_stay("2015-01-02", "2015-01-02", 0),
        make_dated_stay("2015-01-01", "2015-01-09", 3),
    ]
    actual = sorted(beds.daily_bed_census(spark, tables(discharges=stays)).collect())
    assert len(actual) == 3653
    assert [row[2:] for row in actual[:4]] == [
        (0, 0, 1),
        (2, 1, 2),
        (0, 1, 1),
        (0, 1, 0),
    ]
    assert {row[2:] for row in actual[4:]} == {(0, 0, 0)}


def test_stay_spanning_year_boundary_counts_toward_occupancy_in_both_years(
    spark, tables
):
    # Daily occupancy from 30 December is 1, 2 in 2019, then 2, 2, 1 in 2020.
    stays = [
        make_dated_stay("2019-12-30", "2020-01-03", 4),
        make_dated_stay("2019-12-31", "2020-01-02", 2),
    ]
    stays += [
        make_dated_stay("2020-01-02", "2020-01-04", 2),
        make_dated_stay("2020-01-02", "2020-01-02", 0),
    ]
    actual = beds.hospital_peak_occupancy(spark, tables(discharges=stays))
    expected = [
        ("H1", 2019, 3, 2, date(2019, 12, 31), 1),
        ("H1", 2020, 5, 2, date(2020, 1, 1), 2),
    ]
    assert_same_rows(actual.collect(), expected)


def test_catalog_refresh_retains_withdrawn_codes_and_ignores_rejected_edition(
    spark, tables
):
    files = {
        "meses": b"IDMES|MES\n01|ENERO\n2|FEBRERO\n3|Marzo\n",
        "vez": b"IDVEZ|DESCRIP\n1|A\n1|B",
    }
    actual = catalog_refresh(spark, tables(catalog_files=files.items()))
    assert_same_rows(
        actual.filter("catalogo IN ('meses', 'vez')").collect(),
        [
            ("meses", "1", "ENERO", "ENERO", "unchanged"),
            ("meses", "2", None, "FEBRERO", "added"),
            ("meses", "3", "MARZO", "Marzo", "relabelled"),
            ("meses", "4", "ABRIL", "ABRIL", "withdrawn"),
            ("vez", "1", "PRIMERA", "PRIMERA", "not_refreshed"),
        ],
    )


def test_population_checks_report_first_failed_check_per_row(spark, tables):
    population = [
        projection(),
        projection(ano=2021, pob_total=None),
        projection(ano=2021),
    ]
    population += [projection(ano=2021, sexo="MUJERES", pob_00_04=None, pob_05_09=-1)]
    population += [projection(ano=2022, pob_05_09=-1), projection(sexo="Mujeres")]
    population += [projection(ano=2022, sexo="MUJERES", pob_total=1790)]
    assert_same_rows(
        population_checks(spark, tables(population=population)).drop("clave").collect(),
        [
            (2020, "MUJERES", "missing", 0, None),
            (2021, "HOMBRES", "repeated", 2, None),
            (2021, "MUJERES", "null_count", 1, None),
            (2022, "HOMBRES", "negative_count", 1, None),
            (2022, "MUJERES", "total_differs", 1, -10),
        ],
    )
