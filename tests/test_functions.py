"""Test column expressions against plain Python references, with ANSI mode on and off.

The malformed values in these tests are synthetic.
"""

import csv
import io
import re
from contextlib import suppress
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from vitalake.functions.ages import (
    assign_age_band,
    age_in_years,
    make_band_labels,
    decode_age,
    decode_legacy_age,
)
from vitalake.functions.codes import lookup_label, recode
from vitalake.functions.dates import (
    DATE_FORMATS,
    assemble_date,
    completed_years,
    detect_date_format,
    parse_date,
)
from vitalake.functions.delimited import count_fields, decode_text, split_fields
from vitalake.functions.fingerprints import compute_fingerprint
from vitalake.functions.numbers import rate_per_100k, parse_integer
from vitalake.functions.sqltext import literal

_STRPTIME_DIRECTIVES = {
    "yyyy": "%Y",
    "MM": "%m",
    "dd": "%d",
    "HH": "%H",
    "mm": "%M",
    "ss": "%S",
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a function that evaluates an expression on each input row or scalar, in order."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, schema, inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def first_reading(text):
    for date_format in DATE_FORMATS:
        if text and re.fullmatch(re.sub("[a-zA-Z]", "[0-9]", date_format), text):
            pattern = re.sub(
                "|".join(_STRPTIME_DIRECTIVES),
                lambda match: _STRPTIME_DIRECTIVES[match[0]],
                date_format,
            )
            with suppress(ValueError):
                return datetime.strptime(text, pattern).date(), date_format
    return None, None


@pytest.mark.parametrize(("data_type", "bits"), [("int", 31), ("bigint", 63)])
def test_parse_integer_accepts_only_digits_with_optional_sign_and_spaces(
    evaluate, data_type, bits
):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("07 +-.\t", repeat=length)
    ]
    texts += [
        str(bound + offset)
        for bound in (2**31, -(2**31), 2**63, -(2**63))
        for offset in (-1, 0)
    ]
    texts += [None, "N/A", "1e3", "١٢", "1\n", "0x1", "0" * 40 + "12"]

    def expected(text):
        if (
            text
            and re.fullmatch(r" *[+-]?[0-9]+ *", text)
            and -(2**bits) <= int(text) < 2**bits
        ):
            return int(text)
        return None

    assert evaluate(parse_integer("x", data_type), "x string", texts) == list(
        map(expected, texts)
    )


def test_parse_date_uses_first_fully_matching_format(evaluate):
    parts = ["00", "02", "3", "12", "13", "29", "31", "32"]
    years = ["0000", "0001", "1582", "1900", "2020", "9999", "20"]
    suffixes = [
        "",
        " ",
        "\n",
        " 23:59",
        " 24:00",
        " 10:11:12",
        " 10:60:00",
        "T10:11:12",
    ]
    texts = [None, "", "NULL", "2020-05"]
    for first, second, year, suffix in product(parts, parts, years, suffixes):
        texts += [
            f"{year}-{first}-{second}{suffix}",
            f"{first}/{second}/{year}{suffix}",
        ]
    date_and_format = F.struct(parse_date("x"), detect_date_format("x"))
    assert list(map(tuple, evaluate(date_and_format, "x string", texts))) == list(
        map(first_reading, texts)
    )


def test_date_format_requires_day_month_and_year():
    with pytest.raises(ValueError, match="needs all of"):
        parse_date("x", ["yyyy-MM"])


def test_assemble_date_returns_null_for_invalid_dates(evaluate):
    years = [None, -1, 0, 1, 1900, 2000, 2021, 9999, 10000, 2**31 - 1]
    rows = list(
        product(years, [None, 0, 2, 4, 12, 13, 123], [None, 0, 1, 28, 29, 30, 31, 32])
    )

    def expected(date_parts):
        with suppress(TypeError, ValueError):
            return date(*date_parts)

    actual = evaluate(assemble_date("y", "m", "d"), "y int, m int, d int", rows)
    assert actual == list(map(expected, rows))


def test_completed_years_increments_on_anniversary(evaluate):
    end_dates = [
        date(2001, 2, 28),
        date(2001, 3, 1),
        date(2004, 2, 29),
        date(2000, 2, 28),
        None,
    ]
    intervals = [(date(2000, 2, 29), end_date) for end_date in end_dates]
    assert evaluate(completed_years("a", "b"), "a date, b date", intervals) == [
        0,
        1,
        4,
        None,
        None,
    ]


def test_decodes_ages_with_current_and_legacy_rules(evaluate):
    expected_by_code = {
        4035: (35, 35),
        4000: (0, 0),
        4120: (120, 120),
        4998: (None, 998),
        3006: (0, None),
        1000: (0, None),
        999: (None, None),
        120: (0, 0),
        45: (0, -3955),
        None: (None, None),
    }
    actual = evaluate(
        F.struct(decode_age("x"), decode_legacy_age("x")), "x int", expected_by_code
    )
    assert list(map(tuple, actual)) == list(expected_by_code.values())


def test_age_in_years_is_zero_for_other_units(evaluate):
    rows = [(40, 3), (11, 2), (40, 9), (40, None), (None, 3)]
    assert evaluate(age_in_years("age", "unit"), "age int, unit int", rows) == [
        40,
        0,
        0,
        0,
        None,
    ]


@pytest.mark.parametrize(
    "starts", [range(0, 86, 5), (0, 1, 5, 15, 65), (18, 30, 60), (65,)]
)
def test_assign_age_band_uses_highest_matching_lower_bound(evaluate, starts):
    ages = [-(2**31), *range(-6, 130), 2**31 - 1]
    bands = list(zip(starts, make_band_labels(starts)))
    expected = [
        [None, *(label for start, label in bands if age >= start)][-1] for age in ages
    ]
    assert evaluate(assign_age_band("x", starts), "x int", [*ages, None]) == [
        *expected,
        None,
    ]


def test_band_labels(evaluate):
    assert make_band_labels([0, 5, 85]) == ("0-4", "5-84", "85+")
    assert evaluate(assign_age_band("x", unknown="85+"), "x int", [None, 84]) == [
        "85+",
        "80-84",
    ]
    with pytest.raises(ValueError, match="rising order"):
        make_band_labels([5, 5])


def test_recode_and_lookup_label(evaluate):
    codes = [1, 2, 9, None]
    assert evaluate(recode("x", {1: "a", 2: "b"}, "?"), "x int", codes) == [
        "a",
        "b",
        "?",
        "?",
    ]
    assert evaluate(lookup_label("x", {1: "a", 2: None}), "x int", codes) == [
        "a",
        None,
        None,
        None,
    ]
    assert evaluate(lookup_label("x", {}), "x int", codes) == [None] * 4


def test_rate_is_null_unless_population_is_positive(evaluate):
    rows = [(3, 200_000), (3, 0), (3, -5), (3, None)]
    assert evaluate(rate_per_100k("a", "b"), "a long, b long", rows) == [
        1.5,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(evaluate, quoting):
    records = list(product(["", " a ", ",", "|", '"', '""', 'ñ"|,"', "\\"], repeat=3))
    lines = []
    for separator, record in product(",|", records):
        buffer = io.StringIO()
        csv.writer(
            buffer, delimiter=separator, quoting=quoting, lineterminator=""
        ).writerow(record)
        lines.append((buffer.getvalue(), separator))
    fields_and_count = F.struct(
        split_fields("line", "sep"), count_fields("line", "sep")
    )
    actual = evaluate(fields_and_count, "line string, sep string", lines)
    assert list(map(tuple, actual)) == [(list(record), 3) for record in records * 2]


def test_split_fields_handles_very_long_quoted_field(evaluate):
    line = 'a,"' + 'x"",' * 200_000 + '"'
    fields = evaluate(
        split_fields("line", "sep"), "line string, sep string", [(line, ",")]
    )
    assert fields == [["a", 'x",' * 200_000]]


def test_decode_text_strips_only_one_trailing_carriage_return(evaluate):
    rows = [("año\r".encode(), "UTF-8"), (b"a\xf1o\r\r", "ISO-8859-1"), (b"", "UTF-8")]
    assert evaluate(decode_text("a", "b"), "a binary, b string", rows) == [
        "año",
        "año\r",
        "",
    ]


def test_fingerprint_distinguishes_nulls_and_shifted_values(evaluate):
    records = list(product([None, "", "a", "aa"], repeat=3))
    fingerprint = F.struct(*compute_fingerprint(["a", "b", "c"]).values())
    actual = evaluate(fingerprint, "a string, b string, c string", records * 2)
    assert actual[: len(records)] == actual[len(records) :]
    assert len(set(actual)) == len(records)


def test_sql_literal_round_trips_special_characters(evaluate):
    texts = [
        "it's",
        "\\",
        "\\'",
        "${spark.app.name}",
        "50\\%",
        "línea\nnueva",
        "\\u0041",
    ]
    assert evaluate(F.array(*map(F.expr, map(literal, texts))), "x int", [0]) == [texts]
