"""Date parsing for mixed-format strings and for separate day, month and year columns."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.sqltext import identifier, literal

# Date formats found in hospital files, in the order they are tried.
YEAR_FIRST_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
DAY_FIRST_FORMATS = ("dd/MM/yyyy HH:mm", "dd/MM/yyyy")
MONTH_FIRST_FORMATS = ("MM/dd/yyyy HH:mm", "MM/dd/yyyy")
DATE_FORMATS = YEAR_FIRST_FORMATS + DAY_FIRST_FORMATS + MONTH_FIRST_FORMATS

_DATE_FIELDS = ("yyyy", "MM", "dd")
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d\d\d\d",
    "MM": r"(?:0[1-9]|1[0-2])",
    "dd": r"[0-3]\d",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def parse_date(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a zero-padded date string with the first format that fully matches, or return null.

    Formats consist of yyyy, MM, dd, HH, mm, ss and literal characters. The string is checked
    against a regex before casting, because `try_to_date` incurs a JVM exception for every format
    that fails to match.
    """
    attempts = [
        _parse_date_sql(column, list(group))
        for _, group in groupby(formats, _strip_time_format)
    ]
    return F.expr(f"coalesce({', '.join(attempts)})")


def detect_date_format(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that `parse_date` would use for the string, or null if none matches."""
    cases = " ".join(
        f"WHEN length({identifier(column)}) = {len(date_format)} "
        f"AND {_parse_date_sql(column, [date_format])} IS NOT NULL THEN {literal(date_format)}"
        for date_format in formats
    )
    return F.expr(f"CASE {cases} END")


def parse_matched_date(
    column: str, format_column: str, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse a date using the `detect_date_format` result in `format_column`, skipping the regex."""
    cases = " ".join(
        f"WHEN {literal(date_format)} THEN {_to_iso_date_sql(column, date_format)}"
        for date_format in formats
    )
    return F.expr(f"try_cast(CASE {identifier(format_column)} {cases} END AS date)")


def assemble_date(year: str, month: str, day: str) -> Column:
    """Build a date from three integer columns; null if invalid or outside years 1 to 9999."""
    year = identifier(year)
    month = identifier(month)
    day = identifier(day)
    valid_month = (
        f"if({year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12, {month}, NULL)"
    )
    days_in_month = f"day(last_day(make_date({year}, {valid_month}, 1)))"
    valid_day = (
        f"if({day} >= 1 AND ({day} <= 28 OR {day} <= {days_in_month}), {day}, NULL)"
    )
    return F.expr(f"make_date({year}, {valid_month}, {valid_day})")


def completed_years(start: str, end: str) -> Column:
    """Return the number of whole years between two dates, or null if `start` is after `end`."""
    start, end = identifier(start), identifier(end)
    before_anniversary = (
        f"month({end}) * 100 + day({end}) < month({start}) * 100 + day({start})"
    )
    return F.expr(
        f"if({start} <= {end}, year({end}) - year({start}) - int({before_anniversary}), NULL)"
    )


def _strip_time_format(date_format: str) -> str:
    """Truncate the format after its last date field."""
    if not all(field in date_format for field in _DATE_FIELDS):
        raise ValueError(
            f"Date format {date_format!r} needs all of {', '.join(_DATE_FIELDS)}"
        )
    return date_format[
        : max(date_format.index(field) + len(field) for field in _DATE_FIELDS)
    ]


def _format_to_regex(date_format: str) -> str:
    token_pattern = "|".join(_FIELD_PATTERNS)
    return re.sub(
        token_pattern, lambda match: _FIELD_PATTERNS[match[0]], re.escape(date_format)
    )


def _parse_date_sql(column: str, formats: Sequence[str]) -> str:
    """Build SQL that parses the column with formats that differ only after the date part."""
    date_part = _strip_time_format(formats[0])
    suffixes = "|".join(
        _format_to_regex(date_format.removeprefix(date_part)) for date_format in formats
    )
    pattern = literal(rf"^{_format_to_regex(date_part)}(?:{suffixes})\z")
    date_sql = f"try_cast({_to_iso_date_sql(column, date_part)} AS date)"
    return f"if({identifier(column)} RLIKE {pattern}, {date_sql}, NULL)"


def _to_iso_date_sql(column: str, date_format: str) -> str:
    """Build SQL that converts a string in the given format to yyyy-MM-dd."""

    def build_substring_sql(token: str) -> str:
        return f"substring({identifier(column)}, {date_format.index(token) + 1}, {len(token)})"

    iso_format = "-".join(_DATE_FIELDS)
    if iso_format in date_format:
        return build_substring_sql(iso_format)
    return f"concat_ws('-', {', '.join(map(build_substring_sql, _DATE_FIELDS))})"
