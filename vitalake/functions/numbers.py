"""Safe integer parsing, and rate calculations that handle missing denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.sqltext import identifier, literal

# ASCII digits with an optional sign and optional leading and trailing spaces.
INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
_INTEGER_CHARACTERS = "0123456789 +-"

RATE_BASE = 100_000


def matches_integer_pattern(column: str) -> Column:
    """Check whether the string is formatted as an integer, regardless of magnitude."""
    return F.expr(f"{identifier(column)} RLIKE {literal(INTEGER_PATTERN)}")


def parse_integer(column: str, data_type: str = "int") -> Column:
    """Parse a string as an integer, returning null on invalid input or overflow.

    Strings with invalid characters are rejected before the cast, which would accept tabs and incur
    a JVM exception for each 'N/A'. Checking with `trim` is three times faster than with a regex.
    """
    text = f"string({identifier(column)})"
    has_valid_chars = (
        f"{text} != '' AND trim(LEADING '{_INTEGER_CHARACTERS}' FROM {text}) = ''"
    )
    return F.expr(f"try_cast(if({has_valid_chars}, {text}, NULL) AS {data_type})")


def rate_per_100k(events: str, people: str) -> Column:
    """Return events per 100,000 people, or null unless the population is positive."""
    events = identifier(events)
    people = identifier(people)
    return F.expr(f"if({people} > 0, {RATE_BASE}D * {events} / {people}, NULL)")
