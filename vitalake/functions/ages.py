"""Expressions for decoding ages and assigning age bands."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.sqltext import identifier, literal, to_sql_literals

BAND_WIDTH_YEARS = 5
BAND_STARTS = tuple(range(0, 86, BAND_WIDTH_YEARS))
MAX_AGE = 120

# Death certificates prefix the age with its unit: 1xxx hours, 2xxx days, 3xxx months, 4xxx years.
HOURS_PREFIX = 1000
YEARS_PREFIX = 4000

# Hospital files store the unit in a separate column, where this code means years.
YEARS_UNIT = 3


def make_band_labels(starts: Sequence[int]) -> tuple[str, ...]:
    """Build labels such as '0-4' and '85+' from the bands' lower bounds."""
    if not starts or any(low >= high for low, high in pairwise(starts)):
        raise ValueError(f"Band starts must be given in rising order, not as {starts}")
    return (*(f"{low}-{high - 1}" for low, high in pairwise(starts)), f"{starts[-1]}+")


AGE_BANDS = make_band_labels(BAND_STARTS)


def assign_age_band(
    age: str, starts: Sequence[int] = BAND_STARTS, unknown: str | None = None
) -> Column:
    """Return the age band label, or `unknown` if the age is null or below the first band.

    The label is looked up by array index. A chain of comparisons would repeat the age expression
    once per band wherever the optimizer inlines it.
    """
    labels = make_band_labels(starts)
    age = identifier(age)
    first, last = starts[0], starts[-1]
    step = math.gcd(*(start - first for start in starts)) or 1
    step_labels = (
        labels[bisect_right(starts, years) - 1]
        for years in range(first, last + 1, step)
    )
    label_sql = f"get(array({to_sql_literals(step_labels)}), int((least({age}, {last}) - {first}) / {step}))"
    return F.expr(f"if({age} >= {first}, {label_sql}, {literal(unknown)})")


def parse_band_start(band: str) -> Column:
    """Extract the lower bound from an age band label."""
    return F.expr(f"try_cast(regexp_extract({identifier(band)}, '^[0-9]+', 0) AS int)")


def decode_age(code: str, max_age: int = MAX_AGE) -> Column:
    """Decode a death certificate's unit-prefixed age code into years.

    Hours, days and months decode to 0, as does a number up to `max_age` with no unit prefix.
    Anything else is null, including 4998, the code for an unspecified age.
    """
    code = identifier(code)
    return F.expr(f"""CASE
            WHEN {code} > {YEARS_PREFIX + max_age} THEN NULL
            WHEN {code} >= {YEARS_PREFIX} THEN {code} - {YEARS_PREFIX}
            WHEN {code} >= {HOURS_PREFIX} OR {code} <= {max_age} THEN 0
        END""")


def decode_legacy_age(code: str) -> Column:
    """Decode an age with the legacy rule, which is kept only for comparison with earlier figures.

    The rule treats the first digit as the unit regardless of code length, so 45 decodes to -3955.
    It also returns null for infants.
    """
    code = identifier(code)
    return F.expr(f"""CASE
            WHEN string({code}) LIKE '4%' THEN {code} - {YEARS_PREFIX}
            WHEN {code} <= {MAX_AGE} THEN 0
        END""")


def age_in_years(age: str, unit: str, years_unit: int = YEARS_UNIT) -> Column:
    """Return the age if its unit is years, or 0 for any other or unknown unit."""
    return F.expr(f"if({identifier(unit)} = {years_unit}, {identifier(age)}, 0)")
