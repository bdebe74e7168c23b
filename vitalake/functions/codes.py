"""Expressions for coded values: missing-value sentinels and static mappings."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.domain import CATEGORY_LENGTH
from vitalake.functions.sqltext import identifier, literal, to_sql_literals

# Sentinel values that registries use for an unknown day, month or year.
UNKNOWN_SENTINELS = (99, 999, 9999)
UNKNOWN_YEAR = 9999


def null_if_sentinel(
    column: str, sentinels: Sequence[int | str] = UNKNOWN_SENTINELS
) -> Column:
    """Replace sentinel values with null. The sentinels must match the column's type."""
    value = identifier(column)
    return F.expr(f"if({value} IN ({to_sql_literals(sentinels)}), NULL, {value})")


def cause_category(cause: str) -> Column:
    """Return a cause code's category: its first three characters, or the whole code if shorter."""
    return F.expr(f"left({identifier(cause)}, {CATEGORY_LENGTH})")


def recode(
    column: str, mapping: Mapping[int | str, str], default: str | None = None
) -> Column:
    """Map column values through `mapping`, using `default` for unmapped values and nulls."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return F.expr(f"CASE {identifier(column)} {cases} ELSE {literal(default)} END")


def lookup_label(column: str, labels: Mapping[int, str | None]) -> Column:
    """Look up an integer code's label in a small map, returning null if it has none."""
    entries = to_sql_literals(chain.from_iterable(labels.items()))
    map_sql = f"cast(map({entries}) AS map<bigint, string>)"
    return F.expr(f"try_element_at({map_sql}, {identifier(column)})")


def first_matching_condition(
    conditions: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the name of the first SQL condition that is true, or `default` if none is."""
    cases = " ".join(
        f"WHEN {predicate} THEN {literal(name)}"
        for name, predicate in conditions.items()
    )
    return F.expr(f"CASE {cases} ELSE {literal(default)} END")
