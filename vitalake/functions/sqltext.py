"""Quoting helpers for building SQL expression strings.

A large expression takes one JVM call as a SQL string, but hundreds as nested Column objects.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a Python constant as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The dollar sign is escaped because Spark would expand ${name} as a variable.
        escaped = value.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
        return f"'{escaped}'"
    return str(value)


def to_sql_literals(values: Iterable[str | float | None]) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))
