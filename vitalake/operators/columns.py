"""Column name validation and helpers that control where expressions are evaluated."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.sqltext import identifier


class SchemaError(ValueError):
    """Raised when an input's columns don't match what a job requires."""


def normalize_names(df: DataFrame, upper: bool = False) -> DataFrame:
    """Lowercase (or uppercase) all column names, raising `SchemaError` if any then collide."""
    names = [name.upper() if upper else name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"Columns named more than once: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Raise `SchemaError` if any required columns are missing, listing all of them."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise SchemaError(
            f"The {dataset_name} lack required columns: {', '.join(missing)}"
        )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once per row regardless of later steps.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which
    repeats expensive parsing. A single-row generator acts as an optimizer barrier to prevent this.
    """
    passthrough_columns = [
        identifier(name) for name in df.columns if name.lower() not in columns
    ]
    temp_names = [f"_once_{name}" for name in columns]
    generated = F.inline(F.array(F.struct(*columns.values()))).alias(*temp_names)
    renamed = [
        f"{identifier(old)} AS {identifier(new)}"
        for old, new in zip(temp_names, columns)
    ]
    return df.select("*", generated).selectExpr(*passthrough_columns, *renamed)


def select_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `with_columns_once`, but select only the given columns.

    Spark's codegen then also emits a separate method for them. For wide records, that keeps the
    generated code below the JVM's method size limit for JIT compilation.
    """
    return df.select(F.inline(F.array(F.struct(*columns.values())))).toDF(*columns)
