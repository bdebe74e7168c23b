"""Cleaning steps that apply to several columns at once."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from vitalake.functions.codes import UNKNOWN_SENTINELS, null_if_sentinel
from vitalake.functions.numbers import parse_integer


def nullify_sentinels(
    df: DataFrame, columns: Iterable[str], sentinels: Sequence[int] = UNKNOWN_SENTINELS
) -> DataFrame:
    """Replace sentinel values with null in numeric or string columns, preserving column types."""
    string_columns = {
        name.lower() for name, data_type in df.dtypes if data_type == "string"
    }
    string_sentinels = [str(sentinel) for sentinel in sentinels]
    return df.withColumns(
        {
            name: null_if_sentinel(
                name, string_sentinels if name.lower() in string_columns else sentinels
            )
            for name in columns
        }
    )


def cast_to_integers(
    df: DataFrame, columns: Iterable[str], data_type: str = "int"
) -> DataFrame:
    """Cast string columns to integers, returning null for unparseable values."""
    return df.withColumns({name: parse_integer(name, data_type) for name in columns})
