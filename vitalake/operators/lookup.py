"""Joins from a large table to a lookup table with one row per key, and broadcast size checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from vitalake.functions.numbers import parse_integer
from vitalake.functions.sqltext import identifier, to_sql_literals
from vitalake.storage.workspace import checkpointed

BROADCAST_LIMIT_SETTING = "spark.vitalake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Maximum number of values to inline in an IN filter; larger sets need a join.
MAX_LISTED_VALUES = 100_000

# A shuffle lookup join salts any key that accounts for more than 1/N of all rows.
_HOT_KEY_ONE_IN = 10_000

_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def add_label(
    df: DataFrame,
    catalog: DataFrame,
    code_col: str,
    output_col: str,
    label: str = "label",
) -> DataFrame:
    """Look up `code_col` in the catalog and add its `label` as `output_col`, null if unmatched.

    The catalog's join key, `code`, must be unique so that the row count is preserved. No other
    catalog columns are added. String codes are parsed as integers if the key is an integer.
    """
    key_type = dict(catalog.dtypes)["code"]
    needs_parsing = key_type != "string" and dict(df.dtypes).get(code_col) == "string"
    join_key = (
        parse_integer(code_col, key_type)
        if needs_parsing
        else F.col(identifier(code_col))
    )
    labels = catalog.selectExpr(
        "code AS _code", f"{identifier(label)} AS {identifier(output_col)}"
    )
    return df.join(labels, join_key == F.col("_code"), "left").drop("_code")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative (high) estimate of each row's size in a join hash table."""
    length_exprs = (
        f"coalesce(octet_length(string({identifier(field.name)})), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    return F.expr(
        " + ".join([f"{_BYTES_PER_FIELD * (len(df.columns) + 1)}L", *length_exprs])
    )


def measure_bytes(df: DataFrame) -> int:
    """Sum `estimate_row_bytes` over all rows. Triggers a full scan."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(df: DataFrame, measured_bytes: int | None = None) -> bool:
    """Check whether a materialized DataFrame is within the broadcast size limit.

    The size is measured unless `measured_bytes` is provided.
    """
    if measured_bytes is None:
        measured_bytes = measure_bytes(df)
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return measured_bytes <= int(limit)


def broadcast_if_small(df: DataFrame, measured_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes `fits_broadcast`."""
    return F.broadcast(df) if fits_broadcast(df, measured_bytes) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    measured_bytes: int | None = None,
) -> DataFrame:
    """Join to a materialized lookup table of any size that has few rows per key.

    Supports inner, left, semi and anti joins. `lookup_df` is broadcast if it passes
    `fits_broadcast`. Otherwise the keys of `df` are counted, hot keys are salted, and their lookup
    rows are replicated for every salt value. Identical rows get the same salt, so add a row ID or
    pre-aggregate them first.
    """
    if fits_broadcast(lookup_df, measured_bytes):
        return df.join(F.broadcast(lookup_df), list(keys), how)

    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))
    hot_keys = _find_hot_keys(df.select(key_hash.alias("_key")))
    num_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_pieces")

    hashable_cols = (
        identifier(name) for name, dtype in dtypes.items() if "map<" not in dtype
    )
    salted_df = add_salt(df, F.pmod(F.xxhash64(*hashable_cols), num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to the materialized `keys_df` if it can be broadcast, else return `df` unchanged.

    Callers must tolerate unmatched rows. A shuffle join would save no work, and would move all of
    a hot key's rows to one partition before they are aggregated.
    """
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "semi")
        if fits_broadcast(keys_df)
        else df
    )


def prune_scan(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Apply a best-effort filter on the string `column`, keeping values present in `values_df`.

    A small set of values becomes an IN filter, which prunes files, partitions and row groups.
    For a large set, `df` is returned unchanged.
    """
    in_filter = _build_in_filter(column, values_df)
    return df if in_filter is None else df.filter(in_filter)


def filter_by_values(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Filter like `prune_scan`, but use a semi join for large sets so only matching rows remain."""
    in_filter = _build_in_filter(column, values_df)
    if in_filter is None:
        return lookup_join(
            df, checkpointed(values_df.select(column).distinct()), [column], "semi"
        )
    return df.filter(in_filter)


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return the hot `_key` hashes and their salt counts (`_pieces`), with a broadcast hint.

    There are at most `_HOT_KEY_ONE_IN` hot keys. Adaptive query execution alone isn't enough: it
    detects skew from compressed sizes, which understate heavily duplicated records.
    """
    counts = checkpointed(key_hashes.groupBy("_key").count())
    rows_per_salt = (counts.agg(F.sum("count")).first()[0] or 0) // _HOT_KEY_ONE_IN + 1
    hot_keys = counts.filter(f"count > {rows_per_salt}")
    return F.broadcast(
        hot_keys.selectExpr("_key", f"ceil(count / {rows_per_salt}) AS _pieces")
    )


def _build_in_filter(column: str, values_df: DataFrame) -> str | None:
    values = [
        row[0]
        for row in values_df.select(column).distinct().take(MAX_LISTED_VALUES + 1)
    ]
    if len(values) > MAX_LISTED_VALUES:
        return None
    return f"{identifier(column)} IN ({to_sql_literals(values)})" if values else "false"
