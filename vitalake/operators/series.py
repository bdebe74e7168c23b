"""Time series and distributions, computed from pre-aggregated counts rather than raw rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.reshape import aggregate_by


def fill_calendar(
    counts: DataFrame,
    key: str,
    date_col: str,
    start_date: date,
    end_date: date,
    step: str,
) -> DataFrame:
    """Fill date gaps so each key has a row per `step` ('DAY' or 'MONTH') in the inclusive range.

    `counts` must have at most one row per key and date, all within the range. The other columns of
    added rows are zero-filled. Each row is exploded over the gap that follows it, which avoids
    joining a calendar table.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY {date_col})"
    date_ranges = counts.selectExpr(
        "*",
        f"if(lag({date_col}) {window} IS NULL, DATE'{start_date}', {date_col}) AS _from",
        f"coalesce(lead({date_col}) {window} - INTERVAL 1 {step}, DATE'{end_date}') AS _to",
    )
    dates = date_ranges.withColumn(
        "_date", F.expr(f"explode(sequence(_from, _to, INTERVAL 1 {step}))")
    )
    value_cols = (name for name in counts.columns if name not in (key, date_col))
    return dates.selectExpr(
        key,
        f"_date AS {date_col}",
        *(f"if(_date = {date_col}, {name}, 0) AS {name}" for name in value_cols),
    )


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    /,
    **aggregations: str,
) -> DataFrame:
    """Compute exact percentiles per key from a histogram with one row per key and value.

    `weight_col` holds each value's frequency. The p-th percentile is the smallest value whose
    cumulative frequency reaches p percent (nearest-rank method). Additional named SQL aggregates
    over the histogram rows can be passed as keyword arguments.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum({weight_col}) OVER ({partition_clause} ORDER BY {value_col}) AS _reached",
        f"sum({weight_col}) OVER ({partition_clause}) AS _cases",
    )
    percentile_exprs = {
        name: f"min({value_col}) FILTER (WHERE 100 * _reached >= {percent} * _cases)"
        for name, percent in percentiles.items()
    }
    return aggregate_by(cumulative, keys, **aggregations, **percentile_exprs)
