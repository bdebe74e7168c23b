"""Bronze layer: raw files as a table of lines (`file_name`, `line_no`, binary `raw_line`).

Files differ in separator, encoding and columns. Their layouts are inferred in one aggregation
and joined back to the lines, so the query plan is independent of the number of files, and a
large file is read in parallel, one task per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vitalake.functions.codes import first_matching_condition
from vitalake.functions.dates import parse_date
from vitalake.functions.delimited import (
    LATIN_1,
    UTF_8,
    decode_text,
    split_fields,
    strip_byte_order_mark,
)
from vitalake.functions.numbers import parse_integer
from vitalake.functions.sqltext import identifier, to_sql_literals
from vitalake.operators.columns import select_once, with_columns_once
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by

DISCHARGES = "discharges"
MORTALITY = "mortality"
POPULATION = "population"
OTHER = "other"

# Rules that route a file to a job by file name, in order of precedence.
KIND_RULES = {
    DISCHARGES: "contains(file_name, 'egreso')",
    MORTALITY: "startswith(file_name, 'mortalidad')",
    POPULATION: "startswith(file_name, 'poblacion')",
}

_DATED_NAME = r"(?s)^(.*)_([0-9]{8})\.csv\z"
_NAME_DATE_FORMAT = "yyyyMMdd"

_HEADER_VALIDATION_RULES = {
    "empty": "header = ''",
    "duplicate_column": "size(array_distinct(columns)) < size(columns)",
}


def snapshot_file_name(source_col: str, fetched_at_col: str) -> Column:
    """Build the snapshot file name `<source>_<yyyyMMdd>.csv` from the source and fetch date."""
    fetch_date = F.date_format(F.col(fetched_at_col).cast("date"), _NAME_DATE_FORMAT)
    return F.concat(source_col, F.lit("_"), fetch_date, F.lit(".csv"))


def with_snapshot_metadata(files_df: DataFrame) -> DataFrame:
    """Add `source_name`, `snapshot_date`, `kind` and `is_newest` to a table with one row per file.

    A file name without a valid date is used as the source name and ranks as older than any dated
    snapshot.
    """
    return (
        files_df.withColumn(
            "snapshot_date", F.regexp_extract("file_name", _DATED_NAME, 2)
        )
        .withColumns(
            {
                "snapshot_date": parse_date("snapshot_date", [_NAME_DATE_FORMAT]),
                "source_name": F.regexp_extract("file_name", _DATED_NAME, 1),
                "kind": first_matching_condition(KIND_RULES, OTHER),
            }
        )
        .withColumn(
            "source_name", F.expr("if(snapshot_date IS NULL, file_name, source_name)")
        )
        .withColumn(
            "is_newest",
            F.expr(
                "row_number() OVER (PARTITION BY source_name ORDER BY snapshot_date DESC) = 1"
            ),
        )
    )


def detect_layouts(lines_df: DataFrame) -> DataFrame:
    """Infer each file's `encoding`, `separator`, upper-case `header` and `columns`, and `status`.

    A file is UTF-8 only if all of its lines are valid UTF-8. `status` is 'ok', 'empty' or
    'duplicate_column'. `header_line` and `raw_header` distinguish the header from data lines.
    """
    # Collecting the (at most two) validity flags into a set makes Spark use a hash aggregate. With
    # `every` it would sort all lines, because the header is a variable-width value.
    has_invalid_line = (
        "array_contains(collect_set(is_valid_utf8(string(raw_line))), false)"
    )
    files_df = aggregate_by(
        lines_df,
        ["file_name"],
        header_line="min(line_no)",
        raw_header="min_by(raw_line, line_no)",
        encoding=f"if({has_invalid_line}, '{LATIN_1}', '{UTF_8}')",
    ).withColumn("header", strip_byte_order_mark("raw_header"))
    decoded_df = with_columns_once(
        files_df,
        {
            "header": F.upper(decode_text("header", "encoding")),
            "separator": F.expr("if(contains(raw_header, binary('|')), '|', ',')"),
        },
    )
    layouts_df = with_columns_once(
        decoded_df, {"columns": split_fields("header", "separator")}
    )
    return layouts_df.withColumn(
        "status", first_matching_condition(_HEADER_VALIDATION_RULES, "ok")
    )


def with_separator(layouts_df: DataFrame, separator: str) -> DataFrame:
    """Override the detected separator and re-split each header into `columns`."""
    overridden_df = layouts_df.withColumn("separator", F.lit(separator))
    return overridden_df.withColumn("columns", split_fields("header", "separator"))


def missing_columns(required_columns: Sequence[str]) -> Column:
    """Return the required columns missing from a layout, upper-cased and joined by ';'."""
    required_sql = to_sql_literals(name.upper() for name in required_columns)
    return F.expr(f"array_join(array_except(array({required_sql}), columns), ';')")


def decode_data_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the data lines of the files in the materialized `layouts_df`, with decoded `text`.

    Where `line_no` is null, the header is identified by comparing raw bytes.
    """
    joined_df = lookup_join(lines_df, layouts_df, ["file_name"])
    data_lines_df = joined_df.filter("line_no > header_line OR raw_line != raw_header")
    return with_columns_once(
        data_lines_df, {"text": decode_text("raw_line", "encoding")}
    )


def read_records(
    lines_df: DataFrame,
    layouts_df: DataFrame,
    schema: StructType,
    lineage_columns: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Parse non-empty lines into the schema's string and integer columns, plus `lineage_columns`.

    Fields are resolved by name against each file's header. Empty fields, missing trailing fields,
    columns absent from a file and unparseable integers become null.
    """
    column_names_sql = to_sql_literals(name.upper() for name in schema.names)
    positions_sql = f"transform(array({column_names_sql}), name -> int(array_position(columns, name)) - 1)"
    positions_df = layouts_df.withColumn("positions", F.expr(positions_sql)).drop(
        "header", "columns"
    )
    non_empty_df = decode_data_lines(lines_df, positions_df).filter("text != ''")
    fields_df = with_columns_once(
        non_empty_df, {"fields": split_fields("text", "separator")}
    )

    raw_exprs = {name: F.col(name) for name in lineage_columns}
    integer_exprs = {}
    for index, field in enumerate(schema):
        value_sql = f"get(fields, get(positions, {index}))"
        if field.dataType == StringType():
            raw_exprs[field.name] = F.expr(f"if({value_sql} = '', NULL, {value_sql})")
        else:
            raw_exprs[field.name] = F.expr(value_sql)
            integer_exprs[field.name] = parse_integer(
                field.name, field.dataType.simpleString()
            )
    records_df = select_once(fields_df, raw_exprs)
    if not integer_exprs:
        return records_df
    return select_once(
        records_df,
        {name: F.expr(identifier(name)) for name in raw_exprs} | integer_exprs,
    )
