"""Parse raw catalog files into validated lookup tables."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import first_matching_condition, recode
from vitalake.functions.delimited import (
    LATIN_1,
    UTF_8,
    decode_text,
    split_fields,
    strip_byte_order_mark,
)
from vitalake.functions.numbers import parse_integer
from vitalake.functions.sqltext import literal, to_sql_literals
from vitalake.operators.columns import with_columns_once
from vitalake.sources.catalogs import (
    CAUSES,
    ENTITIES,
    Catalogs,
    load_published_catalogs,
)
from vitalake.sources.folders import read_whole_files
from vitalake.sources.tables import read_table
from vitalake.storage.datasets import overwrite_partitions
from vitalake.storage.workspace import checkpointed, new_scratch_path

logger = logging.getLogger(__name__)

CATALOGS = "catalogs"


class CatalogLayout(NamedTuple):
    """Name and format of a catalog's source file."""

    file_name: str
    key_column: str
    label_column: str
    separator: str = "|"
    encoding: str = UTF_8


# The file name, key column, label column, separator and encoding of each catalog.
LAYOUTS = {
    ENTITIES: CatalogLayout("CAT_ENTIDADES.csv", "EDO", "DESCRIP"),
    CAUSES: CatalogLayout("CAT_CIE_10_2021.csv", "CLAVE", "NOMBRE"),
    "tipo_def": CatalogLayout("CAT_TIPO_DEF.csv", "CVE", "DESCRIP", separator=","),
    "sino": CatalogLayout("CAT_SINO.csv", "IdSINO", "Descrip"),
    "sexo": CatalogLayout("CAT_SEXO.csv", "IdSexo", "Descrip"),
    "mot_egreso": CatalogLayout(
        "CAT_MOT_EGRESO.csv", "IdCatMotEgreso", "Descrip", encoding=LATIN_1
    ),
    "meses": CatalogLayout("CAT_MESES.csv", "IDMES", "MES"),
    "vez": CatalogLayout("CAT_VEZ.csv", "IDVEZ", "DESCRIP"),
}

_KEY_VALIDATION_RULES = {
    "bad_key": "code IS NULL",
    "duplicate_key": "count(*) OVER (PARTITION BY catalogo, code) > 1",
}


def read_catalog_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's catalog files, matched by file name, as `catalogo` and binary `content`."""
    catalog_by_file_name = {layout.file_name: name for name, layout in LAYOUTS.items()}
    files = read_whole_files(spark, folder).filter(
        f"file_name IN ({to_sql_literals(catalog_by_file_name)})"
    )
    return files.select(
        recode("file_name", catalog_by_file_name).alias("catalogo"), "content"
    )


def parse_catalogs(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse files (`catalogo`, `content`) into a code, label and validation results per line.

    `status` is the result of validating the line's key. `accepted` is false for every row of a
    catalog with duplicate keys, since joining to it would duplicate records. Any `extra_columns`
    missing from a file are null.
    """
    entries = _split_lines(files).selectExpr(
        "catalogo",
        f"{_field_value_sql('key_column')} AS code",
        f"{_field_value_sql('label_column')} AS label",
        *(f"{_field_value_sql(literal(name))} AS {name}" for name in extra_columns),
    )
    has_string_key = F.col("catalogo") == CAUSES
    numeric_code = parse_integer("code").cast("string")
    normalized = entries.withColumn(
        "code", F.when(has_string_key, F.col("code")).otherwise(numeric_code)
    )
    return normalized.withColumn(
        "status", first_matching_condition(_KEY_VALIDATION_RULES, "ok")
    ).withColumn(
        "accepted",
        F.expr("every(status != 'duplicate_key') OVER (PARTITION BY catalogo)"),
    )


def filter_accepted_entries(parsed: DataFrame) -> DataFrame:
    """Return the valid entries of the accepted catalogs."""
    return parsed.filter("accepted AND status = 'ok'").select(
        "catalogo", "code", "label"
    )


def publish_catalogs(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite each accepted catalog's partition and return the validation results."""
    parsed = checkpointed(parse_catalogs(files))
    overwrite_partitions(
        filter_accepted_entries(parsed), f"{output_dir}/{CATALOGS}", "catalogo"
    )
    return parsed


def load_catalog_folder(spark: SparkSession, folder: str, output_dir: str) -> Catalogs:
    """Publish a folder of catalog files and load the result.

    A missing or rejected catalog falls back to its last published version, if there is one.
    """
    parsed = publish_catalogs(read_catalog_folder(spark, folder), output_dir)
    for (catalog,) in (
        parsed.filter("NOT accepted").select("catalogo").distinct().collect()
    ):
        logger.warning("Catalog %s has a code twice, so its file is rejected", catalog)
    return load_published_catalogs(spark, f"{output_dir}/{CATALOGS}")


def catalog_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw code catalogs as lookup tables and return per-line validation results."""
    files = read_table(spark, tables_dir, "catalog_files")
    return publish_catalogs(files, output_dir or new_scratch_path(spark, "catalogs"))


def _split_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its `fields` and the header's `columns`."""
    layout_columns = {
        setting: recode(
            "catalogo",
            {name: getattr(layout, setting) for name, layout in LAYOUTS.items()},
        )
        for setting in ("key_column", "label_column", "separator", "encoding")
    }
    known_files = files.filter(f"catalogo IN ({to_sql_literals(LAYOUTS)})")
    files_with_layout = with_columns_once(
        known_files, layout_columns | {"content": strip_byte_order_mark("content")}
    )
    text = F.make_valid_utf8(decode_text("content", "encoding"))
    lines = (
        with_columns_once(files_with_layout, {"lines": F.split(text, r"\r?\n")})
        .withColumn("header", F.expr("upper(lines[0])"))
        .withColumn("columns", split_fields("header", "separator"))
        .withColumn("line", F.expr("explode(slice(lines, 2, size(lines)))"))
    )
    non_empty_lines = lines.filter("line != ''")
    return with_columns_once(
        non_empty_lines, {"fields": split_fields("line", "separator")}
    )


def _field_value_sql(column_name_sql: str) -> str:
    """Build SQL to get the field named by `column_name_sql` (case-insensitive); null if empty."""
    return f"nullif(get(fields, int(array_position(columns, upper({column_name_sql}))) - 1), '')"
