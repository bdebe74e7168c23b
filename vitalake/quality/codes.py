"""Checks for codes missing from the catalogs and cause codes dropped due to bad formatting."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.domain import ANY_CAUSE_PREFIX, CIRCULATORY_PREFIX
from vitalake.functions.numbers import parse_integer
from vitalake.functions.sqltext import to_sql_literals
from vitalake.operators.reshape import aggregate_by, union_by_name
from vitalake.plans import discharges, mortality, population
from vitalake.sources.catalogs import CAUSES, load_catalog, read_catalog_entries
from vitalake.sources.tables import read_table
from vitalake.storage.workspace import checkpointed

# Maps each input table to the cleaning step that filters its rows and the lookups applied next.
_LOOKUPS_BY_TABLE = {
    "deaths": (mortality.clean_deaths, mortality.LOOKUPS),
    "population": (population.residents, population.LOOKUPS),
    "discharges": (discharges.clean_stays, discharges.LOOKUPS),
}


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the codes in cleaned records that have no catalog entry, with their row counts.

    Each table is scanned once and reduced to its distinct codes before any lookup.
    """
    code_counts = union_by_name(
        _count_code_usage(
            read_table(spark, tables_dir, table), table, clean_fn, lookups
        )
        for table, (clean_fn, lookups) in _LOOKUPS_BY_TABLE.items()
    )
    normalized = code_counts.withColumn("number", parse_integer("raw_code")).selectExpr(
        "*", f"if(catalogo = '{CAUSES}', raw_code, string(number)) AS code"
    )
    # The checkpoint stops Spark from pushing this join below the aggregation, onto every record.
    catalog_entries = read_catalog_entries(spark, tables_dir)
    unmatched = checkpointed(normalized).join(
        catalog_entries, ["catalogo", "code"], "anti"
    )
    return unmatched.select("table_name", "column_name", "raw_code", "row_count")


def miswritten_circulatory_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the records dropped only because their cause code is lowercase or has leading spaces.

    Cleaning treats them as non-circulatory, so they reach neither the datasets nor the quarantine.
    Each raw code is returned with its normalized `code` and name (null if not in the catalog).
    """
    dfs = []
    for table, cause_col in (("deaths", "causa_def"), ("discharges", "afecprin")):
        records = read_table(spark, tables_dir, table).withColumns(
            {
                "table_name": F.lit(table),
                "raw_code": F.col(cause_col),
                "code": F.upper(F.trim(cause_col)),
            }
        )
        is_malformed = f"code LIKE '{CIRCULATORY_PREFIX}%' AND raw_code NOT LIKE '{CIRCULATORY_PREFIX}%'"
        clean_fn, _ = _LOOKUPS_BY_TABLE[table]
        otherwise_valid = clean_fn(records.filter(is_malformed), ANY_CAUSE_PREFIX)
        dfs.append(otherwise_valid.select("table_name", "raw_code", "code"))
    dropped = union_by_name(dfs)
    counts = aggregate_by(dropped, dropped.columns, row_count="count(*)")
    return load_catalog(spark, tables_dir, CAUSES).label(counts, "code", "nombre")


def _count_code_usage(
    records: DataFrame,
    table: str,
    clean_fn: Callable[[DataFrame], DataFrame],
    lookups: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Count the occurrences of each raw code, per lookup column, in records that pass cleaning."""
    raw_codes_sql = ", ".join(f"string({column})" for column in lookups)
    cleaned = clean_fn(records.selectExpr("*", f"array({raw_codes_sql}) AS raw_codes"))
    codes = cleaned.selectExpr("posexplode(raw_codes) AS (lookup, raw_code)")
    catalog_names = (catalog for catalog, _ in lookups.values())
    return aggregate_by(codes, codes.columns, row_count="count(*)").selectExpr(
        f"'{table}' AS table_name",
        f"array({to_sql_literals(lookups)})[lookup] AS column_name",
        f"array({to_sql_literals(catalog_names)})[lookup] AS catalogo",
        "raw_code",
        "row_count",
    )
