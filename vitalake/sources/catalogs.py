"""Load the code catalogs, validating them and estimating their size before any lookup."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.codes import lookup_label
from vitalake.functions.sqltext import literal, to_sql_literals
from vitalake.operators.lookup import add_label, broadcast_if_small, estimate_row_bytes
from vitalake.operators.reshape import aggregate_by, union_by_name
from vitalake.sources.tables import table_path
from vitalake.storage.files import list_names

ENTITIES = "entidades"
CAUSES = "causas"
CATALOG_NAMES = (
    ENTITIES,
    CAUSES,
    "tipo_def",
    "sino",
    "sexo",
    "mot_egreso",
    "meses",
    "vez",
)

# Above this combined entry count, catalogs are neither fully collected nor hinted for broadcast.
MAX_FETCHED_ENTRIES = 100_000

# Up to this size (a few dozen codes), an inline lookup is faster than a join.
MAX_INLINE_CATALOG_BYTES = 8 * 1024

_DEDICATED_TABLES = {ENTITIES: "cat_entities", CAUSES: "cat_causes"}
_SHARED_TABLE = "cat_codes"
_SCHEMAS = {
    "cat_entities": "edo bigint, descrip string",
    "cat_causes": "clave string, nombre string, capitulo string, grupo string",
    "cat_codes": "catalogo string, cve bigint, descrip string",
}
_ENTRY_COLUMNS = {
    "cat_entities": (
        f"'{ENTITIES}' AS catalogo",
        "string(edo) AS code",
        "descrip AS label",
    ),
    "cat_causes": (
        f"'{CAUSES}' AS catalogo",
        "clave AS code",
        "nombre AS label",
        "capitulo",
        "grupo",
    ),
    "cat_codes": ("catalogo", "string(cve) AS code", "descrip AS label"),
}


class CatalogError(ValueError):
    """Raised when a catalog is missing or has duplicate codes that would cause join fan-out."""


class _Entry(NamedTuple):
    code: str | None
    size: int
    label: str | None


@dataclass(frozen=True)
class Catalog:
    """A code lookup, identified by `name` within a `table` of entries.

    `size` in bytes determines the lookup strategy: an inline lookup in `short_list`, a broadcast
    join, or a regular join if the catalog is too large or its size is unknown.
    """

    name: str
    table: DataFrame
    size: int | None = None
    short_list: Mapping[int, str | None] | None = None

    @cached_property
    def entries(self) -> DataFrame:
        """Each unique `code` with its `label`; stored causes also have `capitulo` and `grupo`."""
        code_sql = "code" if self.name == CAUSES else "try_cast(code AS int) AS code"
        catalog_df = self.table.filter(f"catalogo = {literal(self.name)}")
        entries_df = catalog_df.selectExpr(code_sql, "* EXCEPT (catalogo, code)")
        return (
            entries_df
            if self.size is None
            else broadcast_if_small(entries_df, self.size)
        )

    def label(self, rows: DataFrame, code: str, name: str) -> DataFrame:
        """Look up the typed `code` column and add its label as `name`, or null if unmatched."""
        if self.short_list is None:
            return add_label(rows, self.entries, code, name)
        return rows.withColumn(name, lookup_label(code, self.short_list))

    def classify(self, rows: DataFrame, code: str, attribute: str) -> DataFrame:
        """Look up the `code` column and add a catalog attribute, such as the cause group."""
        return add_label(rows, self.entries, code, attribute, label=attribute)


Catalogs = Mapping[str, Catalog]


def load_catalogs(spark: SparkSession, tables_dir: str, *names: str) -> Catalogs:
    """Load the named catalogs (all by default) from the catalog tables."""
    table_by_catalog = {
        name: _DEDICATED_TABLES.get(name, _SHARED_TABLE)
        for name in names or CATALOG_NAMES
    }
    tables = {
        table: _read_table_entries(spark, tables_dir, table)
        for table in sorted(set(table_by_catalog.values()))
    }
    entries_df = union_by_name(tables.values()).filter(
        f"catalogo IN ({to_sql_literals(table_by_catalog)})"
    )
    return _build_validated_catalogs(
        entries_df, {name: tables[table] for name, table in table_by_catalog.items()}
    )


def load_catalog(spark: SparkSession, tables_dir: str, name: str) -> Catalog:
    """Load a single catalog from the catalog tables."""
    return load_catalogs(spark, tables_dir, name)[name]


def load_published_catalogs(spark: SparkSession, path: str) -> Catalogs:
    """Load all catalogs from a dataset published by a catalog load or refresh."""
    folders = list_names(spark, path)
    missing = [name for name in CATALOG_NAMES if f"catalogo={name}" not in folders]
    if missing:
        raise CatalogError(
            f"No accepted edition of these catalogs: {', '.join(missing)}"
        )
    entries_df = spark.read.schema(
        "code string, label string, catalogo string"
    ).parquet(path)
    return _build_validated_catalogs(
        entries_df, dict.fromkeys(CATALOG_NAMES, entries_df)
    )


def read_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all catalog entries as `catalogo`, `code` (string) and `label`."""
    tables = (_read_table_entries(spark, tables_dir, table) for table in _SCHEMAS)
    return union_by_name(tables).select("catalogo", "code", "label")


def require_unique_codes(entries_df: DataFrame) -> None:
    """Raise `CatalogError` if a catalog has duplicate codes, without collecting the entries."""
    code_counts_df = aggregate_by(entries_df, ["catalogo", "code"], uses="count(code)")
    _raise_on_duplicates(code_counts_df.filter("uses > 1").drop("uses").take(1))


def _read_table_entries(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    df = spark.read.schema(_SCHEMAS[table]).parquet(table_path(tables_dir, table))
    if table == _SHARED_TABLE:
        df = df.filter(f"catalogo NOT IN ({to_sql_literals(_DEDICATED_TABLES)})")
    return df.selectExpr(*_ENTRY_COLUMNS[table])


def _build_validated_catalogs(
    entries_df: DataFrame, tables: Mapping[str, DataFrame]
) -> Catalogs:
    """Validate and size the catalogs in one bounded collect; `tables` is keyed by catalog name."""
    sized_df = entries_df.withColumn("size", estimate_row_bytes(entries_df)).selectExpr(
        "catalogo",
        "code",
        "size",
        f"if(size <= {MAX_INLINE_CATALOG_BYTES}, label, NULL) AS label",
    )
    collected_rows = sized_df.coalesce(1).take(MAX_FETCHED_ENTRIES + 1)
    if len(collected_rows) > MAX_FETCHED_ENTRIES:
        require_unique_codes(entries_df)
        return {name: Catalog(name, table) for name, table in tables.items()}

    entries_by_catalog = defaultdict(list)
    for catalog, code, size, label in collected_rows:
        entries_by_catalog[catalog].append(_Entry(code, size, label))
    return {
        name: _build_catalog(name, table, entries_by_catalog[name])
        for name, table in tables.items()
    }


def _build_catalog(name: str, table: DataFrame, entries: Sequence[_Entry]) -> Catalog:
    entries_with_code = [entry for entry in entries if entry.code is not None]
    code_counts = Counter(entry.code for entry in entries_with_code)
    _raise_on_duplicates(
        [(name, code) for code, count in code_counts.items() if count > 1]
    )
    size_bytes = sum(entry.size for entry in entries)
    if name == CAUSES or size_bytes > MAX_INLINE_CATALOG_BYTES:
        return Catalog(name, table, size_bytes)
    return Catalog(
        name,
        table,
        size_bytes,
        {int(entry.code): entry.label for entry in entries_with_code},
    )


def _raise_on_duplicates(duplicates: Sequence[tuple[str, str]]) -> None:
    if duplicates:
        catalog, code = duplicates[0]
        raise CatalogError(f"Catalog {catalog} has code {code} more than once")
