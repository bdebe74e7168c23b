"""Schemas of the input datasets."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEATH_DATE_FIELDS = ("dia_ocurr", "mes_ocurr", "anio_ocur")
BIRTH_DATE_FIELDS = ("dia_nacim", "mes_nacim", "anio_nacim")

# Population columns for the 18 age bands, youngest first, spelled as in the source data.
POPULATION_BAND_COLUMNS = (
    "pob_00_04",
    "pob_05_09",
    "pob_010_014",
    "pob_015_019",
    "pob_20_24",
    "pob_25_29",
    "pob_30_34",
    "pob_35_39",
    "pob_40_44",
    "pob_45_49",
    "pob_50_54",
    "pob_55_59",
    "pob_60_64",
    "pob_65_69",
    "pob_70_74",
    "pob_75_79",
    "pob_80_84",
    "pob_85_mm",
)

# The columns of a hospital stay record, excluding its id.
STAY_CONTENT_COLUMNS = (
    "unidad",
    "egreso",
    "ingre",
    "dias_esta",
    "cveedad",
    "edad",
    "nacioen",
    "sexo",
    "entidad",
    "munic",
    "motegre",
    "afecprin",
    "vez",
    "mes_estadistico",
    "observaciones",
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


DEATHS = StructType(
    _fields(IntegerType(), "ent_resid")
    + _fields(StringType(), "mun_resid", "causa_def")
    + _fields(IntegerType(), "sexo", "edad", *DEATH_DATE_FIELDS, *BIRTH_DATE_FIELDS)
    + _fields(IntegerType(), "tipo_defun", "mes_regis", "anio_regis")
)

POPULATION = StructType(
    _fields(StringType(), "clave")
    + _fields(IntegerType(), "clave_ent")
    + _fields(StringType(), "nom_ent", "nom_mun", "sexo")
    + _fields(IntegerType(), "ano")
    + _fields(LongType(), *POPULATION_BAND_COLUMNS, "pob_total")
    + _fields(StringType(), "fecha", "etiqueta_estado")
)

DISCHARGE_FILE = StructType(_fields(StringType(), "id", *STAY_CONTENT_COLUMNS))

DISCHARGES = StructType(
    _fields(StringType(), "source_name")
    + _fields(DateType(), "snapshot_date")
    + _fields(LongType(), "line_no")
    + DISCHARGE_FILE.fields
)

DOWNLOADS = StructType(
    _fields(LongType(), "download_id")
    + _fields(StringType(), "source_name", "url")
    + _fields(TimestampNTZType(), "fetched_at")
    + _fields(BinaryType(), "payload")
)

STREAMED_TABLES = {
    "deaths": DEATHS,
    "discharges": DISCHARGES,
    "discharge_reloads": DISCHARGES,
    "downloads": DOWNLOADS,
}
