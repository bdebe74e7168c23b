"""Builders for small test input tables. All records and names are synthetic."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vitalake.sources import schemas
from vitalake.sources.schemas import POPULATION_BAND_COLUMNS

SNAPSHOT_DATE = date(2026, 4, 8)

SCHEMAS = {
    "deaths": to_arrow_schema(schemas.DEATHS),
    "population": to_arrow_schema(schemas.POPULATION),
    "discharges": to_arrow_schema(schemas.DISCHARGES),
    "discharge_reloads": to_arrow_schema(schemas.DISCHARGES),
    "patient_stays": to_arrow_schema(schemas.DISCHARGES).append(
        pa.field("paciente", "int64")
    ),
    "downloads": to_arrow_schema(schemas.DOWNLOADS),
    "bronze_lines": pa.schema(
        {"file_name": "string", "line_no": "int64", "raw_line": "binary"}
    ),
    "cat_entities": pa.schema({"edo": "int32", "descrip": "string", "abrev": "string"}),
    "cat_causes": pa.schema(
        dict.fromkeys(["clave", "nombre", "capitulo", "grupo"], "string")
    ),
    "cat_codes": pa.schema({"catalogo": "string", "cve": "int32", "descrip": "string"}),
    "catalog_files": pa.schema({"catalogo": "string", "content": "binary"}),
}

CATALOGS = {
    "cat_entities": [
        (1, "ZONA ÁRIDA", "ZON."),
        (2, 'ALTA, "LA"', "ALT."),
        (3, None, None),
    ],
    "cat_causes": [
        ("I21", "Infarto", "Circulatorio", "Isquemias"),
        ("I219", "Infarto agudo", "Circulatorio", "Isquemias"),
        ("I10", "Hipertensión", "Circulatorio", None),
        ("I64", None, None, "Cerebrales"),
        ("J18", "Neumonía", "Respiratorio", "Infecciones"),
        ("C50", "Tumor", "Tumores", "Mama"),
        ("O80", "Parto", "Embarazo", "Partos"),
        ("R99", "Mal definida", "Síntomas", "Otros"),
    ],
    "cat_codes": [
        ("tipo_def", 4, "Natural"),
        ("tipo_def", 1, None),
        ("sino", 2, "NO"),
        ("sexo", 1, "HOMBRE"),
        ("sexo", 2, "MUJER"),
        ("sexo", 3, "Mujer"),
        ("mot_egreso", 2, "MEJORÍA"),
        ("mot_egreso", 5, "DEFUNCIÓN"),
        ("meses", 1, "ENERO"),
        ("meses", 3, "MARZO"),
        ("meses", 4, "ABRIL"),
        ("vez", 1, "PRIMERA"),
    ],
}


def death(**changes):
    """Build a death record. Defaults to a man aged 70 who died of an infarction on 2020-03-05."""
    values = (1, "010001", "I219", 1, 4070, 5, 3, 2020, 1, 1, 1950, 4, 3, 2020)
    return dict(zip(schemas.DEATHS.names, values, strict=True)) | changes


def stay(**changes):
    """Build a discharge record. Defaults: male, 70, infarction, four-day stay ending 2020-03-05."""
    values = (
        "1",
        "H1",
        "2020-03-05",
        "2020-03-01",
        "4",
        "3",
        "70",
        "2",
        "1",
        "1",
        "010001",
    )
    values += ("2", "I219", "1", "3", None)
    record = dict(zip(schemas.DISCHARGE_FILE.names, values, strict=True))
    return (
        {"source_name": "egresos_a", "snapshot_date": SNAPSHOT_DATE} | record | changes
    )


def projection(per_band=100, **changes):
    """Build a municipal population record. Defaults to 2020, with `per_band` men per age band."""
    keys = {"clave": "010001", "clave_ent": 1, "sexo": "HOMBRES", "ano": 2020}
    bands = dict.fromkeys(POPULATION_BAND_COLUMNS, per_band)
    return keys | bands | {"pob_total": per_band * len(bands)} | changes


def download(
    download_id, payload, source="egresos_a", url="https://data.example/a.zip", hour=9
):
    """Build a download record timestamped `hour` hours after the start of 2026-04-08."""
    return (
        download_id,
        source,
        url,
        datetime(2026, 4, 8) + timedelta(hours=hour),
        payload,
    )


def make_zip_archive(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a zip archive built from a path-to-content mapping."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def make_delimited_file(
    records,
    columns,
    separator=",",
    encoding="utf-8",
    line_terminator="\n",
    quote_all=False,
):
    """Serialize records to the bytes of a delimited file with a header row."""

    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = quote_all or separator in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    rows = [
        columns,
        *([record.get(name.lower()) for name in columns] for record in records),
    ]
    return "".join(
        separator.join(map(format_field, row)) + line_terminator for row in rows
    ).encode(encoding)


def make_bronze_lines(files):
    """Convert a mapping of file names to bytes into `bronze_lines` rows."""
    return [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content.removesuffix(b"\n").split(b"\n"), 1)
    ]


def make_arrow_table(table_name, rows):
    """Build the named input as an Arrow table from tuples or dicts, filling in `line_no`."""
    schema = SCHEMAS[table_name]
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return pa.Table.from_pylist(
        [{"line_no": n} | row for n, row in enumerate(records, 1)], schema
    )


def make_input_df(spark, table_name, rows):
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, **rows):
    """Write all input tables. Omitted catalogs use sample data; other omitted tables are empty."""
    for name in SCHEMAS:
        table = make_arrow_table(name, (CATALOGS | rows).get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder, files):
    """Write a mapping of file names to bytes into `folder` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def write_edge_case_tables(folder, seed=1):
    """Write small input tables with a deliberately high share of edge-case values."""
    generator = _EdgeCaseGenerator(seed)
    deaths = generator.with_repeats([generator.death() for _ in range(2500)])
    population = generator.with_repeats([generator.projection() for _ in range(260)])
    stays = generator.with_repeats(
        [generator.stay(_SOURCES[:-1], [-3, 0]) for _ in range(2500)]
    )
    reloads = [generator.stay(_SOURCES[1:], [-9, 0]) for _ in range(500)]
    reloads += [
        record | {"snapshot_date": SNAPSHOT_DATE + timedelta(5)}
        for record in stays[:900]
    ]
    reloads = [
        r
        for r in reloads
        if r["source_name"] != "007" or r["snapshot_date"] <= SNAPSHOT_DATE
    ]
    files = _make_edge_case_files(deaths, population, stays)
    lines = [
        (name, 3 * line_no - 7, line)
        for name, line_no, line in make_bronze_lines(files)
    ]
    generator.random.shuffle(lines)
    return write_tables(
        folder,
        deaths=deaths,
        population=population,
        discharges=stays,
        discharge_reloads=reloads,
        patient_stays=generator.with_repeats(
            [generator.patient_stay() for _ in range(2500)]
        ),
        bronze_lines=lines,
        downloads=[
            download(
                download_id,
                make_zip_archive({"egresos.csv": content}),
                name.removesuffix(".csv"),
            )
            for download_id, (name, content) in enumerate(files.items())
        ],
        catalog_files=_EDGE_CASE_CATALOG_FILES.items(),
    )


_SOURCES = ["egresos_a", "007", "", "a/b=c:ñ %41", "egresos_new"]
_EXTREME_INTEGERS = [None, 0, -1, 13, 32, 99, 999, 9999, 10000, 2**31 - 1, -(2**31)]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    " 2 ",
    "+1",
    "003",
    "-1",
    "-0",
    "1.0",
    "1e1",
    "1 2",
    "\t1",
    "N/A",
]
_EDGE_CASE_NUMBERS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "99999999999999999999",
    "33",
    "+",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "NULL",
    "3/4/2020",
    "31/02/2020",
    "29/02/2019",
    "02/29/2020",
    "2020-05",
]
_EDGE_CASE_DATES += [
    "2020-03-05 ",
    " 05/03/2020",
    "2020-03-05 24:00:00",
    "05/03/2020 10:60",
]
_EDGE_CASE_DATES += [
    "2020-03-05T10:00:00",
    "2020-03-05 10:00",
    "1900-01-01",
    "0000-01-01",
    "13/13/2020",
]
_EDGE_CASE_DATES += ["1582-10-10", "31/12/9999", "05/03/20", "00/01/2020"]
_EDGE_CASE_CAUSES = [
    None,
    "",
    "I",
    "i219",
    " I219",
    "I219 ",
    "IÑ",
    "I'\\",
    "I${x}",
    "I999",
    "R",
]
_CAUSES = ["I219", "I219", "I21", "I10", "I64", "J18", "R99"]

_EDGE_CASE_CATALOG_FILES = {
    "entidades": (
        'descrip|X|edo\r\n" Ñ|ñ "|x| 01 \r\n\r\nNUEVA|x|+4\r\nMAL|x|1.0\r\nCORTA\r'
    ).encode(),
    "causas": b'\xef\xbb\xbf"CLAVE"|NOMBRE\nI21|Infarto\ni21|""\n I21|a|b\n|vacia\n""|otra',
    "tipo_def": b'CVE,DESCRIP\n4,"Natural, ""o casi"""\n1,\n',
    "sino": b"Clave|Descrip\n1|SI\n",
    "sexo": b"",
    "mot_egreso": "IdCatMotEgreso|Descrip\n2|MEJORÍA\n5|FALLECIÓ\n".encode("latin-1"),
    "vez": b"IDVEZ|DESCRIP\n1|PRIMERA\n1|PRIMERA\n2|OTRA\nx|MAL\n",
    "unlisted": b"A|B\n1|2\n",
}


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases, edge_case_rate=0.07):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def with_repeats(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def day(self):
        year = self.pick([2015, 2019, 2020, 2021, 2024], [2013, 2014, 2025], 0.2)
        return date(year, 1, 1) + timedelta(self.pick(range(-3, 4), range(365), 0.3))

    def death(self):
        death_date = self.day()
        age = self.pick([0, 33, 69, 70, 90], range(121), 0.5)
        typical_values = {
            "ent_resid": [1, 2, 3, 4],
            "sexo": [1, 2],
            "dia_ocurr": [death_date.day],
            "mes_ocurr": [death_date.month],
            "anio_ocur": [death_date.year],
            "dia_nacim": [1, 29, 31],
            "mes_nacim": [1, 2, 12],
            "anio_nacim": [death_date.year - age],
            "tipo_defun": [1, 4],
            "mes_regis": [1, 3, 12],
            "anio_regis": [death_date.year, death_date.year + 1],
        }
        edge_case_ages = [
            None,
            -4,
            4,
            45,
            120,
            121,
            400,
            999,
            1000,
            3999,
            4121,
            4998,
            40000,
            5010,
        ]
        return {
            name: self.pick(typical_values[name], _EXTREME_INTEGERS, 0.05)
            for name in typical_values
        } | {
            "edad": self.pick([4000 + age], edge_case_ages, 0.15),
            "mun_resid": self.pick(["m1", "m2", "m3"], [None, "", "m9"]),
            "causa_def": self.pick(_CAUSES, _EDGE_CASE_CAUSES),
        }

    def projection(self):
        bands = {
            name: self.pick(range(1, 60), [None, 0, -70], 0.02)
            for name in POPULATION_BAND_COLUMNS
        }
        bands = self.pick([bands], [dict.fromkeys(bands, 0), dict.fromkeys(bands)])
        return bands | {
            "pob_total": self.pick(
                [sum(filter(None, bands.values()))], [None, 0, -5, 2**40], 0.2
            ),
            "clave": self.pick(["m1", "m2", "m3", "m4"], [None, ""]),
            "clave_ent": self.pick([1, 2, 3], [None, 0, -1, 33, 4]),
            "ano": self.pick(
                [2015, 2019, 2020, 2021, 2024], [None, 2014, 2027, 2031], 0.15
            ),
            "sexo": self.pick(
                ["HOMBRES", "MUJERES"], [None, "Hombres", "MUJERES ", "DESCONOCIDO"]
            ),
        }

    def patient_stay(self):
        return self.stay(_SOURCES, [0]) | {
            "paciente": self.pick(range(300), [None, -1, 2**63 - 1]),
            "motegre": self.pick(["2", "2", "4", "4", "5"], _EDGE_CASE_NUMBERS),
        }

    def stay(self, sources, snapshot_offsets):
        discharge_date = self.day()
        stay_days = self.pick(range(6), [-2, 40, 800])
        date_formats = [
            "%Y-%m-%d",
            "%Y-%m-%d 23:59:59",
            "%d/%m/%Y",
            "%d/%m/%Y 00:00",
            "%m/%d/%Y",
        ]
        date_format = self.random.choice([*date_formats, "%m/%d/%Y 09:30"])
        typical_values = {
            "id": range(400),
            "dias_esta": [stay_days],
            "cveedad": [3],
            "edad": [0, 33, 69, 70, 90],
            "nacioen": [1, 2],
            "sexo": [1, 2],
            "entidad": [1, 2, 3, 4],
            "motegre": [2, 5, 9],
            "vez": [1, 2],
            "mes_estadistico": [1, 2, 3, 4],
        }
        numeric_fields = {
            name: self.pick(list(map(str, typical_values[name])), _EDGE_CASE_NUMBERS)
            for name in typical_values
        }
        return numeric_fields | {
            "source_name": self.random.choice(sources),
            "snapshot_date": SNAPSHOT_DATE
            + timedelta(self.random.choice(snapshot_offsets)),
            "unidad": self.pick(["H1", "H2", "Ñ3"], [None, "", "h1"]),
            "munic": self.pick(["m1", "m2", "m3"], [None, "", "m9"]),
            "egreso": self.pick(
                [discharge_date.strftime(date_format)], _EDGE_CASE_DATES
            ),
            "ingre": self.pick(
                [(discharge_date - timedelta(stay_days)).strftime(date_format)],
                _EDGE_CASE_DATES,
            ),
            "afecprin": self.pick(_CAUSES, _EDGE_CASE_CAUSES),
            "observaciones": self.pick(
                [None], ["", ' dijo "sí", y|no ', '"', 'ñ,"' * 3000], 0.1
            ),
        }


def _make_edge_case_files(deaths, population, stays):
    columns = schemas.DISCHARGE_FILE.names
    uppercase_columns = [name.upper() for name in columns]
    return {
        "egresos_a_20260408.csv": make_delimited_file(
            stays[:400], uppercase_columns, "|"
        )
        + b"\n\r\n7|H1\n"
        + b"|" * 30,
        "egresos_a_20250101.csv": make_delimited_file(stays[400:500], columns),
        "egresos_a": make_delimited_file(stays[:20], columns),
        "egresos_b_20260231.csv": make_delimited_file(
            stays[500:700], columns[::-1], ",", "latin-1", "\r\n"
        ),
        "copia egreso+ñ.txt": b"\xef\xbb\xbf"
        + make_delimited_file(stays[700:900], columns, quote_all=True),
        "egresos_c_20260408.csv": make_delimited_file(
            stays[900:999], ["año", *columns[:-3], " vez", ""], "|"
        ),
        "egresos_d_20260101.csv": make_delimited_file(stays[:50], columns),
        "egresos_d_20260408.csv": b"",
        "egresos_e_20260408.csv": make_delimited_file(stays[:50], [*columns, "Edad"]),
        "egresos_f_20260408.csv": b"\xef\xbb\xbf\r\n1,2\n",
        "EGRESOS_g_20260408.csv": make_delimited_file(stays[:50], columns),
        "mortalidad_egreso_20260408.csv": make_delimited_file(stays[:50], columns),
        "mortalidad_a_20260408.csv": make_delimited_file(
            deaths[:900], schemas.DEATHS.names
        ),
        "mortalidad_a_20260101.csv": make_delimited_file(
            deaths[:90], schemas.DEATHS.names
        ),
        "mortalidad_b_20260408.csv": make_delimited_file(
            deaths[:90], schemas.DEATHS.names, "|"
        ),
        "mortalidad_c_20260408.csv": make_delimited_file(
            [
                record | {"edad": text}
                for record, text in zip(deaths, _EDGE_CASE_NUMBERS * 5)
            ],
            ["a|b", *schemas.DEATHS.names[::-1]],
        ),
        "poblacion_a_20260408.csv": make_delimited_file(
            population, schemas.POPULATION.names
        ),
        "poblacion_b_20260408.csv": make_delimited_file(
            [
                record | {"pob_00_04": text}
                for record, text in zip(population, _EDGE_CASE_NUMBERS)
            ],
            schemas.POPULATION.names[:-5],
            quote_all=True,
        ),
        "_20260408.csv": b"nota",
    }
