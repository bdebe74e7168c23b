"""Integration tests for the folder readers and the CLI, using files on disk."""

import os
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, read_table_records, select
from tests.samples import (
    make_zip_archive,
    death,
    make_delimited_file,
    make_bronze_lines,
    projection,
    stay,
    write_files,
)
from vitalake.cli import main
from vitalake.jobs import JOBS
from vitalake.plans import from_files, silver
from vitalake.plans.catalog_files import LAYOUTS
from vitalake.sources import schemas
from vitalake.sources.catalogs import CatalogError
from vitalake.sources.folders import encode_file_name, numbered_lines, scan_lines

# Synthetic catalogs with one entry each.
CATALOG_ENTRIES = {
    "entidades": (1, "ZONA ÁRIDA"),
    "causas": ("I219", "Infarto"),
    "tipo_def": (4, "Natural, o casi"),
    "sino": (2, "NO"),
    "sexo": (1, "HOMBRE"),
    "mot_egreso": (2, "MEJORÍA"),
    "meses": (3, "MARZO"),
    "vez": (1, "PRIMERA"),
}

AGE_BANDS_FROM_FILES_SQL = """
    SELECT
        'mortality_counts', ent_resid, anio_ocur, sexo,
        if(edad >= 85, '85+', (edad // 5 * 5) || '-' || (edad // 5 * 5 + 4)), count(*)
    FROM {mortality_from_files} WHERE anio_ocur BETWEEN 2015 AND 2024 GROUP BY ALL
    UNION ALL SELECT 'population_by_age_band', clave_ent, ano, sexo, rango_edad, poblacion_total
    FROM {population_from_files}
    UNION ALL SELECT 'discharge_counts', entidad, anio, sexo, rango_edad, count(*)
    FROM {discharges_from_files} GROUP BY ALL
"""


@pytest.fixture
def catalog_folder(tmp_path):
    files = {}
    for name, layout in LAYOUTS.items():
        columns = [layout.key_column, layout.label_column]
        entry = dict(zip(map(str.lower, columns), CATALOG_ENTRIES[name]))
        files[layout.file_name] = make_delimited_file(
            [entry], columns, layout.separator, layout.encoding
        )
    return write_files(tmp_path / "info", files)


@pytest.fixture
def in_small_blocks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_line_numbers_are_continuous_across_input_splits(
    spark, tmp_path, in_small_blocks
):
    files = {
        "long.csv": b"".join(b"%d,a\xf1o\r\n" % index for index in range(30_000)),
        "with space+ñ.csv": b"a\n\nb",
        "empty.csv": b"",
    }
    with numbered_lines(scan_lines(spark, write_files(tmp_path, files))) as lines_df:
        assert_same_rows(lines_df.collect(), make_bronze_lines(files))


def test_build_from_folder_with_small_splits_matches_reference(
    spark, odd_tables, catalogs, tmp_path, in_small_blocks
):
    files = defaultdict(bytes)
    for line in sorted(
        read_table_records(odd_tables, "bronze_lines"), key=lambda row: row["line_no"]
    ):
        files[encode_file_name(line["file_name"])] += line["raw_line"] + b"\n"
    bronze_dir = write_files(
        tmp_path / "bronze", {name: content[:-1] for name, content in files.items()}
    )

    datasets = from_files.build_from_folder(
        spark, bronze_dir, catalogs, str(tmp_path / "silver")
    )
    for dataset_name, sql in {
        "mortality_detail": "SELECT * EXCLUDE (file_name) FROM {mortality_from_files}",
        "population_by_age_band": "SELECT * FROM {population_from_files}",
        "discharge_detail": "SELECT * EXCLUDE (file_name) FROM {discharges_from_files}",
    }.items():
        assert_same_rows(datasets[dataset_name].rows.collect(), select(odd_tables, sql))


def test_downloads_to_silver_matches_reference_on_landed_files(
    spark, any_tables, tables, tmp_path
):
    actual = from_files.downloads_to_silver(spark, any_tables, str(tmp_path)).collect()
    landed_files = {
        path.name: path.read_bytes() for path in (tmp_path / "bronze").iterdir()
    }
    codes = read_table_records(any_tables, "cat_codes")
    expected = select(
        tables(bronze_lines=make_bronze_lines(landed_files), cat_codes=codes),
        AGE_BANDS_FROM_FILES_SQL,
    )
    assert len({row[0] for row in expected}) == 3
    assert_same_rows(actual, expected)
    assert silver.DATASETS.keys() <= set(os.listdir(tmp_path / "silver"))


def test_cli_runs_end_to_end_from_downloads_to_indicator(
    spark, catalog_folder, tmp_path, capsys
):
    discharges_csv = make_delimited_file(
        [stay()] * 3, schemas.DISCHARGE_FILE.names, "|"
    )
    deaths_csv = make_delimited_file([death()], schemas.DEATHS.names)
    downloads = {
        "mortalidad_a.zip": make_zip_archive({"defunciones.csv": deaths_csv}),
        "poblacion_a.csv": make_delimited_file(
            [projection()], schemas.POPULATION.names
        ),
        "egresos_2020.zip": make_zip_archive({"egresos.txt": discharges_csv}),
        "egresos_2021.zip": b"",
    }
    lake_dir = tmp_path / "lake"
    tables_args = ["--tables", str(tmp_path / "tables")]
    input_args = ["--bronze", str(lake_dir / "bronze"), "--catalogs", catalog_folder]

    main(
        [
            "land",
            "--downloads",
            write_files(tmp_path / "fetched", downloads),
            "--output",
            str(lake_dir),
        ]
    )
    assert (
        spark.read.parquet(str(lake_dir / "rejected_downloads")).first().reason
        == "empty"
    )

    main(["build", *input_args, "--output", str(lake_dir / "silver")])
    assert "|discharge_counts|2020|1|3|" in capsys.readouterr().out.replace(" ", "")
    detail_df = spark.read.parquet(str(lake_dir / "silver" / "discharge_detail"))
    assert detail_df.first().motivo_egreso == "MEJORÍA"

    main(["import", *input_args, *tables_args])
    main(
        ["run", "burden_by_stratum", *tables_args, "--result", str(tmp_path / "burden")]
    )
    burden_df = spark.read.parquet(str(tmp_path / "burden")).filter(
        "rango_edad = '70-74'"
    )
    assert_same_rows(
        burden_df.collect(),
        [(1, "ZONA ÁRIDA", 2020, "HOMBRES", "70-74", 1, 3, 100, 1000.0, 3000.0)],
    )

    main(["run", "discharge_audit_sample", *tables_args, "--option", "one_in=1"])
    assert capsys.readouterr().out.count("egresos_2020") == 3


def test_build_error_lists_missing_catalogs(spark, tmp_path):
    single_catalog_dir = write_files(
        tmp_path / "info", {"CAT_VEZ.csv": b"IDVEZ|DESCRIP\n1|A\n"}
    )
    with pytest.raises(CatalogError, match="entidades.*meses$"):
        main(
            [
                "build",
                "--bronze",
                single_catalog_dir,
                "--catalogs",
                single_catalog_dir,
                "--output",
                str(tmp_path),
            ]
        )


def test_build_with_missing_input_files_fails_before_writing(spark, catalogs, tmp_path):
    bronze_dir = write_files(
        tmp_path / "bronze", {"poblacion_a.csv": b"A", "notas.txt": b"B"}
    )
    with pytest.raises(FileNotFoundError, match="these jobs: discharges, mortality"):
        from_files.build_from_folder(
            spark, bronze_dir, catalogs, str(tmp_path / "silver")
        )
    assert not (tmp_path / "silver").exists()


def test_cli_rejects_unknown_job_option():
    with pytest.raises(SystemExit, match="doesn't take top .options: places"):
        main(["run", "leading_causes", "--tables", "anywhere", "--option", "top=3"])


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
