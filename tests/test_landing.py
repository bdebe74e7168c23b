"""Test download landing against a sequential reference. The corrupt payloads are synthetic."""

import hashlib
import io
import re
import zipfile
import zlib
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, read_table_records
from tests.samples import make_zip_archive, download, make_input_df
from vitalake.plans.landing import BRONZE, REJECTS, archive_landing, landing
from vitalake.quality.bronze import archive_members
from vitalake.sources.folders import scan_lines
from vitalake.streaming.downloads import stream_archive_landing

ARCHIVE_MEMBERS = {
    "datos/": b"",
    "datos/EGRESOS.CSV": b"capitals",
    "Diccionario_egresos.csv": b"dictionary",
    "notas.txt": b"notes",
    "Defunciones/año.txt": b"\xef\xbb\xbfa\xf1o\r\n",
    "egresos.csv": b"second match",
}
VALID_ARCHIVE = make_zip_archive(
    {"egresos.csv": b"0123456789" * 300_000}, zipfile.ZIP_STORED
)

EDGE_CASE_DOWNLOADS = [
    download(1, make_zip_archive(ARCHIVE_MEMBERS)),
    download(2, make_zip_archive({"egresos.csv": b"earlier"}), hour=8),
    download(3, VALID_ARCHIVE[:-500] + b"x" + VALID_ARCHIVE[-499:], hour=10),
    download(4, VALID_ARCHIVE[:4000], hour=11),
    download(5, b"<html>no archive at all</html>"),
    download(6, make_zip_archive({})),
    download(7, b"PK"),
    download(8, None),
    download(9, b"", url="https://data.example/b.csv"),
    download(10, b"x", "plain", "https://data.example/b.ZIP"),
    download(11, b"y", "plain", "https://data.example/b.csv"),
    download(
        12,
        make_zip_archive({"egresos.csv": b""}),
        "hollow",
        "https://data.example/a.zip?v=1",
    ),
    download(13, VALID_ARCHIVE, hour=30),
]


@pytest.fixture(params=["supplied", "odd"])
def tables_dir(request, data_dir, tables):
    use_supplied_data = request.param == "supplied"
    return (
        str(data_dir / "sf0.01")
        if use_supplied_data
        else tables(downloads=EDGE_CASE_DOWNLOADS)
    )


def extract_download(url, payload):
    """Return a download's rejection reason, selected archive member name and content."""
    if len(payload or b"") < (22 if ".zip" in url else 1):
        return "empty", None, None
    if ".zip" not in url:
        return None, None, payload
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        for name in archive.namelist():
            if re.fullmatch(
                r"(?i:(?!.*diccionario).*(defunciones|egresos).*)\.(csv|txt)", name
            ):
                return None, name, archive.read(name)
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt", None, None
    return "no_member", None, None


def reference_landing(tables_dir):
    """Return the report and files expected from landing the downloads sequentially."""
    report, files, latest_row_by_file = [], {}, {}
    downloads = read_table_records(tables_dir, "downloads")
    for record in sorted(
        downloads, key=lambda row: (row["fetched_at"], row["download_id"])
    ):
        file_name = f"{record['source_name']}_{record['fetched_at']:%Y%m%d}.csv"
        error, member, content = extract_download(record["url"], record["payload"])
        size_and_checksum = (
            [None, None]
            if error
            else [len(content), hashlib.sha256(content).hexdigest()]
        )
        report.append(
            [
                record["download_id"],
                file_name,
                error or "replaced",
                member,
                *size_and_checksum,
            ]
        )
        if not error:
            files[file_name], latest_row_by_file[file_name] = content, report[-1]
    for row in latest_row_by_file.values():
        row[2] = "landed"
    return report, files


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in Path(folder).iterdir()}


def assert_rejects_recorded(spark, folder, report):
    rejects_df = spark.read.parquet(str(folder / REJECTS)).drop("batch")
    assert_same_rows(
        rejects_df.collect(), [row[:3] for row in report if row[4] is None]
    )


def test_landing_is_idempotent_and_keeps_latest_valid_downloads(
    spark, tables_dir, tmp_path
):
    report, files = reference_landing(tables_dir)
    for _ in range(2):
        assert_same_rows(
            archive_landing(spark, tables_dir, str(tmp_path)).collect(), report
        )
        assert read_folder_contents(tmp_path / BRONZE) == files
        assert_rejects_recorded(spark, tmp_path, report)


def test_streaming_landing_matches_reference(spark, tables_dir, tmp_path):
    report, files = reference_landing(tables_dir)
    expected = [(row[1], row[0], *row[4:]) for row in report if row[2] == "landed"]
    assert_same_rows(
        stream_archive_landing(spark, tables_dir, str(tmp_path)).collect(), expected
    )
    assert read_folder_contents(tmp_path / BRONZE) == files
    assert_rejects_recorded(spark, tmp_path, report)


def test_edge_case_downloads_get_expected_status(spark, tables):
    report_df = archive_landing(spark, tables(downloads=EDGE_CASE_DOWNLOADS)).orderBy(
        "download_id"
    )
    assert [row.status for row in report_df.collect()] == [
        *("landed", "replaced", "corrupt", "corrupt", "corrupt", "no_member"),
        *("empty", "empty", "empty", "replaced", "landed", "landed", "landed"),
    ]


def test_file_move_tasks_are_safe_to_retry(spark, tmp_path):
    with landing(
        make_input_df(spark, "downloads", EDGE_CASE_DOWNLOADS[:2]), str(tmp_path)
    ) as pending_df:
        first_run, second_run = (
            pending_df.select("download_id", "status").collect() for _ in range(2)
        )
    assert_same_rows(second_run, first_run)
    assert read_folder_contents(tmp_path) == {
        "egresos_a_20260408.csv": ARCHIVE_MEMBERS["Defunciones/año.txt"]
    }


def test_unsafe_source_names_round_trip_without_path_traversal(spark, tables, tmp_path):
    sources = ["../up", "a/b", "_hidden", ".dot", "50% a+b", "c:ñ", "%41", "[x]*", ""]
    downloads = [
        download(n, b"x", name, "https://data.example/a")
        for n, name in enumerate(sources)
    ]
    archive_landing(spark, tables(downloads=downloads), str(tmp_path))
    file_names = scan_lines(spark, str(tmp_path / BRONZE)).select("file_name").collect()
    assert_same_rows(file_names, [(f"{name}_20260408.csv",) for name in sources])


def test_archive_members_are_listed_with_selection_status(spark, tables):
    statuses = ["other_extension"] * 2 + [
        "dictionary",
        "other_name",
        "chosen",
        "later_match",
    ]
    expected = [
        (1, position, name, len(ARCHIVE_MEMBERS[name]), status)
        for position, (name, status) in enumerate(zip(ARCHIVE_MEMBERS, statuses), 1)
    ]
    sizes = {2: 7, 3: 3_000_000, 12: 0, 13: 3_000_000}
    expected += [
        (download_id, 1, "egresos.csv", size, "chosen")
        for download_id, size in sizes.items()
    ]
    assert_same_rows(
        archive_members(spark, tables(downloads=EDGE_CASE_DOWNLOADS)).collect(),
        expected,
    )
