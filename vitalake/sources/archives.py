"""List the members of downloaded zip archives and extract the data member."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame

from vitalake.operators.python_rows import flat_map_rows

IS_ARCHIVE = "contains(url, '.zip')"

# File name patterns that distinguish the data member from bundled notes and data dictionaries.
DATA_EXTENSIONS = (".csv", ".txt")
DATA_KEYWORDS = ("defunciones", "egresos")
DICTIONARY_KEYWORD = "diccionario"

# The size of an empty zip archive.
MIN_ARCHIVE_BYTES = 22

_CHUNK_BYTES = 1024 * 1024

# Exceptions that `zipfile` raises for corrupt, encrypted or unsupported archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnusableDownload(Exception):
    """Raised when a payload has no usable data; `reason` is 'empty', 'corrupt' or 'no_member'."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def list_members(downloads: DataFrame) -> DataFrame:
    """List and classify the members of every readable archive without extracting them."""
    archives = downloads.filter(f"{IS_ARCHIVE} AND payload IS NOT NULL")
    return flat_map_rows(
        archives.select("download_id", "payload"),
        _iter_member_rows,
        "download_id bigint, member_no int, member string, member_bytes bigint, verdict string",
    )


def open_content(
    payload: bytes | None, is_archive: bool
) -> tuple[str | None, Iterator[bytes]]:
    """Return the data member's path (None if not an archive) and an iterator of data chunks.

    Raises `UnusableDownload`; checksum failures are raised only after the last chunk is read.
    """
    if not payload or (is_archive and len(payload) < MIN_ARCHIVE_BYTES):
        raise UnusableDownload("empty")
    if not is_archive:
        return None, iter([payload])
    archive = _open_archive(payload)
    for entry, classification in _classify_members(archive):
        if classification == "chosen":
            return entry.filename, _unpack(archive, entry)
    raise UnusableDownload("no_member")


def _iter_member_rows(download_id: int, payload: bytes) -> Iterator[dict]:
    with suppress(UnusableDownload):
        for i, (entry, classification) in enumerate(
            _classify_members(_open_archive(payload)), 1
        ):
            yield {
                "download_id": download_id,
                "member_no": i,
                "member": entry.filename,
                "member_bytes": entry.file_size,
                "verdict": classification,
            }


def _classify_members(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[zipfile.ZipInfo, str]]:
    match_classification = "chosen"
    for entry in archive.infolist():
        path = entry.filename.lower()
        if not entry.filename.endswith(DATA_EXTENSIONS):
            yield entry, "other_extension"
        elif DICTIONARY_KEYWORD in path:
            yield entry, "dictionary"
        elif not any(keyword in path for keyword in DATA_KEYWORDS):
            yield entry, "other_name"
        else:
            yield entry, match_classification
            match_classification = "later_match"


@contextmanager
def _translate_archive_errors() -> Iterator[None]:
    try:
        yield
    except _ARCHIVE_ERRORS as error:
        raise UnusableDownload("corrupt") from error


def _open_archive(payload: bytes) -> zipfile.ZipFile:
    with _translate_archive_errors():
        return zipfile.ZipFile(io.BytesIO(payload))


def _unpack(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[bytes]:
    with _translate_archive_errors(), archive.open(entry) as member:
        while chunk := member.read(_CHUNK_BYTES):
            yield chunk
