"""Test exact matching of license names and fuzzy matching of license notices."""

import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from vitalake.llm.license_templates import TEMPLATES, LicenseTemplate
from vitalake.llm.licenses import scan_licenses
from vitalake.llm.queries import license_scan

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

LICENSE_NAMES = {
    "mit": b"mit license",
    "apache": b"apache license",
    "gpl": b"general public license",
}
MIT_NOTICE = next(t.text for t in TEMPLATES if t.label == "mit" and not t.exact)


def reference_license_scan(rows):
    for doc_id, text in rows:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = [
            (start, label)
            for label, name in LICENSE_NAMES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first = min(starts, default=None)
        last = max(starts, default=None)
        yield doc_id, len(words), len(matches), first, last, labels


def test_matches_reference_on_sample_corpus(spark, corpus_dir, corpus):
    results = license_scan(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in results], reference_license_scan(corpus))
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in results}


def test_edge_case_rows_and_adjacent_license_names(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (20, "MIT License"),
        (20, "MIT License"),
        (
            21,
            "mit_license MIT-LICENSE, mit\nlicense; Apache License General Public License",
        ),
        (
            None,
            "submit license, mit licenses, MİT license, mit licenseé, apache license",
        ),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = license_scan(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in results], reference_license_scan(rows))


def test_edited_notice_merges_neighbouring_diagonals_into_one_span(spark):
    notice = MIT_NOTICE.replace("any person", "any natural or legal person").replace(
        "merge,", ""
    )
    rows = [
        (1, f"{generate_text(1, 10)} {notice} {generate_text(2, 10)}"),
        (2, MIT_NOTICE),
    ]
    results = {
        row.doc_id: row
        for row in scan_licenses(make_documents_df(spark, rows)).collect()
    }
    [span] = results[1].spans
    assert (span.label, span.first_word, span.last_word) == (
        "mit",
        10,
        results[1].n_words - 11,
    )
    assert 0.9 < results[1].score < results[2].score == 1


def test_ignores_scattered_or_repeated_notice_fragments(spark):
    words = MIT_NOTICE.split()
    scattered = f" {generate_text(3, 30)} ".join(
        " ".join(words[n : n + 12]) for n in range(0, 48, 12)
    )
    rows = [(1, scattered), (2, "permission is hereby granted " * 50)]
    assert [
        row.labels for row in scan_licenses(make_documents_df(spark, rows)).collect()
    ] == [[], []]


def test_supports_single_word_custom_template(spark):
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "It's WTFPL.")]),
        [LicenseTemplate("free", "wtfpl")],
    )
    assert [(span.first_word, span.label) for span in result_df.first().spans] == [
        (2, "free")
    ]


def test_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
