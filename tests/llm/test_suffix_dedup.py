"""Tests that sparse suffix array deduplication matches a brute-force substring index."""

import hashlib
import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from vitalake.llm.queries import suffix_dedup
from vitalake.llm.suffix_dedup import remove_repeated_strings, sample_splitters


def reference_suffix_dedup(rows, length=50):
    """Yield each document's ID, size in bytes, removed span count and retained bytes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_substring.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_rows:
        retained_chunks, span_end = [], 0
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_substring[data[start : start + length]] < doc_id:
                if start > span_end or not retained_chunks:
                    retained_chunks.append(data[span_end:start])
                span_end = start + length
        yield doc_id, len(data), len(retained_chunks), b"".join(retained_chunks) + data[
            span_end:
        ]


def assert_dedup_matches_reference(spark, rows, length=50, **options):
    actual = remove_repeated_strings(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, len(row.starts), bytes(row.kept)) for row in actual
    ]
    assert_same_rows(actual, reference_suffix_dedup(rows, length))
    return {row[0]: row[-1] for row in actual}


def test_matches_reference_on_corpus(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            span_count,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, span_count, retained_bytes in reference_suffix_dedup(corpus)
    ]
    assert_same_rows(suffix_dedup(spark, corpus_dir).collect(), expected)


def test_matches_require_fifty_bytes_and_respect_document_boundaries(spark):
    digits = "".join(map(str, range(10, 60)))
    rows = [
        (1, digits[:50]),
        (2, digits[50:] + "é"),
        (3, f"<{digits[:50]}>"),
        (4, f"<{digits[1:50]}>"),
        (5, digits[25:75]),
        (6, digits + "è"),
    ]
    retained_by_id = assert_dedup_matches_reference(spark, rows)
    assert retained_by_id[3] == b"<>" and retained_by_id[6] == "è".encode()[1:]
    assert [len(retained_by_id[doc_id]) for doc_id in (1, 2, 4, 5)] == [50, 52, 1, 50]


@pytest.mark.parametrize("length", [16, 23, 50, 300])
def test_handles_frequent_and_periodic_substrings_across_buckets(spark, length):
    rng = random.Random(length)
    passage = generate_text("passage", 60)
    rows = [
        (
            n,
            f"{generate_text(n, n % 9)} {replace_random_words(passage, n, n % 3)} {generate_text(-n, 4)}",
        )
        for n in range(90)
    ]
    rows += [(100 + n, "ab"[: 1 + n % 2] * rng.randrange(400)) for n in range(12)]
    rows += [(200 + n, "".join(rng.choices("xy", [9, 1], k=200))) for n in range(20)]
    rng.shuffle(rows)
    assert_dedup_matches_reference(
        spark, rows, length, bucket_suffixes=8_000 // (length - 14)
    )


def test_max_buckets_limits_splitters_without_losing_matches(spark, as_if_large):
    rows = [
        (n, f"{generate_text(n)} {generate_text('passage', 30)}") for n in range(60)
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "doc_id", "text", "0L AS variant"
    )
    splitters, capped_splitters = (
        sample_splitters(docs_df, 50, 64, limit).tolist() for limit in (1000, 5)
    )
    assert len(splitters) > 20 and len(capped_splitters) == 4
    assert splitters == sorted(set(splitters)) and capped_splitters == sorted(
        set(capped_splitters)
    )
    assert_dedup_matches_reference(spark, rows, bucket_suffixes=64, max_buckets=5)


def test_handles_edge_case_rows(spark, as_if_large):
    assert_dedup_matches_reference(
        spark,
        make_edge_case_rows()
        + [(30, replace_random_words(generate_text("long", 60_000), 1, 900))],
    )


def test_handles_empty_input(spark):
    assert_dedup_matches_reference(spark, [])
