"""Test sort-based exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from vitalake.definitions import load_sql_definitions
from vitalake.llm import exact_dedup, queries
from vitalake.llm.documents import select_texts
from vitalake.llm.exact_dedup import find_exact_duplicates

pytestmark = pytest.mark.usefixtures("built_in_functions_only")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        content = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[content].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    for content, group in groups.items():
        group.sort(key=lambda member: member[:3])
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, member in enumerate(group):
            yield member[-1], group[0][-1], len(group), rank == 0, digest


def assert_deduplicated(spark, rows):
    result_df = find_exact_duplicates(make_documents_df(spark, rows)).drop("text_hash")
    assert_same_rows(result_df.collect(), reference_exact_dedup(rows))


def test_matches_sql_on_sample_corpus(spark, corpus_dir):
    result_df = queries.exact_dedup(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, load_sql_definitions()["exact_dedup"])


def test_keeps_longest_text_then_smallest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "a\tb"), (4, "Ab"), (5, "a b")]
    results = find_exact_duplicates(make_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.keep_id for row in results} == {
        1: 2,
        2: 2,
        3: 2,
        4: 4,
        5: 5,
    }


def test_edge_case_rows(spark):
    assert_deduplicated(spark, make_edge_case_rows())


def test_empty_table(spark):
    assert_deduplicated(spark, [])


def test_skewed_duplicate_group_is_split_across_buckets_and_merged(spark, as_if_large):
    prefix = "The same long beginning of every text: "
    suffixes = (
        "copy" + " " * (n % 7) if n % 2 else generate_text(n % 300, 3)
        for n in range(2000)
    )
    rows = [(n, prefix + suffix) for n, suffix in enumerate(suffixes)]
    assert_deduplicated(spark, rows)

    texts_df = select_texts(make_documents_df(spark, rows))
    bucket = exact_dedup._assign_bucket(exact_dedup._sample_splitters(texts_df, " "))
    bucket_sizes = (
        exact_dedup._with_routing_key(texts_df, " ")
        .select(bucket.alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    assert max(size for _, size in bucket_sizes.collect()) < 300
