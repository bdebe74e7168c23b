"""Tests that duplicate paragraphs and passages are removed from all but the first document."""

import random
import re
from itertools import groupby

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
    shingles_of,
    tokenize,
)
from vitalake.llm.paragraph_dedup import LshBanding, deduplicate_passages, tune_banding
from vitalake.llm.queries import paragraph_dedup


def run_paragraph_dedup(spark, rows):
    return {
        row.doc_id: row
        for row in deduplicate_passages(make_documents_df(spark, rows)).collect()
    }


def reference_paragraph_dedup(rows):
    """Deduplicate paragraphs, then 50-word windows, by brute force. Expects rows sorted by ID."""
    components = brute_force_components(
        [shingles_of(line) for _, text in rows for line in text.split("\n")]
    )
    first_doc_by_key = {}
    for doc_id, text in rows:
        lines, remaining_text = text.splitlines(keepends=True), ""
        first_doc_ids = [
            first_doc_by_key.setdefault(components[shingles_of(line)], doc_id)
            for line in lines
        ]
        for is_duplicate, run in groupby(
            zip(lines, first_doc_ids), lambda pair: pair[1] < doc_id
        ):
            run_text = "".join(line for line, _ in run)
            remaining_text += (
                "" if is_duplicate and len(run_text.split()) >= 50 else run_text
            )
        words, removed_offsets = list(re.finditer(r"\S+", remaining_text)), set()
        for first, last in zip(words, words[49:]):
            window = tuple(remaining_text[first.start() : last.end()].split())
            if first_doc_by_key.setdefault(window, doc_id) < doc_id:
                removed_offsets.update(range(first.start(), last.end()))
        yield doc_id, "".join(
            char
            for offset, char in enumerate(remaining_text)
            if offset not in removed_offsets
        )


def test_overlapping_documents_match_brute_force_reference(spark):
    rng = random.Random(4)
    shared_paragraphs = [
        generate_text(f"stock {n}", rng.choice([4, 20, 55, 120])) for n in range(25)
    ]

    def generate_line():
        shared = rng.choice(shared_paragraphs)
        unique = generate_text(rng.random(), rng.randrange(1, 60))
        return rng.choice(
            [
                unique,
                shared,
                f"{unique} {shared}",
                replace_random_words(shared, rng.random(), 2),
            ]
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(1, 6))))
        for n in range(150)
    ]
    actual = {
        doc_id: row.text for doc_id, row in run_paragraph_dedup(spark, rows).items()
    }
    assert actual == dict(reference_paragraph_dedup(rows))


def test_tune_banding_meets_target_recall():
    banding = tune_banding(0.8, 0.999, 64)
    assert banding == LshBanding(bands=14, rows=4)
    assert LshBanding(13, 4).recall(0.8) < 0.999 <= banding.recall(0.8)
    with pytest.raises(ValueError):
        tune_banding(0.1, 0.999, 8)


def test_no_long_duplicate_passages_remain_in_corpus(spark, corpus_dir, corpus):
    results = {row.doc_id: row for row in paragraph_dedup(spark, corpus_dir).collect()}
    seen_passages, seen_shingles = set(), set()
    for doc_id, text in sorted(corpus):
        remaining_text = results[doc_id].text
        passages = (
            shingles_of(remaining_text, 50)
            if len(tokenize(remaining_text)) >= 50
            else set()
        )
        assert not passages & seen_passages
        assert remaining_text == text or shingles_of(text, 10) & seen_shingles
        assert results[doc_id].removed_bytes == len(text.encode()) - len(
            remaining_text.encode()
        )
        seen_passages |= passages
        seen_shingles |= shingles_of(text, 10)


def test_removes_only_paragraphs_above_similarity_threshold(spark):
    rows = []
    for base_id in range(0, 300, 3):
        words = generate_text(base_id, 80).split()
        near_duplicate = words[:40] + ["changed"] + words[41:]
        below_threshold = [
            "changed" if index % 20 == 10 else word for index, word in enumerate(words)
        ]
        for doc_id, body_words in enumerate(
            [words, near_duplicate, below_threshold], base_id
        ):
            rows.append((doc_id, f"top {doc_id}\n{' '.join(body_words)}\nend {doc_id}"))
    results = run_paragraph_dedup(spark, rows)
    for doc_id, text in rows:
        assert results[doc_id].text == (
            f"top {doc_id}\nend {doc_id}" if doc_id % 3 == 1 else text
        )


def test_removes_duplicate_passages_at_any_position(spark, as_if_large):
    passage = generate_text("passage", 50)
    short_passage = generate_text("too short", 49)
    lines = "\n".join(generate_text(f"line {n}", 9) for n in range(6))
    rows = [
        (
            n,
            f"{generate_text(n, 30)} ä{n} {passage} ö{n} {short_passage} ü{n}\nThank you.",
        )
        for n in range(40)
    ]
    rows += [
        (50, f"one\n{lines}\ntwo"),
        (51, f"three\n{lines.replace('a', 'A')}\nfour"),
    ]
    rows += [(52, "five " + passage.replace(" ", "\n", 20))]
    results = run_paragraph_dedup(spark, rows)
    assert [results[n].removed_bytes for n in (0, 50)] == [0, 0]
    assert all(results[n].text == rows[n][1].replace(passage, "") for n in range(1, 40))
    assert (results[1].removed_paragraphs, results[1].removed_passages) == (0, 1)
    assert (results[51].text, results[51].removed_paragraphs) == ("three\nfour", 6)
    assert results[52].text == "five "


def test_shuffle_path_materializes_paragraph_removal(spark, as_if_large, tmp_path):
    path = str(tmp_path / "documents")
    make_documents_df(
        spark, [(n, f"top {n}\n{generate_text('shared')}") for n in range(3)]
    ).write.parquet(path)
    docs_df = spark.read.parquet(path)
    result_df = deduplicate_passages(docs_df)
    assert not set(result_df.inputFiles()) & set(docs_df.inputFiles())
    assert sorted(row.removed_paragraphs for row in result_df.collect()) == [0, 1, 1]


def test_keeps_only_first_of_many_near_duplicates(spark):
    rows = [
        (n, replace_random_words(generate_text("flood", 150), n)) for n in range(900)
    ]
    assert [
        doc_id for doc_id, row in run_paragraph_dedup(spark, rows).items() if row.text
    ] == [0]


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (8, generate_text("repeated")),
        (30, generate_text("long", 60_000)),
    ]
    rows = make_edge_case_rows() + duplicate_rows[1:]
    actual = (
        deduplicate_passages(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        actual,
        [(row[0], "" if row in duplicate_rows else row[1] or "") for row in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert [row.text for row in run_paragraph_dedup(spark, rows).values()] == [
        ""
    ] * len(rows)
