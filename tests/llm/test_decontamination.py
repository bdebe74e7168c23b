"""Test detection of verbatim and reparameterised benchmark items. All items here are synthetic."""

import pytest

from tests.compare import read_table_records
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from vitalake.llm.decontamination import find_contamination
from vitalake.llm.queries import decontamination

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market while {1} rides {4} {5} along the river, and later {2} asks "
    "how much farther the rider went than the walker on that morning?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", "Alice", 3, 12.5, "miles")


def items(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def matches(spark, rows, benchmark):
    results = find_contamination(make_documents_df(spark, rows), benchmark).collect()
    assert len(results) == len(rows)
    return {row.doc_id: row.matches for row in results if row.contaminated}


def test_flags_exactly_the_contaminated_documents_in_sample_corpus(
    spark, corpus_dir, corpus
):
    passages = [row["text"] for row in read_table_records(corpus_dir, "benchmark")]
    results = decontamination(spark, corpus_dir).collect()
    flagged_ids = {row.doc_id for row in results if row.contaminated}
    assert flagged_ids == {
        doc_id for doc_id, text in corpus if any(p in text for p in passages)
    }


def test_detects_verbatim_and_reparameterised_items_but_not_inconsistent_slots(
    spark, as_if_large
):
    template = "add {} to {} then take {} from {} and multiply {} by {} to get the final answer"
    rows = [
        (1, f"{generate_text(1)} {BENCHMARK_ITEM} {generate_text(2)}"),
        (2, BENCHMARK_ITEM.lower().replace(" ", "\n")),
        (3, BENCHMARK_ITEM.upper()),
        (
            4,
            generate_text(3)
            + " "
            + QUESTION_TEMPLATE.format("Émile", "Zoe", "Émile", "seven", "1,200", "km"),
        ),
        (5, "Alice walks 3 miles to the market while " + generate_text(4)),
        (6, template.format(8, 9, 8, 9, 8, 9)),
        (7, template.format(3, 4, 5, 6, 7, 8)),
        (8, " ".join(BENCHMARK_ITEM.split()[10:])),
    ]
    results = matches(
        spark,
        rows,
        items(spark, (70, BENCHMARK_ITEM), (71, template.format(1, 2, 1, 2, 1, 2))),
    )
    summary = {
        doc_id: (match.item_id, match.reparameterised)
        for doc_id, [match] in results.items()
    }
    verbatim_matches = {doc_id: (70, False) for doc_id in (1, 2, 3, 8)}
    assert summary == verbatim_matches | {4: (70, True), 6: (71, True)}
    assert (
        results[4][0].coverage == 1
        and results[8][0].matched_words == len(BENCHMARK_ITEM.split()) - 10
    )


def test_number_list_requires_exact_match(spark):
    numbers_text = " ".join(map(str, range(100, 120)))
    rows = [(1, numbers_text), (2, " ".join(map(str, range(500, 520))))]
    assert matches(spark, rows, items(spark, (1, numbers_text))).keys() == {1}


def test_edge_case_rows_and_benchmark_items(spark):
    short_text = " ".join(generate_text("no id").split()[3:9])
    duplicate = (1, generate_text("repeated"))
    benchmark = items(
        spark, duplicate, duplicate, (None, short_text), (2, None), (3, ""), (4, "word")
    )
    results = find_contamination(
        make_documents_df(spark, make_edge_case_rows()), benchmark
    ).collect()
    flagged = [
        (row.doc_id, [m.item_id for m in row.matches]) for row in results if row.matches
    ]
    assert len(results) == len(make_edge_case_rows())
    assert sorted(flagged, key=str) == [
        (7, [1]),
        (7, [1]),
        (8, [1]),
        (None, [1]),
        (None, [None]),
    ]


def test_empty_tables(spark):
    assert matches(spark, [], items(spark, (1, BENCHMARK_ITEM))) == {}
    assert matches(spark, [(1, BENCHMARK_ITEM)], items(spark)) == {}
