"""License name and notice detection by diagonal voting, using only built-in Spark functions.

Every word n-gram in a text is hashed and joined to the template n-grams. Each match votes for a
diagonal, defined as the text position minus the template position. A verbatim notice puts all its
votes on one diagonal. Each inserted or deleted word shifts later votes to an adjacent diagonal, so
nearby diagonals are merged before the span's coverage is checked.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.sqltext import to_sql_literals
from vitalake.llm.documents import DOCUMENT_KEY, select_texts
from vitalake.llm.license_templates import TEMPLATES, LicenseTemplate
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet

# A run of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 6,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Match license templates against each text, ignoring punctuation and ASCII case.

    Each row gets `n_words`, the matched `spans`, their sorted distinct `labels`, and a `score` (the
    highest coverage, or 0). A span has zero-based `first_word` and `last_word` positions, the
    `template` index, the `label`, and the `coverage`: the fraction of template words matched.
    Exact templates must match all their words consecutively. Others must reach `min_coverage`,
    merging diagonals that are at most `max_drift` words apart.

    Rows are scanned independently, including duplicates and rows with null ids. Null and empty
    texts have no spans. Other columns are ignored, and empty input returns no rows.
    """
    if not templates:
        raise ValueError("There are no templates to look for")
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    matches = materialize_as_parquet(
        _match_ngrams(select_texts(docs), template_ngrams), "license-hits"
    )
    spans = _filter_spans_by_coverage(
        _merge_diagonals(matches, max_drift), min_coverage
    )
    spans_by_row = aggregate_by(
        spans,
        ["row"],
        spans="sort_array(collect_list(struct(first_word, last_word, template, label, coverage)))",
    )
    scanned_docs = (
        matches.filter("is_first").select("row", *DOCUMENT_KEY, "n_words").distinct()
    )
    return (
        scanned_docs.join(spans_by_row, "row", "left")
        .selectExpr(*DOCUMENT_KEY, "n_words", "coalesce(spans, array()) AS spans")
        .withColumn("labels", F.array_sort(F.array_distinct("spans.label")))
        .withColumn("score", F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)))
    )


def _tokenize() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _ngram_hash(start: str, width: int) -> Column:
    return F.xxhash64(
        F.lit(width),
        *(F.get("words", F.col(start) + offset) for offset in range(width)),
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], width: int
) -> DataFrame:
    """Return the n-gram at each template `offset`. Templates shorter than `width` yield one n-gram."""
    values_sql = ", ".join(
        f"({to_sql_literals([index, *template])})"
        for index, template in enumerate(templates)
    )
    return (
        spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS templates(template, label, text, exact)"
        )
        .select("template", "label", "exact", _tokenize())
        .selectExpr(
            "*", "size(words) AS length", f"least(size(words), {width}) AS width"
        )
        .filter("length > 0")
        .selectExpr("*", "explode(sequence(0, length - width)) AS offset")
        .withColumn("gram", F.expr("slice(words, offset + 1, width)"))
    )


def _match_ngrams(texts: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Find the positions of template n-grams in each text, comparing words to rule out collisions.

    The first position of every text is returned even without a match, to avoid a second scan.
    """
    widths = sorted(
        row.width for row in template_ngrams.select("width").distinct().collect()
    )
    template_hash = F.coalesce(
        *(F.when(F.col("width") == n, _ngram_hash("offset", n)) for n in widths)
    )
    hashed_templates = template_ngrams.withColumn("wanted_hash", template_hash).drop(
        "words"
    )
    text_ngrams = (
        texts.select(
            F.monotonically_increasing_id().alias("row"), *DOCUMENT_KEY, _tokenize()
        )
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .withColumn(
            "gram_hash", F.explode(F.array(*(_ngram_hash("place", n) for n in widths)))
        )
    )
    join_condition = F.expr(
        "gram_hash = wanted_hash AND slice(words, place + 1, width) = gram"
    )
    return (
        text_ngrams.join(F.broadcast(hashed_templates), join_condition, "left")
        .selectExpr(
            "*", "coalesce(place, 0) = 0 AS is_first", "bigint(size(words)) AS n_words"
        )
        .filter("is_first OR template IS NOT NULL")
        .drop("words", "word", "gram", "gram_hash", "wanted_hash")
    )


def _merge_diagonals(matches: DataFrame, max_drift: int) -> DataFrame:
    """Aggregate matches by diagonal and assign the same `span` id to nearby diagonals."""
    diagonals = aggregate_by(
        matches.filter("template IS NOT NULL").withColumn(
            "diagonal", F.expr("place - offset")
        ),
        ["row", "template", "label", "exact", "length", "diagonal"],
        first_word="bigint(min(place))",
        last_word="bigint(max(place + width - 1))",
        covered="flatten(collect_list(sequence(offset, offset + width - 1)))",
    )
    window = Window.partitionBy("row").orderBy("template", "diagonal")
    within_drift = F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift
    continues_span = (
        within_drift
        & (F.lag("template").over(window) == F.col("template"))
        & ~F.col("exact")
    )
    with_span_starts = diagonals.withColumn(
        "opens", F.when(continues_span, 0).otherwise(1)
    )
    return with_span_starts.withColumn("span", F.sum("opens").over(window))


def _filter_spans_by_coverage(diagonals: DataFrame, min_coverage: float) -> DataFrame:
    """Keep spans that meet the coverage threshold, counting each template position only once."""
    spans = aggregate_by(
        diagonals,
        ["row", "span", "template", "label", "exact", "length"],
        first_word="min(first_word)",
        last_word="max(last_word)",
        coverage="size(array_distinct(flatten(collect_set(covered)))) / length",
    )
    return spans.filter(
        F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(min_coverage)
    )
