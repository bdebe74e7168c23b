"""Benchmark items in texts, even with other names and numbers. Only built-in functions are used.

Texts and items are reduced to templates, in which every number, name and unit is a typed slot.
Windows of the templates are joined by hash, and hits at the same offset form an alignment. It
counts if it fills the slots consistently: where the item has one value twice the text must too, and
different values must stay different. Windows of the plain lower-cased words are joined as well, for
copies whose capitals, and with them the names, were lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.sqltext import literal
from vitalake.llm.documents import DOCUMENT_KEY, join_on_document_key, select_texts
from vitalake.operators.lookup import fits_broadcast, lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import materialize_as_parquet, stores_only_result

# Numbers written out, and units of money, length, mass, volume, time and speed.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve fifteen twenty
    thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen""".split()
UNITS = """$ € £ ¥ % ° percent degree degrees dollar dollars cent cents euro euros pound pounds
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces
    oz lb lbs ml liter liters litre litres gallon gallons cup cups second seconds minute minutes
    hour hours day days week weeks month months year years mph kph""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}|[$€£¥%°]"

# In a template these stand for the slots, and every other token is the hash of its word.
_NUMBER, _UNIT, _NAME = 1, 2, 3
_IS_SLOT_SQL = f"BETWEEN {_NUMBER} AND {_NAME}"

# A Bloom filter has at most this many blocks of 64 bits, and a hash sets four bits of one block.
_BLOOM_FILTER_BLOCKS = 1 << 21
_BLOOM_FILTER_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(window_hash >> {shift} & 63))" for shift in range(32, 64, 8)
)


@stores_only_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_item_words: int = 5,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Find the items of `benchmark` (`item_id`, `text`) that each document holds.

    An item counts if consistent alignments cover `min_words` of its words, or all of a shorter
    item. Consistency is the number of different slot values, on the side that has fewer, over the
    number of different pairings of them; a one-to-one mapping has 1. Items of fewer than
    `min_item_words`, null and empty ones included, are no evidence and match nothing.

    Each row gets `contaminated` and its `matches`, sorted by `item_id`, with `matched_words`, the
    `coverage` of the item, and whether it was `reparameterised`. Null ids and repeated rows get
    results like any others, a repeated item is listed once, and null or empty texts are clean.
    Other columns are ignored, and an empty table gives no rows.
    """
    items = materialize_as_parquet(
        _build_benchmark_windows(benchmark, window, min_item_words), "benchmark-windows"
    )
    widths = [row.width for row in items.select("width").distinct().collect()] or [
        window
    ]
    windows = _build_windows(_canonicalize(select_texts(docs)), widths).selectExpr(
        *DOCUMENT_KEY,
        "place",
        "window_hash",
        f"slice(words, place + 1, {window}) AS found",
    )
    alignments = _compute_alignments(_match_windows(windows, items))
    matches = aggregate_by(
        alignments.filter(F.col("consistency") >= min_consistency),
        [*DOCUMENT_KEY, "item"],
        matched_words="size(array_distinct(flatten(collect_set(covered))))",
        reparameterised="any(exists(fillings, slot -> slot.wanted != slot.found))",
    ).filter(f"matched_words >= least({min_words}, item.length)")
    match = "struct(item_id, matched_words, coverage, reparameterised)"
    found = aggregate_by(
        matches.selectExpr(
            "*", "item.item_id", "matched_words / item.length AS coverage"
        ),
        DOCUMENT_KEY,
        matches=f"sort_array(collect_set({match}))",
    )
    return join_on_document_key(
        select_texts(docs).drop("text"), materialize_as_parquet(found, "contamination")
    ).selectExpr(
        *DOCUMENT_KEY,
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def _canonicalize(rows: DataFrame) -> DataFrame:
    """The rows with `text` replaced by the hashes of its lower-cased `words` and its `template`.

    Any capitalised word is a name. That takes in the first words of sentences, which does no harm:
    a copy fills those slots with the same words.
    """

    def among(words: Sequence[str]) -> str:
        return (
            "word IN ("
            + ", ".join(f"xxhash64({literal(word)})" for word in words)
            + ")"
        )

    capital = literal(r"^\p{Lu}")
    typed = f"""CASE
        WHEN token BETWEEN '0' AND ':' OR {among(NUMBER_WORDS)} THEN {_NUMBER}
        WHEN {among(UNITS)} THEN {_UNIT}
        WHEN token < 'a' OR token > '~' AND token RLIKE {capital} THEN {_NAME}
        ELSE word END"""
    return (
        rows.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn(
            "words", F.expr("transform(tokens, token -> xxhash64(lower(token)))")
        )
        .withColumn(
            "template", F.expr(f"zip_with(tokens, words, (token, word) -> {typed})")
        )
        .drop("text", "tokens")
    )


def _window_hash(tokens: str, width: int) -> Column:
    parts = ", ".join(f"get({tokens}, place + {step})" for step in range(width))
    return F.expr(f"xxhash64({width}, {parts})")


def _build_windows(canonical: DataFrame, widths: Sequence[int]) -> DataFrame:
    """For each `place` and width, a `window_hash` of the words and one of the template."""
    hashes = [
        _window_hash(tokens, width)
        for width in widths
        for tokens in ("words", "template")
    ]
    places = canonical.select("*", F.posexplode_outer("words").alias("place", "word"))
    return places.withColumn("window_hash", F.explode(F.array(*hashes)))


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_item_words: int
) -> DataFrame:
    """The windows of all items, with their `slots`; an item shorter than a window is a single one.

    A template window that is mostly slots would match any list of names or figures, so there only
    the words themselves are looked for.
    """

    def own_hash(tokens: str) -> Column:
        widths = range(1, window + 1)
        return F.coalesce(
            *(F.when(F.col("width") == k, _window_hash(tokens, k)) for k in widths)
        )

    slots = f"""transform(
        filter(sequence(0, width - 1), step -> template[place + step] {_IS_SLOT_SQL}),
        step -> named_struct('step', step, 'wanted', words[place + step]))"""
    telling = F.when(2 * F.size("slots") <= F.col("width") + 2, own_hash("template"))
    return (
        _canonicalize(
            benchmark.selectExpr("item_id", "string(text) AS text").distinct()
        )
        .filter(F.size("words") >= max(min_item_words, 1))
        .selectExpr(
            "*", "size(words) AS length", f"least(size(words), {window}) AS width"
        )
        .selectExpr("*", "explode(sequence(0, length - width)) AS place")
        .withColumn("slots", F.expr(slots))
        .withColumn("hashes", F.array(own_hash("words"), telling))
        .selectExpr(
            "explode(array_distinct(array_compact(hashes))) AS window_hash",
            "struct(item_id, xxhash64(words) AS wording, length) AS item",
            "place AS offset",
            "width",
            "slots",
        )
    )


def _match_windows(windows: DataFrame, items: DataFrame) -> DataFrame:
    """The corpus's windows joined to the stored ones of the items.

    Items that are too many to broadcast are first stood in for by a Bloom filter, so that only the
    windows that probably match are shuffled.
    """
    if fits_broadcast(items):
        return windows.join(F.broadcast(items), "window_hash")
    block = f"window_hash & {_BLOOM_FILTER_BLOCKS - 1}"
    marks = items.selectExpr(f"{block} AS block", f"{_BLOOM_FILTER_MASK_SQL} AS bits")
    bloom = F.broadcast(aggregate_by(marks, ["block"], bits="bit_or(bits)"))
    is_marked = F.expr(f"{block} = block AND ({_BLOOM_FILTER_MASK_SQL}) & ~bits = 0")
    likely = materialize_as_parquet(
        windows.join(bloom, is_marked, "semi"), "likely-windows"
    )
    return lookup_join(likely, items, ["window_hash"])


def _compute_alignments(hits: DataFrame) -> DataFrame:
    """Per document, item and shift: the item's `covered` words and how its slots were filled."""
    filled = hits.selectExpr(
        *DOCUMENT_KEY,
        "item",
        "place - offset AS shift",
        "sequence(offset, offset + width - 1) AS covered",
        """transform(slots, slot -> named_struct('wanted', slot.wanted, 'found', found[slot.step]))
            AS fillings""",
    )
    aligned = aggregate_by(
        filled,
        [*DOCUMENT_KEY, "item", "shift"],
        covered="array_distinct(flatten(collect_set(covered)))",
        fillings="array_distinct(flatten(collect_set(fillings)))",
    )
    values = [
        F.size(F.array_distinct(f"fillings.{side}")) for side in ("wanted", "found")
    ]
    consistency = F.coalesce(
        F.try_divide(F.least(*values), F.size("fillings")), F.lit(1.0)
    )
    return aligned.withColumn("consistency", consistency)
