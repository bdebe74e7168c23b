"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from itertools import combinations

import pyarrow as pa

_SYLLABLES = "ba de ki lo mu ña ré si tü vo an el".split()
_COMMON_WORDS = "the of and to in".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """text_hash row node size score label kept copies copy_no bucket run key group words
    content length route root starts variant training target a.b""".split()


def generate_text(seed, num_words=80):
    """Generate a line of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word():
        is_common = rng.random() < 0.2
        return (
            rng.choice(_COMMON_WORDS)
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text, seed, num_edits=1):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (id, text) rows with nulls, blanks, a very long text, duplicates and a reused id."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "Word"),
        (5, "word"),
        (6, generate_text("long", 60_000)),
        (7, generate_text("repeated")),
        (7, generate_text("repeated")),
        (8, generate_text("repeated")),
        (8, generate_text("other text of a reused id")),
        (None, generate_text("repeated")),
        (None, generate_text("no id")),
        (None, None),
        (-9, "\x00 İK 😀  \x00"),
    ]


def make_documents_df(spark, rows, sources=None):
    """Build a multi-partition DataFrame from (id, text) rows, adding `CONFLICTING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
    }
    columns |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns))


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def tokenize(text):
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingles_of(text, width=5):
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_components(sets, percent=80):
    """Map each non-empty set to its connected component's root by all-pairs Jaccard similarity."""
    roots = {node: node for node in sets if node}
    for left, right in combinations(list(roots), 2):
        if roots[left] != roots[right] and 100 * len(left & right) >= percent * len(
            left | right
        ):
            old_root, new_root = roots[right], roots[left]
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots
