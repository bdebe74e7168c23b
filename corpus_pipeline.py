"""Build a training mix: drop toxic, duplicate and contaminated documents, then reweight sources.

Every stage takes (spark, docs, sf_dir), evaluates only its input documents, and preserves all
their columns regardless of name. `sf_dir` is the directory containing the `documents`, `labels`
and `benchmark` tables. Empty input produces empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.cli import run_as_command
from vitalake.llm.decontamination import find_contamination
from vitalake.llm.documents import filter_documents, replicate_documents
from vitalake.llm.exact_dedup import find_exact_duplicates
from vitalake.llm.jaccard_join import jaccard_classes
from vitalake.llm.queries import (
    TOXICITY_THRESHOLD,
    build_default_mix,
    score_default_toxicity,
)
from vitalake.sources.tables import read_table
from vitalake.storage.workspace import materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are predicted toxic.

    Scoring uses only the text, so null ids and duplicate rows get no special handling. Null or
    empty text is scored as having no informative terms. Without toxic examples nothing is dropped.
    """
    scores = score_default_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return filter_documents(docs, scores, F.col("score") < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null and blank texts as equal.

    Keeps the longest text, breaking ties by smallest id (nulls last). Identical rows are kept at
    most once.
    """
    return filter_documents(docs, find_exact_duplicates(docs), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Identical rows are kept at most once. Texts without words never match and are all kept.
    """
    return filter_documents(docs, jaccard_classes(docs), F.col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even with different names and numbers.

    Matching uses only the text, so null ids and duplicate rows get no special handling. Rows with
    null text are kept.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_documents(docs, contamination, ~F.col("contaminated"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source mix, numbering copies in a new `copy_no` column.

    A null source is treated as a separate source. Null ids and duplicate rows are included, and
    texts without words are dropped.
    """
    return replicate_documents(docs, build_default_mix(docs), F.col("copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run_as_command(run)
