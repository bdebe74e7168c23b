"""Report queries that run the corpus operators on a table directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.decontamination import find_contamination
from vitalake.llm.exact_dedup import find_exact_duplicates
from vitalake.llm.jaccard_join import jaccard_classes
from vitalake.llm.language_model import score_texts
from vitalake.llm.license_templates import BASE_NAME_TEMPLATES, TEMPLATES
from vitalake.llm.licenses import scan_licenses
from vitalake.llm.mixing import mix_sources, cyclic_weights
from vitalake.llm.paragraph_dedup import deduplicate_passages
from vitalake.llm.quality import score_quality, train_quality
from vitalake.llm.suffix_dedup import remove_repeated_strings
from vitalake.llm.toxicity import score_toxicity
from vitalake.sources.tables import read_table

# Both classifiers predict label 1 for scores at or above this threshold.
TOXICITY_THRESHOLD = 0.3

# Each model's holdout set as (number of folds, fold index), assigned by the CRC32 of the id.
_TOXICITY_FOLD = (4, 2)
_QUALITY_FOLD = (5, 0)
_LANGUAGE_FOLD = (7, 2)


def held_out(num_folds: int, fold_index: int) -> Column:
    """Return a predicate for rows in the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def score_default_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score toxicity with a model trained on three quarters of the labels."""
    train_labels = labels.filter(~held_out(*_TOXICITY_FOLD)).selectExpr(
        "doc_id", "toxic AS label"
    )
    return score_toxicity(docs, train_labels)


def build_default_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 5, 2 and 1, a 150% word budget and at most two copies."""
    return mix_sources(docs, cyclic_weights([5, 2, 1]), budget=1.5, max_copies=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words each document adds to the default mix, with its source's target."""
    return build_default_mix(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum coverage."""
    contamination = find_contamination(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "coalesce(array_max(matches.coverage), 0D) AS coverage",
        "exists(matches, item -> item.reparameterised) AS reparameterised",
        "array_join(matches.item_id, ',') AS items",
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's licenses, and where it names the MIT, Apache or General Public License."""
    base_template_ids = [TEMPLATES.index(name) for name in BASE_NAME_TEMPLATES]
    scanned = scan_licenses(read_table(spark, tables_dir, "documents"))
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )
    return scanned.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents")).drop(
        "text_hash"
    )


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return jaccard_classes(read_table(spark, tables_dir, "documents")).drop("text_hash")


def paragraph_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each text without the paragraphs and long passages found in an earlier document."""
    return deduplicate_passages(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id",
        "removed_bytes > 0 AS has_repeats",
        "n_bytes",
        "removed_bytes",
        "removed_paragraphs",
        "removed_passages",
        "text",
    )


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per-document removal statistics for 50-byte substrings found in earlier documents."""
    return remove_repeated_strings(
        read_table(spark, tables_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(starts)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's toxicity score and nearest labelled example."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return score_default_toxicity(docs, labels).select(
        *_prediction_columns(_TOXICITY_FOLD),
        F.expr("get(evidence, 0).doc_id AS nearest_example"),
        F.expr("coalesce(get(evidence, 0).similarity, 0D) AS nearest_similarity"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter(~held_out(*_QUALITY_FOLD)).selectExpr(
        "doc_id", "quality AS label"
    )
    return score_quality(docs, train_quality(docs, train_labels)).select(
        *_prediction_columns(_QUALITY_FOLD)
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on six sevenths of the documents."""
    is_held_out = held_out(*_LANGUAGE_FOLD)
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~is_held_out)
    metric_columns = scores.drop("doc_id", "text_hash").columns
    return scores.select("doc_id", is_held_out.alias("held_out"), *metric_columns)


def _prediction_columns(fold: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return [
        "doc_id",
        held_out(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
