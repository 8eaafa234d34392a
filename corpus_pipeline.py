"""Corpus pipeline from documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Every stage takes (spark, docs, sf_dir), where sf_dir is the dataset directory, and all but the last
preserve the input columns. Each result is checkpointed to shared storage before the next stage
reads it, so losing an executor only reruns tasks of the current stage.

Every stage returns an empty DataFrame for empty input and passes extra columns through regardless
of their names, except that the last overwrites columns that collide with its outputs. Texts are
never split, so task memory scales with the longest text: about 60 times its size in the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tagtide.llm import (
    decontamination,
    pii,
    quality_rules,
    queries,
    secret_scan,
    segmentation,
    simhash,
)
from tagtide.session import IterationState, temporary_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality_rules.filter_by_policy(docs, quality_rules.STANDARD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and pseudonymise PII, recomputing `n_chars` where the text changed.

    Null texts stay null, and duplicate rows get identical replacements.
    """
    redacted_df = secret_scan.redact_secrets(
        docs.select(struct("*").alias("row"), "text")
    )
    pseudonymised_df = pii.pseudonymise(
        redacted_df, queries.get_pseudonym_secret(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_changed = col("text") != col("row.text")
        n_chars = when(text_changed, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as two sampled segmentations; a null or empty text yields one blank row."""
    return segmentation.sample_segmentations(docs, queries.load_piece_vocabulary())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymise),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet`. The tables of earlier stages are freed."""
    docs = queries.read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs
