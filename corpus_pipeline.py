"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last return only the columns of `documents`. Every stage returns an empty output for an empty input; see the
individual operators for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.execution import stage
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.line_dedup import remove_repeated_runs
from skyledger.llm.mixing import mix_documents
from skyledger.llm.packing import pack_pieces
from skyledger.llm.quality import score_quality, train_quality_model
from skyledger.llm.queries import (
    SEQUENCE_TOKENS,
    TRAINING_MIXTURE,
    read_table,
    build_training_pieces,
    with_domain,
)
from skyledger.llm.words import WORD_PATTERN

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality rules or by the classifier trained on `labels`."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs.select(DOCUMENT_COLUMNS), model)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left with no words as a result."""
    deduped_df = remove_repeated_runs(docs.select(DOCUMENT_COLUMNS))
    has_removed_lines = F.col("n_removed_lines") > 0
    deduped_df = deduped_df.withColumn(
        "n_chars",
        F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
    )
    return deduped_df.filter(
        ~has_removed_lines | F.col("text").rlike(WORD_PATTERN)
    ).select(DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 over five-word shingles)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, min_percent=80
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per document for each epoch that uses it."""
    return mix_documents(
        with_domain(docs.select(DOCUMENT_COLUMNS)), TRAINING_MIXTURE
    ).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token IDs and position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("source_mixture", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared storage and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
