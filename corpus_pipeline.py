"""Pipeline that turns raw documents into a packing plan for training sequences.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage
and read back as the next stage's ``docs``, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import stages
from adtally.llm.queries import read_documents
from adtally.runtime.scratch import materialize, temporary_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or repetitive."""
    return stages.drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the largest ID in each group."""
    return stages.drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return stages.drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders, leaving documents without secrets unchanged."""
    return stages.redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2048 tokens."""
    return stages.plan_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (final_name, final_stage) = STAGES
    with temporary_folder(spark, "corpus") as temp_dir:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, temp_dir)
        return materialize(final_stage(spark, docs, sf_dir), final_name)
