"""Pipeline from raw documents to packed training sequences: clean, deduplicate, redact, pack.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet on shared storage,
so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foresift.llm.corpus import load_documents
from foresift.llm.exact_dedup import ExactDeduplicator
from foresift.llm.jaccard_join import JaccardJoin
from foresift.llm.quality_rules import QualityRules
from foresift.llm.queries import load_scanner, pack_documents
from foresift.runtime import materialize_columns

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are null, short, repetitive or mostly boilerplate."""
    return QualityRules().apply(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id. Null is treated as empty."""
    return ExactDeduplicator(docs).apply()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Texts with no words never match and are retained.
    """
    return JaccardJoin(docs).apply()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials. No rows are dropped, and null text stays null."""
    return load_scanner(spark, sf_dir).apply(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Null text yields only the EOS id."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder and return the packed chunks."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir), name)
    return docs
