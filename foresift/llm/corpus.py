"""Corpus table schemas and shared expressions for word splitting, whitespace normalization and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.sources.filesystem import get_size_bytes
from foresift.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int"})

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_MIN_SPLIT_BYTES = 4 << 20


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents table, repartitioning across all cores if it is too small for Spark to split."""
    docs = DOCUMENTS.load(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, DOCUMENTS.find(spark, folder))
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism, F.xxhash64("doc_id")) if is_small else docs


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key(*content: Column) -> Column:
    """Build a non-null join key that hashes ``content`` to distinguish rows with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(*content).alias("content")).alias("key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Unpack the :func:`pack_row` struct with a new ``text``, updating ``n_chars`` (if present) for changed rows."""
    row = F.col("row").withField("text", F.col("new"))
    if "n_chars" in packed.schema["row"].dataType.names:
        old_len = F.col("row.n_chars")
        new_len = F.length("new").cast(
            packed.schema["row"].dataType["n_chars"].dataType
        )
        row = row.withField(
            "n_chars",
            F.when(F.col("new").eqNullSafe(F.col("row.text")), old_len).otherwise(
                new_len
            ),
        )
    return (
        packed.select("row", text.alias("new")).select(row.alias("row")).select("row.*")
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
