"""Queries that run each corpus operator with its production settings on the full tables in a data folder."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.llm.corpus import LABELS, in_fold, load_documents, text_or_empty
from foresift.llm.exact_dedup import ExactDeduplicator
from foresift.llm.jaccard_join import JaccardJoin
from foresift.llm.language import fit_profiles, identify_languages
from foresift.llm.packing import pack_sequences, unpack_pieces
from foresift.llm.pieces import SentencePieceTokenizer
from foresift.llm.quality_classifier import fit_quality_model, score_quality
from foresift.llm.quality_rules import QualityRules
from foresift.llm.secret_examples import generate_synthetic_findings
from foresift.llm.secret_scan import SecretScanner
from foresift.llm.token_files import read_token_files, write_token_files
from foresift.llm.tokenizing import resolve_vocabulary_path
from foresift.runtime import materialize_columns, new_scratch_path
from foresift.sources.tables import Table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Packing pieces of a quarter of the sequence length needs about a tenth as much padding as packing whole documents.
PIECE_TOKENS = 512
QUALITY_SCORE_THRESHOLD = 0.7
SHARDS = 16

REVIEWED_FINDINGS = Table(
    "secret_findings",
    {
        **dict.fromkeys(("value", "before", "after", "path"), "string"),
        "is_secret": "boolean",
    },
)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's position, token ids and checksum."""
    pieces = unpack_pieces(
        pack_sequences(
            docs, resolve_vocabulary_path(WORD_VOCABULARY), piece_tokens=PIECE_TOKENS
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def load_scanner(spark: SparkSession, folder: str) -> SecretScanner:
    """Fit a scanner on the synthetic findings plus the folder's reviewed ``secret_findings`` table, if present."""
    findings = generate_synthetic_findings(spark)
    if REVIEWED_FINDINGS.find(spark, folder):
        findings = findings.unionByName(REVIEWED_FINDINGS.load(spark, folder))
    return SecretScanner.fit(findings)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted on an 80% training split."""
    docs = load_documents(spark, folder)
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(load_documents(spark, folder)).drop("ids")


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    tokenizer = SentencePieceTokenizer(spark, resolve_vocabulary_path(PIECE_VOCABULARY))
    encoded = tokenizer.encode(load_documents(spark, folder), verify=True)
    n_tokens = F.coalesce(F.array_size("ids"), F.lit(0)).cast("bigint")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "round_trip", "ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, boilerplate counts and whether it passes the quality rules."""
    report = QualityRules().report(load_documents(spark, folder))
    return report.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("bigint")
    ).drop("removed_lines")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected credentials and redacted text."""
    return load_scanner(spark, folder).report(load_documents(spark, folder))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        load_documents(spark, folder), width=4, threshold=Fraction(85, 100)
    ).components()


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "token-files")
    write_token_files(
        load_documents(spark, folder),
        output_path,
        resolve_vocabulary_path(WORD_VOCABULARY),
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    report = ExactDeduplicator(load_documents(spark, folder)).report()
    return report.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours in the 75% training split."""
    docs = load_documents(spark, folder)
    held_out = in_fold(2, 4)
    scores = score_quality(
        docs, fit_quality_model(docs, LABELS.load(spark, folder).filter(~held_out))
    )
    predicted = (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
