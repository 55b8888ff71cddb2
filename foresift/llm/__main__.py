"""Apply one corpus operator to the documents in a data folder: ``python -m foresift.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foresift.llm import queries
from foresift.llm.corpus import load_documents
from foresift.llm.packing import pack_sequences
from foresift.llm.sharding import assign_shards, write_shards
from foresift.llm.token_files import write_token_files
from foresift.llm.tokenizing import resolve_vocabulary_path
from foresift.session import build_session
from foresift.sources.filesystem import require_path_absent

_QUERIES = {
    "languages": queries.document_languages,
    "quality-rules": queries.quality_verdicts,
    "quality-scores": queries.quality_scores,
    "secrets": queries.document_secrets,
    "exact-duplicates": queries.exact_duplicate_groups,
    "near-duplicates": queries.near_duplicate_components,
    "sentence-pieces": queries.sentence_piece_ids,
}


def _write_sequences(spark: SparkSession, folder: str, out: str) -> None:
    """Pack whole documents into padded sequences of 2,048 token ids."""
    pack_sequences(
        load_documents(spark, folder), resolve_vocabulary_path(queries.WORD_VOCABULARY)
    ).write.parquet(out)


def _write_token_files(spark: SparkSession, folder: str, out: str) -> None:
    """Write the token ids of all documents as bit-packed files."""
    write_token_files(
        load_documents(spark, folder),
        out,
        resolve_vocabulary_path(queries.WORD_VOCABULARY),
    )


def _write_shards(spark: SparkSession, folder: str, out: str) -> None:
    """Write the documents as 16 shards, stratified by source."""
    write_shards(assign_shards(load_documents(spark, folder), queries.SHARDS), out)


_WRITERS = {
    "sequences": _write_sequences,
    "token-files": _write_token_files,
    "shards": _write_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command."""
    parser = argparse.ArgumentParser(
        prog="foresift.llm",
        description="Prepare documents for language-model training.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in (_QUERIES | _WRITERS).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("data", help="folder with the documents table")
        subparser.add_argument("out", help="new folder to write to")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    require_path_absent(spark, args.out)
    if args.command in _WRITERS:
        _WRITERS[args.command](spark, args.data, args.out)
    else:
        _QUERIES[args.command](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
