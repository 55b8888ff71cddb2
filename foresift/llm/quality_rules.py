"""Rule-based quality filtering: per-document text metrics and removal of boilerplate lines repeated within a host.

Uses only built-in Spark functions. Corpus-wide counts shuffle line hashes instead of text and use map-side partial
aggregation, so neither a very large host nor a line present in every document causes task skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.arrays import let
from foresift.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    row_key,
    normalize_whitespace,
    pack_row,
    text_or_empty,
    unpack_with_text,
    words,
)
from foresift.operators.joins import join_balanced
from foresift.runtime import materialize, materialize_columns

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


def normalize_line(line: Column) -> Column:
    """Lowercase a line, collapse whitespace and replace numbers with 0, so matching ignores dates and counters."""
    return F.trim(normalize_whitespace(F.regexp_replace(F.lower(line), "[0-9]+", "0")))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Trigrams are compared by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        ngram = (F.get(tokens, start + offset) for offset in range(_NGRAM_SIZE))
        return F.struct(F.xxhash64(*ngram).alias("hash"), start.alias("at"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        spans = F.transform(
            F.filter(ngrams, is_duplicate),
            lambda ngram: F.sequence(ngram["at"], ngram["at"] + (_NGRAM_SIZE - 1)),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(tokens) - _NGRAM_SIZE), hash_ngram)
    )
    return F.when(
        F.size(tokens) > _NGRAM_SIZE, let(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def text_metrics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""

    def compute_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": count_repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(words(text), compute_metrics)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for cleaning and filtering documents.

    A document fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them are in repeated trigrams. A line is boilerplate for a ``host`` if its document frequency within that host
    exceeds both ``max_line_documents`` (a count) and ``max_line_share`` (a fraction). Exact duplicates count as one
    document, so they are left for deduplication instead of being stripped as boilerplate. A document is flagged as
    ``depleted`` and rejected if boilerplate makes up more than ``max_removed_percent`` of its words. Lines and
    documents exactly at a threshold are kept.

    Null text has no words and fails. Rows with a null host are grouped as a single host.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_share: float = 0.005
    max_removed_percent: int = 50

    def _key(self) -> Column:
        return row_key(F.col(self.host), text_or_empty())

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return one row of hashes per non-blank line."""
        keyed_docs = docs.select(
            self._key(),
            F.xxhash64(self.host).alias("host"),
            F.split(text_or_empty(), "\n").alias("lines"),
        )
        lines = keyed_docs.select(
            "key", "host", F.posexplode_outer("lines").alias("number", "raw")
        )
        normalized = lines.select(
            "key",
            "host",
            "number",
            F.explode(F.array(normalize_line(F.col("raw")))).alias("normal"),
        )
        n_spaces = F.octet_length("normal") - F.octet_length(
            F.replace("normal", F.lit(" "))
        )
        return normalized.filter(F.col("normal") != "").select(
            "key",
            "host",
            "number",
            F.xxhash64("host", "normal").alias("line"),
            (n_spaces + 1).alias("n_words"),
        )

    def boilerplate(self, docs: DataFrame) -> DataFrame:
        """Return ``removed_lines`` (0-based indices) and ``n_removed_words`` for each row ``key`` with boilerplate."""
        lines = materialize_columns(self._lines(docs), "lines")
        doc_count = F.count_distinct("key.content")
        host_sizes = materialize(
            lines.groupBy("host").agg(doc_count.alias("host_documents"))
        )
        line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
        repeated_lines = materialize(
            line_counts.filter(F.col("documents") > self.max_line_documents)
        )
        frequent_lines = join_balanced(repeated_lines, host_sizes, ["host"]).filter(
            F.col("documents") > self.max_line_share * F.col("host_documents")
        )
        matched_lines = join_balanced(
            lines, materialize(frequent_lines.select("line")), ["line"], "left_semi"
        )
        removed = matched_lines.groupBy("key").agg(
            F.collect_set(F.struct("number", "n_words")).alias("lines")
        )
        n_removed_words = F.aggregate(
            "lines.n_words", F.lit(0).cast("bigint"), lambda acc, count: acc + count
        )
        return materialize(
            removed.select(
                "key",
                F.sort_array("lines.number").alias("removed_lines"),
                n_removed_words.alias("n_removed_words"),
            )
        )

    def _judge(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        # Emit the metrics from a generator so they are computed once and not re-evaluated in a downstream filter.
        metrics = docs.select(
            passthrough_col,
            self._key(),
            F.inline(F.array(text_metrics(text_or_empty()))),
        )
        joined = join_balanced(metrics, self.boilerplate(docs), ["key"], "left").drop(
            "key"
        )
        n_words = F.col("n_words")
        n_removed = F.coalesce("n_removed_words", F.lit(0))
        base_failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        exceeds_removal_limit = 100 * n_removed > self.max_removed_percent * n_words
        return joined.select(
            *(name for name in metrics.columns if name != "key"),
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_removal_limit).alias("kept"),
            exceeds_removal_limit.alias("depleted"),
            n_removed.alias("n_removed_words"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
                "removed_lines"
            ),
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, :func:`text_metrics`, ``base_failed``, ``kept`` and boilerplate details."""
        return self._judge(docs, doc_id())

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the rules, with boilerplate lines removed. All other text is unchanged."""
        text = F.col("row.text")
        removed_indices = F.col("removed_lines")

        def remove_boilerplate(lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
            )
            return F.concat_ws(
                "\n", F.transform(retained_indices, lambda index: F.get(lines, index))
            )

        cleaned_text = F.when(
            F.size(removed_indices) > 0, let(F.split(text, "\n"), remove_boilerplate)
        ).otherwise(text)
        return unpack_with_text(
            self._judge(docs, pack_row()).filter("kept"), cleaned_text
        )
