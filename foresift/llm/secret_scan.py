"""Credential detection and redaction, using a random forest to filter out false positives from regex matching.

The forest is trained on labelled findings with MLlib and compiled to one SQL expression, so a scan is a single
pass of built-in functions over each row: no shuffle, no Python UDFs and no model on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.arrays import double_sql, let, running_totals
from foresift.llm.corpus import doc_id, pack_row, text_or_empty, unpack_with_text
from foresift.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    candidate_features,
)
from foresift.runtime import SEED, materialize

_TREE_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<vote>\S+)"
)


def _string_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _feature_array(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.array(F.right(before, context_chars), F.left(after, context_chars))
    return let(
        context,
        lambda ctx: F.array(*candidate_features(value, ctx[0], ctx[1], path).values()),
    )


def finding_features() -> Column:
    """Build the feature array from ``value``, ``before``, ``after`` and ``path``, treating null context as empty."""
    return _feature_array(
        F.col("value"), *map(_string_or_empty, ("before", "after", "path"))
    )


def fit_forest(
    findings: DataFrame,
    *,
    trees: int = 31,
    depth: int = 10,
    max_findings: int = 50_000,
    seed: int = SEED,
) -> RandomForestClassificationModel:
    """Fit a random forest on a seeded sample of at most ``max_findings`` findings labelled with ``is_secret``.

    Findings without a value or a label are ignored. Raises ``ValueError`` if either class is missing.
    """
    labelled = findings.filter(F.col("is_secret").isNotNull() & (F.col("value") != ""))
    sampling_key = F.xxhash64(
        F.lit(seed), "value", "before", "after", "path", "is_secret"
    )
    sample = labelled.orderBy(sampling_key).limit(max_findings)
    label = F.col("is_secret").cast("double").alias("label")
    training_data = materialize(
        sample.select(array_to_vector(finding_features()).alias("features"), label)
    )
    if tuple(training_data.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("The findings must hold both secrets and false alarms")
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="onethird",
        seed=seed,
    ).fit(training_data)


def forest_to_sql(forest: RandomForestClassificationModel, features_col: str) -> str:
    """Return a SQL expression for the fraction of trees that predict 1 for the array named by ``features_col``."""

    def compile_subtree(nodes: Iterator[re.Match]) -> str:
        node = next(nodes)
        if node["vote"]:
            return str(int(float(node["vote"])))
        condition = (
            f"{features_col}[{node['feature']}] <= {double_sql(float(node['limit']))}"
        )
        return f"IF({condition}, {compile_subtree(nodes)}, {compile_subtree(nodes)})"

    # toDebugString lists the trees in sequence, with each tree's nodes in pre-order.
    nodes = _TREE_NODE_PATTERN.finditer(forest.toDebugString)
    return f"({' + '.join(compile_subtree(nodes) for _ in range(forest.getNumTrees))}) / {forest.getNumTrees}"


@dataclass(frozen=True)
class SecretScanner:
    """Scores each candidate in a text and classifies those strictly above ``threshold`` as secrets.

    ``votes`` is a SQL expression over a feature array ``x``. ``path`` names the nullable column that holds the
    document's source. Null text has no candidates and stays null.
    """

    votes: str
    path: str = "source"
    threshold: float = 0.5
    mask: str = "[SECRET]"

    @classmethod
    def fit(cls, findings: DataFrame, **settings) -> Self:
        """Train a scanner on the labelled ``findings`` using the :func:`fit_forest` defaults."""
        return cls(forest_to_sql(fit_forest(findings), "x"), **settings)

    def _scan(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        """Split each text into candidate ``values`` and the surrounding ``gaps``, and add candidate ``scores``."""
        values, gaps = F.col("values"), F.col("gaps")
        texts = docs.select(
            passthrough_col, "text", _string_or_empty(self.path).alias("path")
        )
        # Emit the candidates from a generator so they are extracted once, regardless of downstream filters.
        with_candidates = texts.withColumn(
            "values",
            F.explode(
                F.array(
                    F.regexp_extract_all(text_or_empty(), F.lit(CANDIDATE_PATTERN), 0)
                )
            ),
        )
        with_gaps = with_candidates.withColumn(
            "gaps",
            F.explode(
                F.array(F.when(F.size(values) > 0, F.split("text", CANDIDATE_PATTERN)))
            ),
        )
        features = F.transform(
            values,
            lambda value, i: _feature_array(
                value, F.get(gaps, i), F.get(gaps, i + 1), F.col("path")
            ),
        )
        scores = F.expr(f"transform(features, x -> {self.votes})")
        return with_gaps.withColumn("features", features).withColumn("scores", scores)

    def _redacted(self) -> Column:
        masked_values = F.zip_with(
            "values",
            "scores",
            lambda value, score: F.when(score > self.threshold, self.mask).otherwise(
                value
            ),
        )
        redacted_text = F.concat_ws(
            "",
            F.zip_with(
                "gaps", masked_values, lambda gap, value: F.concat_ws("", gap, value)
            ),
        )
        return F.when(F.size("values") > 0, redacted_text).otherwise(F.col("text"))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_candidates``, ``n_secrets``, ``secrets`` and redacted ``text``.

        Each secret is a struct of ``start`` (0-based character offset in the original text), ``length`` and ``score``.
        """
        segment_lengths = F.zip_with(
            "gaps", "values", lambda gap, value: F.length(gap) + F.length(value)
        )

        def build_spans(end_offsets: Column) -> Column:
            return F.transform(
                "values",
                lambda value, i: F.struct(
                    (F.get(end_offsets, i) - F.length(value))
                    .cast("bigint")
                    .alias("start"),
                    F.length(value).cast("bigint").alias("length"),
                    F.get("scores", i).alias("score"),
                ),
            )

        secrets = F.filter(
            let(running_totals(segment_lengths), build_spans),
            lambda span: span["score"] > self.threshold,
        )
        return self._scan(docs, doc_id()).select(
            "doc_id",
            F.size("values").cast("bigint").alias("n_candidates"),
            F.size(F.filter("scores", lambda score: score > self.threshold))
            .cast("bigint")
            .alias("n_secrets"),
            secrets.alias("secrets"),
            self._redacted().alias("text"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return all rows with each secret replaced by ``mask``. All other text is unchanged."""
        return unpack_with_text(self._scan(docs, pack_row()), self._redacted())
