"""Exact ranking and classification metrics, computed per group.

Ranking metrics are computed from counts per distinct score, so the order of tied rows does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresift.functions.numeric import divide_or_zero
from foresift.operators.joins import join_group_aggregates
from foresift.operators.ordering import with_running_sums, with_row_number
from foresift.operators.reshape import distinct_values
from foresift.runtime import materialize


def threshold_counts(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count positive (1) and negative (0) labels per group and distinct score (``threshold``).

    ``hits`` and ``misses`` are the counts at that score, ``true_positives`` and ``false_positives`` the counts at or
    above it, and ``positives`` and ``negatives`` the group totals. Rows with a missing label or score are dropped.
    """
    score_counts = (
        df.dropna(subset=[label_col, score_col])
        .groupBy(*by, F.col(score_col).alias("threshold"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("hits"),
            F.count_if(F.col(label_col) != 1).alias("misses"),
        )
    )
    positive_count = F.col("hits")
    negative_count = F.col("misses")
    return with_running_sums(
        materialize(score_counts),
        by,
        [F.negative("threshold")],
        sums={"true_positives": positive_count, "false_positives": negative_count},
        totals={"positives": positive_count, "negatives": negative_count},
    )


def _aggregate_ranking_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    precision = F.expr("true_positives / (true_positives + false_positives)")
    concordant_pairs = F.expr("misses * (true_positives - hits / 2)")
    return counts.groupBy(*by).agg(
        F.expr("sum(hits + misses) AS row_count"),
        F.sum("hits").alias("positives"),
        divide_or_zero(F.sum(F.col("hits") * precision), F.sum("hits")).alias(
            "average_precision"
        ),
        F.try_divide(
            F.sum(concordant_pairs), F.sum("hits").cast("double") * F.sum("misses")
        ).alias("roc_auc"),
    )


def ranking_metrics(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, ``positives``, ``average_precision`` and ``roc_auc`` for each group.

    Average precision is 0 if there are no positives. ROC AUC gives ties half credit and is null if a class is absent.
    """
    return _aggregate_ranking_metrics(
        threshold_counts(df, label_col, score_col, by), by
    )


def threshold_curves(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return every point on each group's ROC and precision-recall curves, along with the group's ``roc_auc``."""
    counts = materialize(threshold_counts(df, label_col, score_col, by))
    auc_df = _aggregate_ranking_metrics(counts, by).select(*by, "roc_auc")
    predicted_positives = F.col("true_positives") + F.col("false_positives")
    return join_group_aggregates(counts, auc_df, by).select(
        *by,
        "threshold",
        "true_positives",
        "false_positives",
        divide_or_zero("true_positives", "positives").alias("true_positive_rate"),
        divide_or_zero("false_positives", "negatives").alias("false_positive_rate"),
        divide_or_zero("true_positives", predicted_positives).alias("precision_rate"),
        f1_score(
            F.col("true_positives"), predicted_positives, F.col("positives")
        ).alias("f1"),
        "roc_auc",
    )


def f1_score(
    true_positives: Column, predicted_positives: Column, actual_positives: Column
) -> Column:
    """Compute the harmonic mean of precision and recall from a class's true, predicted and actual positive counts."""
    return divide_or_zero(2 * true_positives, predicted_positives + actual_positives)


def accuracy(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate for the fraction of correct predictions. A null prediction for a known label is incorrect."""
    return F.avg(F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int"))


def _count_outcomes(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str]
) -> DataFrame:
    outcomes = df.select(
        *by, F.col(label_col).alias("actual"), F.col(prediction_col).alias("predicted")
    )
    valid_outcomes = outcomes.dropna(subset=["actual", "predicted"])
    return valid_outcomes.groupBy(*outcomes.columns).agg(
        F.count("*").alias("row_count")
    )


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and its ``row_share`` of the actual class per group and class pair, including zero counts."""
    counts = materialize(_count_outcomes(df, label_col, prediction_col, by))
    observed = counts.select(
        *by, F.explode(F.array("actual", "predicted")).alias("actual")
    ).distinct()
    classes = F.lit(distinct_values(observed, "actual")).cast(
        f"array<{dict(observed.dtypes)['actual']}>"
    )
    zeros = observed.select(
        "*", F.explode(classes).alias("predicted"), F.lit(0).alias("row_count")
    )
    cells = (
        counts.unionByName(zeros)
        .groupBy(*by, "actual", "predicted")
        .agg(F.sum("row_count").alias("row_count"))
    )
    class_total = F.sum("row_count").over(Window.partitionBy(*by, "actual"))
    return cells.withColumn("row_share", divide_or_zero("row_count", class_total))


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-class support, precision, recall and F1, their averages, and the accuracy for each group.

    ``kind`` is ``class`` or ``average``; the averages are named ``macro`` and ``weighted`` (by support).
    """
    class_counts = _count_outcomes(df, label_col, prediction_col, by).selectExpr(
        *by,
        "stack(2, string(actual), row_count, 0L, IF(actual = predicted, row_count, 0L),"
        " string(predicted), 0L, row_count, 0L) AS (class_name, support, called, correct)",
    )
    support = F.sum("support")
    predicted = F.sum("called")
    correct = F.sum("correct")
    metrics = {
        "precision_rate": divide_or_zero(correct, predicted),
        "recall_rate": divide_or_zero(correct, support),
        "f1": f1_score(correct, predicted, support),
    }
    class_metrics = class_counts.groupBy(*by, "class_name").agg(
        support.alias("support"),
        correct.alias("correct"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    # Expand each class into three weighted rows: one for the class itself and one for each average.
    weighted_metrics = class_metrics.selectExpr(
        *by,
        "support",
        "correct",
        *metrics,
        "stack(3, 'class', class_name, 1L, 'average', 'macro', 1L, 'average', 'weighted', support)"
        " AS (kind, class_name, weight)",
    )
    report = weighted_metrics.groupBy(*by, "kind", "class_name").agg(
        support.alias("support"),
        correct.alias("correct"),
        *(F.expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in metrics),
    )
    kind_window = Window.partitionBy(*by, "kind")
    return report.withColumn(
        "accuracy", correct.over(kind_window) / support.over(kind_window)
    ).drop("correct")


def find_misclassified(
    df: DataFrame, label_col: str, prediction_col: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the misclassified rows, with a 1-based row number (``place``) ordered by ``key`` within each group."""
    return with_row_number(
        df.filter(F.col(label_col) != F.col(prediction_col)), by, [key], "place"
    )
