"""Impute, scale and encode columns as numeric features, using statistics from the training rows only.

MLlib's stages impute approximate medians and scale by the sample standard deviation. This module uses exact
medians and the population standard deviation, and fits the encoders for all folds in the same passes.
Features are dense, as tree and distance-based models require; see :mod:`foresift.ml.categories` for sparse ones.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from foresift.functions.arrays import double_array, constant, double_sql
from foresift.operators.distributions import MEDIAN, Distribution
from foresift.operators.reshape import collect_categories
from foresift.runtime import materialize, small_table

ALL_ROWS = 0


@dataclass(frozen=True)
class NumericFeature:
    """A feature computed as ``(x - centre) / scale``, or 0 if ``scale`` is 0.

    ``x`` is the column with nulls replaced by ``fill``, or a 0/1 missing indicator if ``fill`` is ``None``.
    """

    column: str
    fill: float | None
    centre: float = 0.0
    scale: float = 1.0

    @property
    def names(self) -> list[str]:
        return [f"{self.column}_missing" if self.fill is None else self.column]

    @property
    def sql(self) -> str:
        column = f"`{self.column}`"
        value = (
            f"double({column} IS NULL)"
            if self.fill is None
            else f"coalesce({column}, {double_sql(self.fill)})"
        )
        if (self.centre, self.scale) == (0, 1):
            return value
        return (
            f"({value} - {double_sql(self.centre)}) / {double_sql(self.scale)}"
            if self.scale
            else "0D"
        )


@dataclass(frozen=True)
class CategoricalFeature:
    """A one-hot encoded string column. Nulls are replaced by ``fill``; unseen values encode as all zeros."""

    column: str
    values: Sequence[str]
    fill: str | None = None

    @property
    def names(self) -> list[str]:
        return [f"{self.column}={value}" for value in self.values]

    @property
    def filled(self) -> Column:
        return F.coalesce(F.col(self.column), F.lit(self.fill))

    @property
    def known(self) -> Column:
        return constant(list(self.values), "array<string>")


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted fill values, scales and vocabularies. Features are sorted by name."""

    numbers: Sequence[NumericFeature]
    categories: Sequence[CategoricalFeature] = ()

    @property
    def _blocks(self) -> list[NumericFeature | CategoricalFeature]:
        return sorted(
            (block for block in (*self.numbers, *self.categories) if block.names),
            key=lambda b: b.names[0],
        )

    @property
    def names(self) -> list[str]:
        return [name for block in self._blocks for name in block.names]

    def array(self) -> Column:
        """Assemble all features into a single ``array<double>`` column."""
        arrays = []
        for is_numeric, blocks in groupby(
            self._blocks, lambda block: isinstance(block, NumericFeature)
        ):
            arrays += (
                [double_array(block.sql for block in blocks)]
                if is_numeric
                else map(_one_hot_encode, blocks)
            )
        return F.concat(double_array([]), *arrays)

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of :meth:`array` and ``weights``. All features must be numeric."""
        terms = (
            f"{double_sql(weight)} * {block.sql}"
            for weight, block in zip(weights, self._blocks, strict=True)
        )
        return F.expr(" + ".join(["0D", *terms]))

    def long_form(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot the numeric features into rows of ``id_cols``, ``feature`` and ``feature_value``."""
        names = constant(
            [feature.names[0] for feature in self.numbers], "array<string>"
        )
        values = double_array(feature.sql for feature in self.numbers)
        return df.select(
            *id_cols,
            F.inline(F.arrays_zip(names, values)).alias("feature", "feature_value"),
        )

    def for_trees(self, vocabulary: dict[str, list[str]]) -> FeatureEncoder:
        """Return an encoder for tree models, with the same numeric fill values and no scaling.

        Each column in ``vocabulary`` is one-hot encoded and gets a missing indicator.
        """
        imputed = [
            NumericFeature(feature.column, feature.fill)
            for feature in self.numbers
            if feature.fill is not None
        ]
        indicators = [NumericFeature(column, None) for column in vocabulary]
        return FeatureEncoder(
            imputed + indicators,
            [
                CategoricalFeature(column, values)
                for column, values in vocabulary.items()
            ],
        )

    def for_intercept(self) -> FeatureEncoder:
        """Return a copy with the same scales that centres values on their median and indicators on their mode.

        A linear model's intercept absorbs the shift, and the resulting zeros allow sparse storage.
        """
        centred = [
            replace(
                feature,
                centre=round(feature.centre) if feature.fill is None else feature.fill,
            )
            for feature in self.numbers
        ]
        return replace(self, numbers=centred)

    def only(self, columns: Sequence[str]) -> FeatureEncoder:
        """Return an encoder restricted to the features derived from ``columns``."""
        selected_cols = set(columns)
        return replace(
            self,
            numbers=[
                feature for feature in self.numbers if feature.column in selected_cols
            ],
            categories=[
                feature
                for feature in self.categories
                if feature.column in selected_cols
            ],
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, in vector order, with its source column, fill value, centre and scale."""
        rows = []
        for block in self._blocks:
            if isinstance(block, NumericFeature):
                rows.append(
                    (
                        block.names[0],
                        block.column,
                        block.fill,
                        None,
                        block.centre,
                        block.scale,
                    )
                )
            else:
                rows += [
                    (name, block.column, None, block.fill, 0.0, 1.0)
                    for name in block.names
                ]
        schema = "feature string, source string, fill_number double, fill_text string, centre double, scale double"
        return small_table(
            spark,
            ((index, *row) for index, row in enumerate(rows)),
            f"feature_no int, {schema}",
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FeatureEncoder:
        state = json.loads(text)
        return cls(
            [NumericFeature(**fields) for fields in state["numbers"]],
            [CategoricalFeature(**fields) for fields in state["categories"]],
        )


def _one_hot_encode(category: CategoricalFeature) -> Column:
    return F.transform(
        category.known, lambda value: value.eqNullSafe(category.filled).cast("double")
    )


@dataclass(frozen=True)
class Preprocessor:
    """Fits encoders that impute numeric columns with the median and categorical columns with the mode.

    ``standardize`` centres and scales the numeric features. ``flag_missing`` adds a missing indicator for each
    numeric column with nulls in the training data. A numeric column with no non-null training values is filled
    with 0, or dropped if ``drop_empty`` is set.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    standardize: bool = False
    flag_missing: bool = False
    drop_empty: bool = False

    def fit(self, train_df: DataFrame) -> FeatureEncoder:
        """Fit an encoder on the training rows."""
        return self._fit_sets(train_df, [ALL_ROWS], F.lit(-1))[ALL_ROWS]

    def fit_folds(self, df: DataFrame, num_folds: int) -> dict[int, FeatureEncoder]:
        """Fit an encoder for each 1-based ``fold`` on the other folds, plus one on all rows keyed by ``ALL_ROWS``."""
        return self._fit_sets(df, list(range(num_folds + 1)), F.col("fold"))

    def _fit_sets(
        self, df: DataFrame, set_ids: list[int], fold_col: Column
    ) -> dict[int, FeatureEncoder]:
        def count_values(values: Column) -> DataFrame:
            """Count values per training set, pre-aggregating by fold so that only the counts are replicated."""
            long_df = df.select(
                fold_col.alias("fold"), F.posexplode(values).alias("column", "value")
            )
            fold_counts_df = long_df.groupBy("fold", "column", "value").agg(
                F.count("*").alias("copies")
            )
            replicated_df = fold_counts_df.withColumn(
                "set", F.explode(F.lit(set_ids))
            ).filter("set != fold")
            if len(set_ids) == 1:
                return replicated_df.select("set", "column", "value", "copies")
            return replicated_df.groupBy("set", "column", "value").agg(
                F.sum("copies").alias("copies")
            )

        stats = _compute_numeric_stats(
            count_values(double_array(f"`{name}`" for name in self.numeric))
        )
        frequencies = defaultdict(dict)
        if self.categorical:
            counts_df = count_values(F.array(*self.categorical)).dropna()
            for row in collect_categories(
                counts_df, len(set_ids) * len(self.categorical)
            ):
                frequencies[row.set, row.column][row.value] = row.copies
        return {
            set_id: FeatureEncoder(
                [
                    feature
                    for i, name in enumerate(self.numeric)
                    for feature in self._numbers(name, stats.get((set_id, i)))
                ],
                [
                    _fit_categorical_feature(name, frequencies[set_id, i])
                    for i, name in enumerate(self.categorical)
                ],
            )
            for set_id in set_ids
        }

    def _numbers(self, column: str, stats: Row | None) -> list[NumericFeature]:
        """Build a numeric column's features from the statistics of its non-null values."""
        if stats is None or not stats.filled:
            return (
                []
                if self.drop_empty
                else [NumericFeature(column, 0.0, scale=float(not self.standardize))]
            )
        null_rate = stats.missing / (stats.missing + stats.filled)
        feature = NumericFeature(column, stats.median)
        indicator = NumericFeature(column, None)
        if self.standardize:
            # Imputed values equal the median, so they contribute nothing to the moments about it.
            moment1, moment2 = (
                moment * (1 - null_rate) for moment in (stats.shift, stats.square)
            )
            feature = replace(
                feature,
                centre=stats.median + moment1,
                scale=math.sqrt(max(moment2 - moment1 * moment1, 0)),
            )
            indicator = replace(
                indicator,
                centre=null_rate,
                scale=math.sqrt(null_rate * (1 - null_rate)),
            )
        return (
            [feature, indicator] if self.flag_missing and stats.missing else [feature]
        )


def _fit_categorical_feature(
    column: str, frequencies: dict[str, int]
) -> CategoricalFeature:
    values = sorted(frequencies)
    return CategoricalFeature(
        column, values, max(values, key=frequencies.get, default=None)
    )


def _compute_numeric_stats(counts_df: DataFrame) -> dict[tuple[int, int], Row]:
    """Compute counts, the median and the first two moments about the median per training set and column."""
    counts_df = materialize(counts_df)
    keys = ["set", "column"]
    medians_df = (
        Distribution(counts_df.filter("value IS NOT NULL"), keys)
        .quantiles(MEDIAN)
        .select(*keys, "median")
    )
    non_null_count_sql = "sum(IF(value IS NULL, 0, copies))"
    # Safe to broadcast: there is one median per set and column, regardless of the row count.
    stats_df = (
        counts_df.join(F.broadcast(medians_df), keys)
        .groupBy(*keys, "median")
        .agg(
            F.expr(f"{non_null_count_sql} AS filled"),
            F.expr(f"sum(copies) - {non_null_count_sql} AS missing"),
            F.expr(f"sum(copies * (value - median)) / {non_null_count_sql} AS shift"),
            F.expr(
                f"sum(copies * pow(value - median, 2)) / {non_null_count_sql} AS square"
            ),
        )
    )
    return {(row.set, row.column): row for row in stats_df.collect()}
