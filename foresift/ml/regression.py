"""Polynomial regression with optional ridge or lasso regularization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.arrays import double_array, double_sql
from foresift.ml.components import Scaler, fit_scaler
from foresift.operators.reshape import stack
from foresift.runtime import materialize, small_table


@dataclass(frozen=True)
class ElasticNetPenalty:
    """Weights of the L1 (``absolute``) and L2 (``squared``) penalties added to half the mean squared error."""

    absolute: float = 0.0
    squared: float = 0.0


def _monomials(width: int, degree: int) -> list[tuple[int, ...]]:
    return [
        term
        for power in range(1, degree + 1)
        for term in combinations_with_replacement(range(width), power)
    ]


def _polynomial_terms_sql(
    inputs: Sequence[str], scaler: Scaler, degree: int
) -> list[str]:
    """Return a SQL expression for each polynomial term of the standardized inputs."""
    scaled = [
        f"(`{name}` - {double_sql(mean)}) * {double_sql(scale)}"
        for name, (mean, scale) in zip(inputs, scaler.steps)
    ]
    return [
        " * ".join(scaled[index] for index in term)
        for term in _monomials(len(inputs), degree)
    ]


@dataclass(frozen=True)
class PolynomialModels:
    """Models sharing one polynomial expansion of standardized inputs, each stored as (intercept, coefficients)."""

    inputs: Sequence[str]
    outcome: str
    degree: int
    scaler: Scaler
    fits: Mapping[str, tuple[float | None, Sequence[float]]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        inputs: Sequence[str],
        label_col: str,
        degree: int,
        penalties: Mapping[str, ElasticNetPenalty],
    ) -> PolynomialModels:
        """Fit one model per penalty, each using a single pass to aggregate the normal equations."""
        inputs_df = train_df.select(
            double_array(f"`{name}`" for name in inputs).alias("inputs")
        )
        scaler = fit_scaler(inputs_df, "inputs", len(inputs))
        features = array_to_vector(
            double_array(_polynomial_terms_sql(inputs, scaler, degree))
        ).alias("features")
        features_df = materialize(
            train_df.select(features, F.col(label_col).alias("label"))
        )
        label_mean, label_stddev = features_df.agg(
            F.avg("label"), F.stddev_pop("label")
        ).first()

        def solve(penalty: ElasticNetPenalty) -> tuple[float | None, Sequence[float]]:
            if not label_stddev:
                return label_mean, [0.0] * len(_monomials(len(inputs), degree))
            # MLlib halves its L2 penalty and divides it by the label's standard deviation.
            reg_param = penalty.absolute + 2 * penalty.squared * label_stddev
            model = LinearRegression(
                regParam=reg_param,
                elasticNetParam=penalty.absolute / reg_param if reg_param else 0.0,
                standardization=False,
                solver="normal",
                maxIter=10_000,
                tol=1e-14,
            ).fit(features_df)
            return model.intercept, model.coefficients.toArray().tolist()

        return cls(
            inputs,
            label_col,
            degree,
            scaler,
            {name: solve(penalty) for name, penalty in penalties.items()},
        )

    def residuals(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``model``, with its ``prediction`` and ``residual``."""
        terms = _polynomial_terms_sql(self.inputs, self.scaler, self.degree)

        def predict(intercept: float | None, weights: Sequence[float]) -> Column:
            return F.lit(intercept) + F.expr(
                " + ".join(
                    f"{double_sql(w)} * {term}" for w, term in zip(weights, terms)
                )
            )

        predictions = {name: predict(*fit) for name, fit in self.fits.items()}
        predictions_df = df.select("*", stack(predictions, "model", "prediction"))
        return predictions_df.withColumn(
            "residual", F.col(self.outcome) - F.col("prediction")
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one coefficient row per ``model`` and ``term``, including the intercept."""
        terms = [
            "*".join(self.inputs[index] for index in term)
            for term in _monomials(len(self.inputs), self.degree)
        ]
        rows = (
            (name, term, value)
            for name, (intercept, weights) in self.fits.items()
            for term, value in zip(["intercept", *terms], [intercept, *weights])
        )
        return small_table(spark, rows, "model string, term string, coefficient double")


def regression_metrics(residual: Column, label: Column) -> dict[str, Column]:
    """Return ``rmse``, ``mae`` and ``r2`` aggregate expressions over the rows where both arguments are non-null."""
    mse = F.avg(residual * residual)
    return {
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(residual)),
        "r2": 1 - F.try_divide(mse, F.var_pop(label)),
    }
