"""Dimensionality reduction (PCA) and k-means clustering of digit images."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foresift.functions.arrays import dominant
from foresift.ml.clustering import kmeans_elbow
from foresift.ml.components import PrincipalComponents
from foresift.ml.learners import LogisticLearner
from foresift.ml.validation import fit_and_score
from foresift.operators.joins import join_group_aggregates
from foresift.operators.metrics import accuracy
from foresift.operators.reshape import union_all
from foresift.operators.splits import assign_stratified_folds
from foresift.plans.digits.recognition import DIGITS, PIXELS, as_examples
from foresift.plans.job import Job, output
from foresift.runtime import run_concurrently, materialize
from foresift.sources.tables import DIGIT_IMAGES

EXPLAINED_VARIANCE_TARGET = 0.95
CLUSTER_COUNTS = range(2, 13)

_NUM_FOLDS = 7


def _score_fold(folded: DataFrame, fold: int) -> DataFrame:
    """Score one fold with all three classifiers, fitting the scaler and PCA on the remaining folds."""
    is_test = F.col("fold") == fold
    pca = PrincipalComponents.fit(folded.filter(~is_test), "vector", PIXELS)
    model_dims = {
        "full": PIXELS,
        "pca_95": pca.count_for(EXPLAINED_VARIANCE_TARGET),
        "pca_2": 2,
    }

    def score_model(model: str) -> DataFrame:
        vector = (
            pca.scaler.apply("vector")
            if model == "full"
            else pca.project("vector", model_dims[model])
        )
        df = folded.withColumns(
            {"vector": vector, "components": F.lit(model_dims[model])}
        )
        return fit_and_score(
            df.filter(~is_test),
            df.filter(is_test),
            {model: LogisticLearner()},
            DIGITS,
            _NUM_FOLDS,
        )

    return union_all(run_concurrently(folded.sparkSession, score_model, model_dims))


@dataclass
class DigitStructure(Job):
    """Run PCA and k-means on all images. Labels are used only to annotate and evaluate the results."""

    inputs = (DIGIT_IMAGES,)
    images: DataFrame

    @output
    def variance_profile(self) -> DataFrame:
        """Explained variance per component of the standardized pixels, and the loss from truncating there."""
        profile = self._components.variance_profile(
            self.spark, EXPLAINED_VARIANCE_TARGET
        )
        return profile.withColumnRenamed("needed", "needed_for_95")

    @output
    def loadings(self) -> DataFrame:
        """Pixel loadings on the first two principal components."""
        return self._components.loadings(self.spark, 2).withColumnRenamed(
            "position", "pixel_no"
        )

    @output
    def projection(self) -> DataFrame:
        """2D PCA projections of each image's raw and standardized pixels, with the centroid of its label."""
        variants = {
            "raw": self._components.without_scaling(),
            "standard": self._components,
        }
        wide_df = self.images.withColumns(
            {name: pca.project("pixels", 2) for name, pca in variants.items()}
        )
        long_df = wide_df.unpivot(
            ["image_id", "label"], list(variants), "scaling", "point"
        )
        points = materialize(
            long_df.selectExpr(
                "scaling", "image_id", "label", "point[0] AS pc1", "point[1] AS pc2"
            )
        )
        keys = ["scaling", "label"]
        centroids = points.groupBy(keys).agg(
            F.avg("pc1").alias("centre_pc1"), F.avg("pc2").alias("centre_pc2")
        )
        return join_group_aggregates(points, centroids, keys)

    @output
    def classifier_comparison(self) -> DataFrame:
        """Cross-validated logistic regression accuracy on all pixels, 95%-variance PCA and two-component PCA."""
        folded = materialize(
            assign_stratified_folds(as_examples(self.images), "id", "label", _NUM_FOLDS)
        )
        scored = union_all(
            run_concurrently(
                folded.sparkSession,
                partial(_score_fold, folded),
                range(1, _NUM_FOLDS + 1),
            )
        )
        metrics = (
            scored.withColumn("predicted", dominant(F.col("chances")))
            .groupBy("model", "fold", "components")
            .agg(
                F.count("*").alias("test_rows"),
                accuracy("label", "predicted").alias("accuracy"),
            )
        )
        aggregates = {
            "accuracy_mean": F.avg("accuracy"),
            "accuracy_std": F.stddev_pop("accuracy"),
        }
        return metrics.withColumns(
            {
                name: agg.over(Window.partitionBy("model"))
                for name, agg in aggregates.items()
            }
        )

    @output
    def clusters(self) -> DataFrame:
        """K-means centroids and costs on the raw pixels for each value of k."""
        return kmeans_elbow(as_examples(self.images), CLUSTER_COUNTS).withColumnRenamed(
            "row_count", "image_count"
        )

    @cached_property
    def _components(self) -> PrincipalComponents:
        return PrincipalComponents.fit(self.images, "pixels", PIXELS)


def pca_variance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many principal components explain 95% of the pixel variance."""
    return DigitStructure.load(spark, data_dir).variance_profile


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixel loadings on the first two principal components."""
    return DigitStructure.load(spark, data_dir).loadings


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each image onto the first two principal components, with and without standardization."""
    return DigitStructure.load(spark, data_dir).projection


def pca_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifier accuracy on PCA features with accuracy on all pixels."""
    return DigitStructure.load(spark, data_dir).classifier_comparison


def digit_kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the images with k from 2 to 12 for elbow analysis."""
    return DigitStructure.load(spark, data_dir).clusters
