"""Logistic regression, decision trees, random forests and boosting with a common class-probability interface."""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import chain, zip_longest

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.arrays import double_array, array_sum, constant, double_sql
from foresift.limits import BOOSTING_ROWS, FOREST_LEAVES, FOREST_ROWS
from foresift.ml.boosting import BoosterConfig, train_boosters, log_odds_contributions
from foresift.ml.ensembles import (
    BoostedClassifier,
    BoostedRegressor,
    ForestClassifier,
    ForestRegressor,
)
from foresift.ml.forests import DistributedForest
from foresift.ml.histograms import Tree
from foresift.ml.subtrees import TreeGrower
from foresift.ml.training import TrainingSet
from foresift.operators.splits import uniform
from foresift.runtime import SEED, run_concurrently, small_table

# Above this learning rate, gradient steps overshoot instead of compensating for fewer trees.
_MAX_LEARNING_RATE = 0.3
# MLlib's depth limit. Trees normally run out of rows to split before reaching it.
MAX_TREE_DEPTH = 30
# Beyond this depth, caching each row's node IDs is cheaper than sending all trees to the executors on every pass.
_SHALLOW_TREE_DEPTH = 10
# Maximum histogram cells (nodes x bins) per boosted tree level in one pass. MLlib handles more in multiple passes.
_LEVEL_CELLS = 16_000_000
_LEAF_PATTERN = re.compile(r"Predict: (\S+)")


def _class_label(label: Column, num_classes: int) -> Column:
    return label.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )


def _contributions_to_probabilities(df: DataFrame, column: str) -> DataFrame:
    probability_df = df.withColumn(column, 1 / (1 + F.exp(-array_sum(column))))
    return probability_df.withColumn(column, F.array(1 - F.col(column), column))


class Classifier(ABC):
    """A fitted model that reads the vector column ``features``."""

    @abstractmethod
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of class probabilities."""

    @abstractmethod
    def importances(self) -> np.ndarray:
        """Return a tree model's feature importances as fractions of the total split gain."""

    @property
    def rounds(self) -> int | None:
        """The number of boosting rounds, or None if the model is not boosted."""
        return None

    def first(self, rounds: int) -> Classifier:
        """Return the model truncated to its first ``rounds`` boosting rounds."""
        return self


@dataclass(frozen=True)
class MLlibModel(Classifier):
    """Wrapper for an MLlib classifier, or an MLlib regressor trained on a 0/1 label."""

    model: Model

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        is_classifier = self.model.hasParam("probabilityCol")
        probs = (
            vector_to_array("probability")
            if is_classifier
            else F.expr("array(1 - prediction, prediction)")
        )
        return (
            self.model.transform(df)
            .withColumn(output_col, probs)
            .drop("rawPrediction", "probability", "prediction")
        )

    def importances(self) -> np.ndarray:
        return self.model.featureImportances.toArray()


@dataclass(frozen=True)
class BoostedModel(MLlibModel):
    """A binary booster that scores with its first ``trees`` trees. Feature importances still cover all trees."""

    trees: int

    @property
    def rounds(self) -> int:
        return self.trees

    def first(self, rounds: int) -> BoostedModel:
        return replace(self, trees=min(rounds, self.trees))

    def with_steps(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of per-tree log-odds contributions."""
        # The debug string lists each tree's leaves in MLlib's leaf index order.
        tree_dumps = zip(
            self.model.treeWeights[: self.trees],
            self.model.toDebugString.split("  Tree ")[1:],
        )
        leaf_values = [
            [2 * weight * float(leaf) for leaf in _LEAF_PATTERN.findall(tree)]
            for weight, tree in tree_dumps
        ]
        leaves_df = self.model.transform(df, {self.model.leafCol: "_leaves"})
        leaf_ids = F.slice(vector_to_array("_leaves"), 1, self.trees).cast("array<int>")
        contributions = F.zip_with(
            constant(leaf_values, "array<array<double>>"),
            leaf_ids,
            lambda arr, i: F.get(arr, i),
        )
        return leaves_df.select(*df.columns, contributions.alias(output_col))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.trees == self.model.getNumTrees:
            return super().score(df, output_col)
        return _contributions_to_probabilities(
            self.with_steps(df, output_col), output_col
        )


@dataclass(frozen=True)
class DistributedBoostedModel(Classifier):
    """Like :class:`BoostedModel`, for a large training set with ``width`` features. ``grown`` holds all fitted trees."""

    grown: Sequence[Tree]
    width: int
    trees: int

    @property
    def rounds(self) -> int:
        return self.trees

    def first(self, rounds: int) -> DistributedBoostedModel:
        return replace(self, trees=min(rounds, self.trees))

    def with_steps(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of per-tree log-odds contributions."""
        return df.withColumn(
            output_col, log_odds_contributions(self.grown[: self.trees])
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return _contributions_to_probabilities(
            self.with_steps(df, output_col), output_col
        )

    def importances(self) -> np.ndarray:
        gains = sum(
            np.bincount(tree.feature, tree.gain, self.width) for tree in self.grown
        )
        return gains / (gains.sum() or 1)


@dataclass(frozen=True)
class DistributedForestModel(Classifier):
    """A random forest whose trees are stored in a distributed table."""

    table: DistributedForest

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.table.score(df, output_col)

    def importances(self) -> np.ndarray:
        return self.table.importances


@dataclass(frozen=True)
class ClassPriorModel(Classifier):
    """Fallback model that predicts the class priors when the training set has only one class or no features."""

    shares: Sequence[float]
    width: int

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, double_array(map(double_sql, self.shares)))

    def importances(self) -> np.ndarray:
        return np.zeros(self.width)


@dataclass(frozen=True)
class OneVsRestClassifier(Classifier):
    """One binary model per class. Unlike MLlib's ``OneVsRest``, it outputs probabilities and needs no Python UDFs."""

    members: Mapping[int, Classifier]
    classes: int

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        columns = {label: f"_class_{label}" for label in self.members}
        for label, model in self.members.items():
            df = model.score(df, columns[label])
        total = " + ".join(f"{column}[1]" for column in columns.values())
        probs = (
            f"{columns[label]}[1] / ({total})" if label in columns else "0"
            for label in range(self.classes)
        )
        return df.withColumn(output_col, double_array(probs)).drop(*columns.values())

    def importances(self) -> np.ndarray:
        gains = sum(model.importances() for model in self.members.values())
        return gains / (gains.sum() or 1)

    @property
    def rounds(self) -> int:
        return max(model.rounds for model in self.members.values())

    def first(self, rounds: int) -> Classifier:
        return replace(
            self,
            members={
                label: model.first(rounds) for label, model in self.members.items()
            },
        )


def _append_threshold_index(threshold: Column) -> Column:
    """Append the index of the ordinal class threshold being evaluated to the feature vector."""
    return array_to_vector(
        F.array_append(vector_to_array("_own"), threshold.cast("double"))
    )


@dataclass(frozen=True)
class OrdinalModel(Classifier):
    """Ordinal classifier: one binary model predicts whether the label exceeds each threshold (Li and Lin, 2006)."""

    above: Classifier
    classes: int

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        columns = [f"_above_{threshold}" for threshold in range(self.classes - 1)]
        df = df.withColumn("_own", F.col("features"))
        for threshold, column in enumerate(columns):
            df = self.above.score(
                df.withColumn("features", _append_threshold_index(F.lit(threshold))),
                column,
            )
        # Sort to enforce monotonicity in the rare case where a higher threshold gets a higher probability.
        cum_probs = F.sort_array(
            double_array(["1", *(f"{column}[1]" for column in columns), "0"]), asc=False
        )
        probs = F.zip_with(
            *(F.slice(cum_probs, start, self.classes) for start in (1, 2)),
            lambda low, high: low - high,
        )
        return df.withColumns({output_col: probs, "features": F.col("_own")}).drop(
            "_own", *columns
        )

    def importances(self) -> np.ndarray:
        gains = self.above.importances()[:-1]
        return gains / (gains.sum() or 1)

    @property
    def rounds(self) -> int:
        return self.above.rounds

    def first(self, rounds: int) -> Classifier:
        return replace(self, above=self.above.first(rounds))


def _is_trainable(data: TrainingSet) -> bool:
    return len(data.present) > 1 and data.width > 0


class Learner(ABC):
    """An unfitted estimator and its hyperparameters."""

    def fit(self, data: TrainingSet) -> Classifier:
        if not _is_trainable(data):
            return ClassPriorModel(
                [count / max(data.size, 1) for count in data.class_rows], data.width
            )
        # Binned data uses little memory, so these fits do not need throttling.
        with nullcontext() if self.is_large(data) else data.room_to_fit():
            return self._fit(data)

    def is_large(self, data: TrainingSet) -> bool:
        """Return whether ``data`` is binned for training, which makes the fit independent of its partition layout."""
        return False

    def lot(self, data: TrainingSet) -> Hashable:
        """Return a batch key. Learners with the same key can share computation on ``data``."""
        return self

    @classmethod
    def fit_lot(
        cls, data: TrainingSet, learners: Sequence[Learner]
    ) -> list[Classifier]:
        """Fit a batch of learners that have the same :meth:`lot` key."""
        return [learner.fit(data) for learner in learners]

    @abstractmethod
    def _fit(self, data: TrainingSet) -> Classifier:
        """Fit to a training set with at least two classes."""


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Logistic regression minimizing half the squared L2 norm plus ``c`` times the weighted sum of log losses."""

    c: float = 1.0
    balanced: bool = False
    passes: int = 100
    tolerance: float = 1e-5

    def _fit(self, data: TrainingSet) -> Classifier:
        estimator = LogisticRegression(
            regParam=1 / (self.c * data.size),
            standardization=False,
            weightCol="weight",
            maxIter=self.passes,
            tol=self.tolerance,
        )
        label = _class_label(F.col("label"), len(data.class_rows))
        return MLlibModel(
            estimator.fit(
                data.weighted(self.balanced).select("features", "weight", label)
            )
        )


@dataclass(frozen=True)
class ForestLearner(Learner):
    """Random forest using Gini impurity. ``features`` is the feature subset strategy (``sqrt`` or ``all``).

    Unless ``depth`` is set, only ``min_leaf`` limits tree growth. A single tree is trained on all rows, without
    bootstrapping. MLlib keeps the whole forest on the driver, so forests that may not fit are stored as a table.
    """

    trees: int
    depth: int = MAX_TREE_DEPTH
    min_leaf: int = 1
    features: str = "sqrt"
    bins: int = 32
    seed: int = SEED

    def _settings(self) -> dict:
        return {
            "numTrees": self.trees,
            "bootstrap": self.trees > 1,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf,
            "featureSubsetStrategy": self.features,
            "cacheNodeIds": self.trees > 1 and self.depth > _SHALLOW_TREE_DEPTH,
            "maxBins": self.bins,
            "seed": self.seed,
        }

    def is_large(self, data: TrainingSet) -> bool:
        """Return whether a multi-tree forest exceeds the row limit or may have too many leaves for the driver."""
        spark = data.rows.sparkSession
        max_leaves = self.trees * min(2**self.depth, data.size // self.min_leaf)
        return self.trees > 1 and (
            max_leaves > FOREST_LEAVES.of(spark) or data.size > FOREST_ROWS.of(spark)
        )

    def lot(self, data: TrainingSet) -> Hashable:
        return (
            (ForestLearner, self.bins)
            if _is_trainable(data) and self.is_large(data)
            else self
        )

    @classmethod
    def fit_lot(
        cls, data: TrainingSet, learners: Sequence[ForestLearner]
    ) -> list[Classifier]:
        if len(learners) == 1:
            return super().fit_lot(data, learners)
        return [
            *map(
                DistributedForestModel,
                DistributedForest.fit(
                    data, [forest._growth(data) for forest in learners]
                ),
            )
        ]

    def fit_table(self, data: TrainingSet) -> DistributedForest:
        """Fit without collecting the trees to the driver."""
        return DistributedForest.fit(data, [self._growth(data)])[0]

    def _growth(self, data: TrainingSet) -> TreeGrower:
        if not 0 <= self.depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"The depth must lie between 0 and {MAX_TREE_DEPTH}, not {self.depth}"
            )
        params = (
            self.trees,
            self.depth,
            self.min_leaf,
            self._tried(data.width),
            self.bins,
            self.seed,
        )
        return TreeGrower(*params, data.width, len(data.class_rows))

    def _tried(self, width: int) -> int:
        """Return the number of candidate features per split."""
        subset_sizes = {
            "all": width,
            "sqrt": math.sqrt(width),
            "log2": max(math.log2(width), 1),
            "onethird": width / 3,
        }
        if self.features in subset_sizes:
            return math.ceil(subset_sizes[self.features])
        return (
            min(int(self.features), width)
            if self.features.isdigit()
            else math.ceil(float(self.features) * width)
        )

    def _fit(self, data: TrainingSet) -> Classifier:
        if self.is_large(data):
            return DistributedForestModel(self.fit_table(data))
        num_classes = len(data.class_rows)
        if num_classes == 2:
            return self.fit_weighted(data.weighted(balanced=False))
        train_df = data.rows.select(
            "features", _class_label(F.col("label"), num_classes)
        )
        return MLlibModel(ForestClassifier(**self._settings()).fit(train_df))

    def fit_weighted(self, train_df: DataFrame) -> Classifier:
        """Fit to a DataFrame with a 0/1 ``label`` and a ``weight`` column.

        The variance of a binary label is half its Gini impurity, so regression trees choose the same splits. They
        are used because MLlib's classifier merges leaves that predict the same class, losing their probabilities.
        """
        return MLlibModel(
            ForestRegressor(weightCol="weight", **self._settings()).fit(train_df)
        )


def decision_tree(depth: int, min_leaf: int = 1) -> ForestLearner:
    """Create a learner for a single decision tree trained on all rows and features."""
    return ForestLearner(1, depth, min_leaf, features="all")


def bagged_trees(num_trees: int, depth: int, min_leaf: int = 1) -> ForestLearner:
    """Create a learner for bagged trees that consider all features at each split."""
    return ForestLearner(num_trees, depth, min_leaf, features="all")


@dataclass(frozen=True)
class BoostingLearner(Learner):
    """Gradient-boosted trees. Multiclass labels use one-vs-rest, or a single ordinal model if ``ordered``.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of features per split.
    Setting ``stopping_share`` enables early stopping, which validates on the rows flagged ``stopping`` or, failing
    that, on that fraction of the training rows. Training stops at the first tree whose relative improvement in
    validation loss is below ``stopping_gain``.
    """

    rounds: int
    rate: float
    depth: int
    min_leaf: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    balanced: bool = False
    ordered: bool = False
    stopping_share: float = 0.0
    stopping_gain: float = 0.0
    bins: int = 32
    seed: int = SEED

    def condensed(self, fraction: float = 1.0) -> BoostingLearner:
        """Return a learner with the same ``rounds * rate``, using the fewest rounds that do not overshoot.

        Each tree level requires a pass over the data, so a few large steps are far cheaper than many small ones.
        For quick trials, ``fraction`` caps training at that fraction of the original rounds.
        """
        total_rate = self.rounds * self.rate
        rounds = min(self.rounds, math.ceil(total_rate / _MAX_LEARNING_RATE))
        return replace(
            self,
            rounds=min(rounds, math.ceil(self.rounds * fraction)),
            rate=total_rate / rounds,
        )

    def _settings(self) -> dict:
        return {
            "maxIter": self.rounds,
            "stepSize": self.rate,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "maxBins": self.bins,
            "seed": self.seed,
        }

    def regressor(self) -> BoostedRegressor:
        """Build the MLlib estimator for a numeric label."""
        # MLlib's squared loss omits the 1/2 factor, which doubles the effective step size.
        return BoostedRegressor(**self._settings() | {"stepSize": self.rate / 2})

    def _set_aside(self, df: DataFrame) -> Column | None:
        """Return the validation row predicate, or None if early stopping is off or every split leaves a side empty."""
        if not self.stopping_share:
            return None
        is_sampled = uniform("id", seed=self.seed) < self.stopping_share
        predicates = (
            [F.col("stopping"), is_sampled]
            if "stopping" in df.columns
            else [is_sampled]
        )
        usable_flags = df.agg(
            *(F.min(predicate) < F.max(predicate) for predicate in predicates)
        ).first()
        return next(
            (
                predicate
                for predicate, usable in zip(predicates, usable_flags)
                if usable
            ),
            None,
        )

    def is_large(self, data: TrainingSet) -> bool:
        """Return whether ``data`` is trainable, large enough to bin once for all boosters, and within the cell limit."""
        cells = (
            2**self.depth
            // 2
            * data.width
            * self.bins
            * (len(data.class_rows) if self.balanced else 1)
        )
        return (
            _is_trainable(data)
            and data.size > BOOSTING_ROWS.of(data.rows.sparkSession)
            and cells <= _LEVEL_CELLS
        )

    def lot(self, data: TrainingSet) -> Hashable:
        return (
            (BoostingLearner, self.bins, self.ordered) if self.is_large(data) else self
        )

    @classmethod
    def fit_lot(
        cls, data: TrainingSet, learners: Sequence[BoostingLearner]
    ) -> list[Classifier]:
        return (
            _fit_boosters_jointly(data, learners)
            if learners[0].is_large(data)
            else super().fit_lot(data, learners)
        )

    def _fit(self, data: TrainingSet) -> Classifier:
        if self.is_large(data):
            return _fit_boosters_jointly(data, [self])[0]
        holdout = self._set_aside(data.rows)
        train_df = data.weighted(self.balanced).withColumn(
            "stopping", F.lit(False) if holdout is None else holdout
        )
        stopping_params = (
            {}
            if holdout is None
            else {
                "validationIndicatorCol": "stopping",
                "validationTol": self.stopping_gain,
            }
        )

        def fit_binary(df: DataFrame, is_positive: Column, _: int) -> list[Classifier]:
            labelled_df = df.select(
                "features", "weight", "stopping", _class_label(is_positive, 2)
            )
            model = BoostedClassifier(
                weightCol="weight", **self._settings(), **stopping_params
            ).fit(labelled_df)
            return [BoostedModel(model, model.getNumTrees)]

        return _fit_multiclass(data, train_df, self.ordered, fit_binary)[0]


# Returns the total rounds required, given the current model (initially None) and the rounds already evaluated.
StoppingRule = Callable[[BoostedModel | DistributedBoostedModel | None, int], int]


def _fit_multiclass(
    data: TrainingSet,
    df: DataFrame,
    ordered: bool,
    fit_binary: Callable[[DataFrame, Column, int], list[Classifier]],
) -> list[Classifier]:
    """Fit binary, ordinal or one-vs-rest models using ``fit_binary(df, is_positive, width)``."""
    num_classes = len(data.class_rows)
    label = F.col("label")
    if num_classes == 2:
        return fit_binary(df, label == 1, data.width)
    if ordered:
        exploded_df = df.selectExpr(
            "*", "features AS _own", f"explode(sequence(0, {num_classes - 2})) AS cut"
        )
        threshold_models = fit_binary(
            exploded_df.withColumn("features", _append_threshold_index(F.col("cut"))),
            label > F.col("cut"),
            data.width + 1,
        )
        return [OrdinalModel(model, num_classes) for model in threshold_models]
    class_models = run_concurrently(
        df.sparkSession,
        lambda code: fit_binary(df, label == code, data.width),
        data.present,
    )
    return [
        OneVsRestClassifier(dict(zip(data.present, models)), num_classes)
        for models in zip(*class_models)
    ]


def _fit_boosters_jointly(
    data: TrainingSet,
    boosters: Sequence[BoostingLearner],
    rules: Sequence[StoppingRule] = (),
) -> list[Classifier]:
    """Fit a batch of boosters in shared passes over a large training set, subject to their stopping ``rules``."""
    holdouts = run_concurrently(
        data.rows.sparkSession, lambda booster: booster._set_aside(data.rows), boosters
    )
    flags = (
        F.lit(False) if holdout is None else holdout.eqNullSafe(True)
        for holdout in holdouts
    )

    def build_config(
        booster: BoostingLearner,
        holdout: Column | None,
        rule: StoppingRule | None,
        width: int,
    ) -> BoosterConfig:
        evaluated_rounds = 0

        def get_required_rounds(trees: Sequence[Tree]) -> int:
            nonlocal evaluated_rounds
            previous_rounds, evaluated_rounds = evaluated_rounds, len(trees)
            model = (
                DistributedBoostedModel(trees, width, evaluated_rounds)
                if trees
                else None
            )
            return (
                min(rule(model, previous_rounds), booster.rounds)
                if rule
                else booster.rounds
            )

        params = (
            booster.rate,
            booster.depth,
            booster.min_leaf,
            booster.row_share,
            booster.feature_share,
        )
        weights = np.array(data.class_weights if booster.balanced else [1.0])
        stopping_gain = None if holdout is None else booster.stopping_gain
        return BoosterConfig(
            get_required_rounds, *params, weights, stopping_gain, booster.seed
        )

    def fit_binary(df: DataFrame, is_positive: Column, width: int) -> list[Classifier]:
        configs = [
            build_config(*args, width)
            for args in zip_longest(boosters, holdouts, rules)
        ]
        ensembles = train_boosters(
            df.withColumn("positive", is_positive), width, boosters[0].bins, configs
        )
        return [
            DistributedBoostedModel(trees, width, len(trees)) for trees in ensembles
        ]

    return _fit_multiclass(
        data,
        data.rows.withColumn("aside", F.array(*flags)),
        boosters[0].ordered,
        fit_binary,
    )


def fit_with_early_stopping(
    data: TrainingSet,
    boosters: Sequence[BoostingLearner],
    rules: Sequence[StoppingRule],
) -> list[Classifier]:
    """Fit binary boosters that have no ``stopping_share`` until their stopping ``rules`` or round limits are met."""
    if len({booster.lot(data) for booster in boosters}) == 1 and boosters[0].is_large(
        data
    ):
        return _fit_boosters_jointly(data, boosters, rules)

    def fit_by_doubling(booster: BoostingLearner, rule: StoppingRule) -> Classifier:
        # MLlib has no warm start, but refitting with more rounds and the same seed reproduces the earlier trees.
        rounds = rule(None, 0)
        while True:
            rounds = min(2 * rounds, booster.rounds)
            model = replace(booster, rounds=rounds).fit(data)
            if min(rule(model, 0), booster.rounds) <= rounds:
                return model

    return run_concurrently(
        data.rows.sparkSession,
        lambda pair: fit_by_doubling(*pair),
        zip(boosters, rules),
    )


def build_training_set(
    df: DataFrame,
    num_classes: int,
    learners: Iterable[Learner],
    concurrent_fits: int = 1,
    width: int | None = None,
) -> TrainingSet:
    """Like :meth:`TrainingSet.of`, but skip materialization if all ``learners`` will bin the data anyway."""
    data = TrainingSet.in_place(df, num_classes, width)
    return (
        data
        if all(learner.is_large(data) for learner in learners)
        else data.stored(concurrent_fits)
    )


def fit_all(
    data: TrainingSet, learners: Mapping[str, Learner]
) -> dict[str, Classifier]:
    """Fit learners concurrently on the same training set. Boosters that differ only in rounds share one fit."""

    def find_longest_variant(learner: Learner) -> Learner:
        if not isinstance(learner, BoostingLearner):
            return learner
        boosters = (
            other for other in learners.values() if isinstance(other, BoostingLearner)
        )
        variants = (
            other
            for other in boosters
            if replace(other, rounds=learner.rounds) == learner
        )
        return max(variants, key=lambda other: other.rounds)

    sources = {
        name: find_longest_variant(learner) for name, learner in learners.items()
    }
    batches = defaultdict(list)
    for learner in dict.fromkeys(sources.values()):
        batches[learner.lot(data)].append(learner)
    models = run_concurrently(
        data.rows.sparkSession,
        lambda batch: batch[0].fit_lot(data, batch),
        batches.values(),
    )
    fitted = dict(zip(chain(*batches.values()), chain(*models)))
    return {
        name: (
            fitted[source]
            if source == learners[name]
            else fitted[source].first(learners[name].rounds)
        )
        for name, source in sources.items()
    }


def score_all(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Replace the ``vector`` column with one column of class probabilities per model, in a single pass."""
    df = df.withColumn("features", array_to_vector("vector")).drop("vector")
    for name, model in models.items():
        df = model.score(df, name)
    return df.drop("features")


def importance_table(
    spark: SparkSession, features: Sequence[str], models: Mapping[str, Classifier]
) -> DataFrame:
    """Return one row per ``feature`` with each ``<model>_importance``, ``mean_importance`` and its rank (``place``)."""
    importances = np.column_stack([model.importances() for model in models.values()])
    rows = [
        (name, *row.tolist(), float(row.mean()))
        for name, row in zip(features, importances)
    ]
    sorted_rows = sorted(rows, key=lambda row: (-row[-1], row[0]))
    columns = ", ".join(f"{name}_importance double" for name in (*models, "mean"))
    ranked_rows = ((*row, rank) for rank, row in enumerate(sorted_rows, 1))
    return small_table(spark, ranked_rows, f"feature string, {columns}, place int")
