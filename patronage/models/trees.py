"""Per-fold training of Spark ML models: random forests and an adapter for arbitrary estimators."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from patronage.concurrency import cache_slot, map_concurrently
from patronage.domain import DEFAULT_SEED
from patronage.models.training import HELD_OUT, VECTOR, Model, FoldSplit, TrainingSet


@dataclass(frozen=True)
class ConstantModel:
    """A model that predicts a constant, used when all training rows have the same label."""

    reads: ClassVar[str] = VECTOR

    value: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, lit(self.value))

    def save(self, path: str) -> dict:
        return {"kind": "constant", "value": self.value}


@dataclass(frozen=True)
class SparkModel:
    """A fitted Spark ML model.

    Classifiers predict the probability of class 1. If ``is_log_odds`` is set, a regressor's output is
    converted to that probability with the logistic function.
    """

    reads: ClassVar[str] = VECTOR

    model: Transformer
    is_log_odds: bool = False

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        model = self.model
        if isinstance(model, ProbabilisticClassificationModel):
            params = {
                model.probabilityCol: output_col,
                model.rawPredictionCol: "",
                model.predictionCol: "",
            }
            return model.transform(df, params).withColumn(
                output_col, vector_to_array(col(output_col))[1]
            )
        scored_df = model.transform(df, {model.predictionCol: output_col})
        return (
            scored_df.withColumn(output_col, 1 / (1 + exp(-col(output_col))))
            if self.is_log_odds
            else scored_df
        )

    def save(self, path: str) -> dict:
        self.model.write().overwrite().save(path)
        return {
            "kind": "spark",
            "class": type(self.model).__name__,
            "is_log_odds": self.is_log_odds,
        }


class VectorLearner(ABC):
    """Base class for learners that fit one Spark ML model per training split, concurrently."""

    predicts_log_odds: ClassVar[bool] = False

    @abstractmethod
    def fit_one(self, df: DataFrame, label_col: str, split_index: int) -> Transformer:
        """Fit the model for split ``split_index``, excluding rows flagged as ``HELD_OUT``."""

    def fit(
        self, training_set: TrainingSet, splits: Sequence[FoldSplit | None]
    ) -> list[Model]:
        def fit_split(split_index: int) -> Model:
            split = splits[split_index]
            label_stats = training_set.labels(split)
            if label_stats.lowest == label_stats.highest:
                return ConstantModel(float(label_stats.lowest))
            with cache_slot(training_set.spark, training_set.tasks):
                model = self.fit_one(
                    training_set.split_rows(split), training_set.label, split_index
                )
            return SparkModel(model, self.predicts_log_odds)

        return map_concurrently(training_set.spark, fit_split, range(len(splits)))


@dataclass(frozen=True)
class SparkLearner(VectorLearner):
    """Adapter for any preconfigured Spark ML regressor or probabilistic classifier."""

    estimator: Estimator

    def fit_one(self, df: DataFrame, label_col: str, split_index: int) -> Transformer:
        return (
            self.estimator.copy()
            .setFeaturesCol(VECTOR)
            .setLabelCol(label_col)
            .fit(df.filter(~col(HELD_OUT)))
        )


@dataclass(frozen=True, kw_only=True)
class TreeLearner(VectorLearner):
    """Hyperparameters shared by random forests and boosted trees. Features are sampled per node.

    A node is split only if the split reduces its mean squared error by at least ``min_split_gain``.
    """

    max_depth: int
    min_leaf: int = 1
    feature_share: float = 1.0
    row_share: float = 1.0
    min_split_gain: float = 0.0
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    @property
    def settings(self) -> dict:
        return asdict(self)

    def _spark_settings(self, label_col: str, split_index: int) -> dict:
        return {
            "featuresCol": VECTOR,
            "labelCol": label_col,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "subsamplingRate": self.row_share,
            "minInfoGain": self.min_split_gain,
            "maxBins": self.max_bins,
            # Spark adds the tree index to the seed, so space the model seeds far apart to avoid overlap.
            "seed": self.seed + split_index * 1_000_003,
        }


@dataclass(frozen=True, kw_only=True)
class RandomForest(TreeLearner):
    """Bagged regression trees.

    Spark has a minimum leaf size but no minimum split size, so ``min_split`` is enforced by requiring at
    least half that many rows in each leaf.
    """

    trees: int
    min_split: int = 2
    feature_share: float = 1 / 3

    def fit_one(self, df: DataFrame, label_col: str, split_index: int) -> Transformer:
        params = self._spark_settings(label_col, split_index)
        params["minInstancesPerNode"] = max(
            self.min_leaf, math.ceil(self.min_split / 2)
        )
        return RandomForestRegressor(numTrees=self.trees, **params).fit(
            df.filter(~col(HELD_OUT))
        )
