"""Gradient boosting over Spark ML's trees, with early stopping.

Spark's GBT gives its first tree full weight regardless of the learning rate and has no patience setting. This
implementation starts from the optimal constant, applies shrinkage to every tree, and fits each round to the
residuals of all previous rounds.
"""

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, expr, lit

from patronage.models.training import HELD_OUT, VECTOR
from patronage.models.trees import TreeLearner
from patronage.sources.files import RollingCheckpoint

_ROUNDS_PER_CHECKPOINT = 8


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the earliest 1-based round with the lowest loss, stopping after ``patience`` rounds without improvement."""
    best_index = 0
    for index, loss in enumerate(losses):
        if index - best_index > patience:
            break
        if loss < losses[best_index]:
            best_index = index
    return best_index + 1


def _build_weighted_ensemble(
    trees: Sequence[RandomForestRegressionModel], weights: Sequence[float]
) -> GBTRegressionModel:
    """Combine single-tree models into one GBT model. Spark ML only exposes this constructor on the JVM side."""
    gateway = SparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    tree_array = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weight_array = gateway.new_array(gateway.jvm.double, len(weights))
    tree_array[:], weight_array[:] = [
        tree._java_obj.trees()[0] for tree in trees
    ], weights
    java_model = regression.GBTRegressionModel(
        "boosted_trees", tree_array, weight_array
    ).setFeaturesCol(VECTOR)
    return GBTRegressionModel(java_model).setFeaturesCol(VECTOR)


def _build_constant_tree(
    spark: SparkSession, value: float
) -> RandomForestRegressionModel:
    """Build a single-leaf tree that always predicts ``value``."""
    single_row_df = spark.range(1, numPartitions=1).select(
        lit(value), array_to_vector(array(lit(0.0)))
    )
    return RandomForestRegressor(numTrees=1, maxDepth=0, bootstrap=False).fit(
        single_row_df.toDF("label", "features")
    )


def _compute_mean_losses(
    scored_df: DataFrame, loss_cols: Sequence[str]
) -> list[list[float]]:
    """Return the mean of each loss column for the training and held-out rows. An empty subset gives an empty list."""
    mean_exprs = (
        ", ".join(
            f"avg({loss_col}) FILTER (WHERE {negation}{HELD_OUT})"
            for loss_col in loss_cols
        )
        for negation in ("NOT ", "")
    )
    (subset_means,) = scored_df.selectExpr(
        *(f"array({exprs})" for exprs in mean_exprs)
    ).collect()
    return [[mean for mean in means if mean is not None] for means in subset_means]


class Objective(NamedTuple):
    """A boosting objective: the optimal initial score, plus SQL expressions over ``label`` and the current ``score``.

    The next tree is fitted to ``response`` with sample weight ``weight``. ``loss`` is the per-row loss.
    """

    start: float
    response: str
    weight: str
    loss: str


class BoostingResult(NamedTuple):
    """The model truncated to its best round, and the mean training and held-out loss after each round."""

    model: GBTRegressionModel
    best_round: int
    fitted_losses: list[float]
    left_out_losses: list[float]


@dataclass(frozen=True, kw_only=True)
class Booster(TreeLearner):
    """Base class for gradient-boosted trees. Subclasses define the objective.

    If ``patience`` is set, each fold model stops after that many rounds without improvement on its held-out fold
    and is truncated to its best round.
    """

    rounds: int
    learning_rate: float = 0.1
    min_leaf: int = 20
    patience: int | None = None

    @abstractmethod
    def objective(self, mean_label: float) -> Objective:
        """Return the objective, given the mean label of the training rows."""

    def fit_one(self, df: DataFrame, label_col: str, model_index: int) -> Transformer:
        return self.boost(df, label_col, model_index, curves=False).model

    def boost(
        self, df: DataFrame, label_col: str, model_index: int = 0, curves: bool = True
    ) -> BoostingResult:
        """Run the boosting loop on the output of :meth:`TrainingSet.split_rows`.

        Scores are checkpointed periodically, so time and disk usage per round do not grow. Between checkpoints
        they are recomputed from the last few trees, since caching them would copy all vectors every round.

        If ``curves`` is false, only the losses needed for early stopping are computed. Loss evaluation is batched
        across rounds: it is deferred until a checkpoint, the last round, or the first round that could stop early.
        """
        train_filter = f"NOT {HELD_OUT}"
        tree_params = self._spark_settings("response", model_index)
        objective = self.objective(
            df.filter(train_filter).agg(avg(label_col)).first()[0]
        )
        trees = [_build_constant_tree(df.sparkSession, objective.start)]
        train_losses = []
        held_out_losses = []
        estimator = RandomForestRegressor(
            numTrees=1, bootstrap=False, weightCol="weight", **tree_params
        )
        train_exprs = (
            VECTOR,
            f"{objective.response} AS response",
            f"{objective.weight} AS weight",
        )
        score_update_expr = f"score + {self.learning_rate!r}D * prediction AS score"
        loss_expr = expr(
            objective.loss if curves else f"if({HELD_OUT}, {objective.loss}, null)"
        )

        scored_df = df.select(
            VECTOR,
            HELD_OUT,
            col(label_col).alias("label"),
            lit(objective.start).alias("score"),
        )
        if not (curves or self.patience):
            # Held-out rows are only needed to compute losses, so drop them to keep the checkpoints small.
            scored_df = scored_df.filter(train_filter)
        best_round_num = 0
        pending_loss_cols = []
        checkpointer = RollingCheckpoint(df.sparkSession)
        try:
            for round_num in range(1, self.rounds + 1):
                trees.append(
                    estimator.setSeed(tree_params["seed"] + round_num).fit(
                        scored_df.filter(train_filter).selectExpr(*train_exprs)
                    )
                )
                scored_df = (
                    trees[-1]
                    .transform(scored_df)
                    .selectExpr(
                        VECTOR, HELD_OUT, "label", score_update_expr, *pending_loss_cols
                    )
                )
                if curves or self.patience:
                    pending_loss_cols.append(f"loss_{round_num}")
                    scored_df = scored_df.withColumn(pending_loss_cols[-1], loss_expr)
                if round_num < self.rounds and round_num % _ROUNDS_PER_CHECKPOINT == 0:
                    scored_df = checkpointer.keep(scored_df)
                elif round_num < self.rounds and (
                    self.patience is None or round_num - best_round_num < self.patience
                ):
                    continue
                if pending_loss_cols:
                    train_means, held_out_means = _compute_mean_losses(
                        scored_df if curves else scored_df.filter(HELD_OUT),
                        pending_loss_cols,
                    )
                    train_losses += train_means
                    held_out_losses += held_out_means
                    pending_loss_cols = []
                best_round_num = (
                    best_round(held_out_losses, self.patience)
                    if self.patience and held_out_losses
                    else round_num
                )
                if round_num - best_round_num == self.patience:
                    break
        finally:
            checkpointer.remove()
        model = _build_weighted_ensemble(
            trees[: best_round_num + 1],
            [1.0] + [float(self.learning_rate)] * best_round_num,
        )
        return BoostingResult(model, best_round_num, train_losses, held_out_losses)


class BoostedRegressor(Booster):
    """Gradient-boosted regressor with squared error loss, initialised to the mean label."""

    def objective(self, mean_label: float) -> Objective:
        return Objective(
            mean_label,
            response="label - score",
            weight="1D",
            loss="pow(label - score, 2)",
        )


@dataclass(frozen=True, kw_only=True)
class BoostedClassifier(Booster):
    """Gradient-boosted classifier for 0/1 labels with log loss, initialised to the prior log-odds.

    ``balanced`` gives both classes equal total weight. Rows are weighted by the Hessian of their loss, so each leaf
    takes a Newton step (Friedman, Hastie and Tibshirani, 2000). A plain gradient step would barely change a
    probability of 1%.
    """

    predicts_log_odds = True

    balanced: bool = False

    def objective(self, mean_label: float) -> Objective:
        probability = "1 / (1 + exp(-score))"
        hessian = f"greatest({probability} * (1 - {probability}), 1e-9D)"
        class_weight = (
            f"0.5D / if(label = 1, {mean_label!r}D, 1 - {mean_label!r}D)"
            if self.balanced
            else "1D"
        )
        return Objective(
            start=0.0 if self.balanced else math.log(mean_label / (1 - mean_label)),
            response=f"(label - {probability}) / {hessian}",
            weight=f"{class_weight} * {hessian}",
            loss=f"{class_weight} * (greatest(score, 0) + log1p(exp(-abs(score))) - label * score)",
        )
