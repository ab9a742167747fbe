"""The main loyalty model: two sets of gradient-boosted fold models, stacked with a Bayesian ridge meta-model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from patronage.concurrency import map_concurrently, run_concurrently
from patronage.domain import CARD_KEY, SCORING, TRAIN
from patronage.features.tables import FeatureTable
from patronage.models.importance import features_by_gain, split_gains
from patronage.models.linear import BayesianRidge
from patronage.models.store import load_models, save_models
from patronage.models.training import (
    Learner,
    ModelSet,
    TrainingSet,
    predict_all,
    build_fold_splits,
)
from patronage.operators.joins import left_join_blocks
from patronage.operators.metrics import rmse
from patronage.operators.sampling import FoldSpec, assign_folds
from patronage.sources.csv_files import write_csv
from patronage.sources.workspace import Workspace

STRATIFIED_FOLDS = FoldSpec("stratified_fold", stratify_by="rare_datapoints")
REPEATED_FOLDS = (FoldSpec("fold_a"), FoldSpec("fold_b"))
STACK_FOLDS = FoldSpec("stack_fold")
BASE_PREDICTIONS = ("stratified_prediction", "repeated_prediction")

# Outputs of the repeated k-fold models that the blend reads: their prediction and their feature ranking.
FULL_REGRESSION = "full_regression_prediction"
FEATURE_RANKING = "feature_ranking"


def assign_card_folds(
    train_df: DataFrame, fold_specs: Sequence[FoldSpec], seed: int
) -> DataFrame:
    """Return the composite card key and fold columns for the given training cards."""
    return assign_folds(train_df, "card_id", fold_specs, seed).withColumn(
        "card_set", lit(TRAIN)
    )


def with_folds(
    cards_df: DataFrame, fold_specs: Sequence[FoldSpec], seed: int
) -> DataFrame:
    """Add fold columns for all training cards; scoring cards get nulls."""
    return left_join_blocks(
        cards_df,
        CARD_KEY,
        assign_card_folds(cards_df.filter(col("card_set") == TRAIN), fold_specs, seed),
    )


def build_training_set(
    table: FeatureTable,
    fold_specs: Sequence[FoldSpec],
    seed: int,
    label_col: str = "target",
) -> TrainingSet:
    """Build a training set from a feature table, with cross-validation folds assigned to its training cards."""
    folds_df = assign_card_folds(table.train, fold_specs, seed)
    return TrainingSet(
        table.rows, table.features, label_col, fold_specs, fold_table=folds_df
    )


def export_scores(
    predictions_df: DataFrame, prediction_col: str, workspace: Workspace
) -> None:
    """Write the scoring cards' ``(card_id, target)`` to ``scores.csv``, overwriting any previous export."""
    scores_df = predictions_df.filter(col("card_set") == SCORING).select(
        "card_id", col(prediction_col).alias("target")
    )
    write_csv(
        scores_df.hint("rebalance"), workspace.path("scores.csv"), mode="overwrite"
    )


@dataclass(frozen=True)
class StackedEnsemble:
    """Five stratified and ten repeated k-fold base models, plus five meta-models over the two sets' mean predictions."""

    stratified: ModelSet
    repeated: ModelSet
    stacking: ModelSet

    @classmethod
    def load(cls, workspace: Workspace) -> StackedEnsemble:
        paths = (
            workspace.path(name) for name in ("stratified", "repeated", "stacking")
        )
        return cls(
            *map_concurrently(
                workspace.spark, lambda path: load_models(workspace.spark, path), paths
            )
        )

    def predict(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Return each card's key, both base predictions and the stacked prediction."""
        base_models = dict(
            zip(BASE_PREDICTIONS, (self.stratified, self.repeated), strict=True)
        )
        return self.stacking.predict(
            predict_all(features_df, base_models, CARD_KEY), output_col
        )


def train_stack(
    table: FeatureTable, booster: Learner, seed: int, workspace: Workspace
) -> DataFrame:
    """Fit the stacked ensemble, save it under ``model`` and return the persisted predictions for all cards.

    All predictions for training cards are out-of-fold. Also writes the feature ranking, the blend input and
    an RMSE report to the workspace.
    """

    def fit_base_models() -> DataFrame:
        base_fold_specs = (*REPEATED_FOLDS, STRATIFIED_FOLDS)
        folds_df = assign_card_folds(table.train, (*base_fold_specs, STACK_FOLDS), seed)
        training_set = TrainingSet(
            table.rows, table.features, "target", base_fold_specs, fold_table=folds_df
        )
        models = training_set.fit(booster)
        stratified = models.only(build_fold_splits(STRATIFIED_FOLDS))
        repeated = models.only(build_fold_splits(*REPEATED_FOLDS))
        *_, predictions_df = run_concurrently(
            workspace.spark,
            lambda: save_models(
                workspace.spark, stratified, workspace.path("model", "stratified")
            ),
            lambda: save_with_feature_ranking(repeated, workspace),
            lambda: training_set.predictions(
                stratified_prediction=stratified, repeated_prediction=repeated
            ),
        )
        return predictions_df.select(
            *CARD_KEY, "target", *BASE_PREDICTIONS, STACK_FOLDS.name
        )

    def fit_meta_models() -> DataFrame:
        meta_models = TrainingSet(
            base_predictions_df, BASE_PREDICTIONS, "target", [STACK_FOLDS]
        ).fit(BayesianRidge())
        save_models(workspace.spark, meta_models, workspace.path("model", "stacking"))
        return meta_models.predict(base_predictions_df)

    base_predictions_df = workspace.stage("base_predictions", fit_base_models)
    blend_input_df = base_predictions_df.select(
        *CARD_KEY, col("repeated_prediction").alias(FULL_REGRESSION)
    )
    predictions_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.stage("predictions", fit_meta_models),
        lambda: workspace.stage(FULL_REGRESSION, lambda: blend_input_df),
    )
    rmse_exprs = (
        rmse("target", name).alias(f"{name}_rmse")
        for name in (*BASE_PREDICTIONS, "prediction")
    )
    workspace.report(lambda: predictions_df.agg(*rmse_exprs).first().asDict())
    return predictions_df


def save_with_feature_ranking(
    repeated_models: ModelSet, workspace: Workspace
) -> np.ndarray:
    """Save the repeated k-fold models and their feature ranking, and return each model's split gain per feature."""
    model_dir = workspace.path("model", "repeated")
    save_models(workspace.spark, repeated_models, model_dir)
    gains = split_gains(workspace.spark, repeated_models, model_dir)
    workspace.save(FEATURE_RANKING, features_by_gain(repeated_models.features, gains))
    return gains
