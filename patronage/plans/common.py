"""Shared setup for jobs that use the model features."""

import datetime as dt

from pyspark.sql import SparkSession

from patronage.domain import SCORING, TRAIN
from patronage.features.tables import FeatureTable, build_model_features
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace


def prepare_modelling(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    as_of: dt.date,
    scoring: bool = True,
) -> tuple[FeatureTable, Workspace]:
    """Return the 221 model features, reused from ``output`` if present, and the workspace for model artifacts.

    When ``output`` is given, any available scoring cards are included even if ``scoring`` is false, so that
    all jobs can share one feature table there.
    """
    reader = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output)
    include_scoring = scoring or (output is not None and reader.has("scoring_cards"))
    feature_table = build_model_features(
        reader, workspace, as_of, (TRAIN, SCORING) if include_scoring else (TRAIN,)
    )
    return feature_table, workspace.section("models", feature_table.work.fingerprint)


def get_model_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    as_of: dt.date,
    scoring: bool = True,
) -> FeatureTable:
    """Return only the feature table from ``prepare_modelling``."""
    return prepare_modelling(spark, data_dir, output, as_of, scoring)[0]
