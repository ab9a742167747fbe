"""Jobs that build, analyze and prune the wide training and scoring tables.

The table jobs write wide tables and return them in long format, one row per card and feature. When rerun
with the same ``output``, they reuse every completed stage whose inputs have not changed.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from patronage.concurrency import run_concurrently
from patronage.domain import DEFAULT_AS_OF
from patronage.features.tables import (
    FEATURE_FILLS,
    STATE,
    UNFILLED,
    add_merchant_features,
    build_merchant_blocks,
    build_model_features,
    build_pooled_features,
)
from patronage.operators.columns import create_local_df, to_long
from patronage.operators.correlation import REDUNDANCY_THRESHOLD, CorrelationMatrix
from patronage.plans.common import get_model_features
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace


def feature_table_v1(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the 254 v1 features: one-hot encoded card attributes and aggregates over both periods pooled."""
    feature_table = build_pooled_features(
        Tables(spark, data_dir), Workspace.open(spark, output), as_of
    )
    return feature_table.stored().to_long()


def feature_table_v2(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the 221 features that all models use, and save the fitted state needed to recompute them for scoring."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output)
    return (
        build_model_features(tables, workspace, as_of, store_cleaned=True)
        .stored()
        .to_long()
    )


def feature_table_v2_merchants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the 364-feature variant with imputed merchant aggregates, and write it alongside the base table."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output)
    base_table, merchant_blocks = run_concurrently(
        spark,
        lambda: build_model_features(tables, workspace, as_of).stored(),
        lambda: build_merchant_blocks(tables, workspace),
    )
    return add_merchant_features(base_table, merchant_blocks, tables).stored().to_long()


def selected_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Drop redundant features by training-set correlation, and write the pruned training and scoring tables."""
    return (
        get_model_features(spark, data_dir, output, as_of)
        .pruned(threshold)
        .stored()
        .to_long()
    )


def feature_gap_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Report the model features that had nulls, with the null count per card set and the imputed value."""
    workspace = get_model_features(spark, data_dir, output, as_of).work
    fill_values = workspace.section(STATE).load(FEATURE_FILLS)
    null_count = count_if(isnull("value"))
    return (
        to_long(workspace.read(UNFILLED), ["card_set"], list(fill_values))
        .groupBy("card_set", "feature")
        .agg(
            null_count.alias("gaps"),
            (100.0 * null_count / count("*")).alias("gap_percent"),
        )
        .filter(col("gaps") > 0)
        .join(
            create_local_df(
                spark, fill_values.items(), "feature string, fill_value double"
            ),
            "feature",
        )
    )


def feature_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute pairwise correlations of the model features on the training cards; constant features yield null."""
    feature_table = get_model_features(spark, data_dir, output, as_of, scoring=False)
    return CorrelationMatrix.of(feature_table.train, feature_table.features).table(
        spark
    )


def correlated_feature_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """List the feature pairs that are so highly correlated that one of them is redundant."""
    feature_table = get_model_features(spark, data_dir, output, as_of, scoring=False)
    return CorrelationMatrix.of(
        feature_table.train, feature_table.features
    ).close_pairs(spark, threshold)


def feature_pruning_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Report whether each feature is kept, which feature made it redundant if not, and its target correlation."""
    feature_table = get_model_features(spark, data_dir, output, as_of, scoring=False)
    correlations = CorrelationMatrix.of(
        feature_table.train, [*feature_table.features, "target"]
    )
    dropped_by = correlations.displaced_by(feature_table.features, threshold)
    rows = []
    for ordinal, feature in enumerate(feature_table.features, start=1):
        correlated_feature = dropped_by.get(feature)
        r = (
            correlations.between(feature, correlated_feature)
            if correlated_feature
            else None
        )
        rows.append(
            (
                feature,
                ordinal,
                correlated_feature is None,
                correlated_feature,
                r,
                correlations.between(feature, "target"),
            )
        )
    schema = "feature string, ordinal int, kept boolean, dropped_by string, r double, target_r double"
    return create_local_df(spark, rows, schema)
