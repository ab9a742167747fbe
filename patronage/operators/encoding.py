"""One-hot and target encodings of categorical columns, fitted on training data."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from patronage.functions.coding import indicator
from patronage.operators.joins import lookup_join, materialize


def fit_vocabulary(df: DataFrame, column: str, max_levels: int = 10_000) -> list:
    """Return a column's sorted distinct non-null values. Raise if there are too many to one-hot encode."""
    levels = df.select(column).dropna().distinct().limit(max_levels + 1).collect()
    if len(levels) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return sorted(level for (level,) in levels)


def one_hot_columns(vocabulary: Mapping[str, Sequence]) -> dict[str, Column]:
    """Build one 0/1 indicator column per vocabulary level, in order. Null and unseen values encode as all zeros.

    Levels may differ only in case or whitespace, so each name includes the level's index and its sanitized value.
    """
    return {
        f"{column}_{index}_{re.sub('[^0-9A-Za-z]', '_', str(level))[:20]}": indicator(
            col(column) == level
        )
        for column, levels in vocabulary.items()
        for index, level in enumerate(levels)
    }


def fit_target_encoding(train_df: DataFrame, column: str, label_col: str) -> DataFrame:
    """Compute the unsmoothed mean label of each non-null category as ``encoded``."""
    return (
        train_df.dropna(subset=[column])
        .groupBy(column)
        .agg(avg(label_col).alias("encoded"))
    )


def target_encode(
    df: DataFrame,
    column: str,
    encoding_df: DataFrame,
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Replace each category with its encoded value. Categories missing from the encoding become null."""
    joined_df = lookup_join(df, encoding_df, [column, *extra_join_keys])
    return joined_df.select(
        *(col("encoded").alias(name) if name == column else name for name in df.columns)
    )


def target_encode_out_of_fold(
    train_df: DataFrame, columns: Sequence[str], label_col: str, fold_col: str
) -> DataFrame:
    """Replace each category with its mean label over the other folds, to prevent target leakage."""
    encoded_df = train_df
    for column in columns:
        fold_stats_df = (
            train_df.dropna(subset=[column])
            .groupBy(column, fold_col)
            .agg(F.sum(label_col).alias("labels"), count(label_col).alias("rows"))
        )
        category_window = Window.partitionBy(column)
        oof_sum, oof_count = (
            F.sum(name).over(category_window) - col(name) for name in ("labels", "rows")
        )
        encoding_df = fold_stats_df.select(
            column, fold_col, try_divide(oof_sum, oof_count).alias("encoded")
        )
        encoded_df = target_encode(
            encoded_df, column, materialize(encoding_df), [fold_col]
        )
    return encoded_df
