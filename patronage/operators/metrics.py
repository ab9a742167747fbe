"""Regression and classification metrics. All are exact and pooled over rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    log,
    row_number,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from patronage.operators.columns import explode_records
from patronage.operators.ordering import running_totals

_PROBABILITY_EPSILON = 1e-15


def rmse(label: str, prediction: str) -> Column:
    """Return the root mean squared error as an aggregate expression."""
    return sqrt(avg((col(label) - col(prediction)) ** 2))


def mae(label: str, prediction: str) -> Column:
    """Return the mean absolute error as an aggregate expression."""
    return avg(F.abs(col(label) - col(prediction)))


def log_loss(label: str, probability: str) -> Column:
    """Return the mean cross-entropy of a 0/1 label, with probabilities clipped to [1e-15, 1 - 1e-15]."""
    prob = col(probability)
    low = _PROBABILITY_EPSILON
    high = 1 - _PROBABILITY_EPSILON
    clipped = when(prob < low, low).when(prob > high, high).otherwise(prob)
    return avg(-log(when(col(label) == 1, clipped).when(col(label) == 0, 1 - clipped)))


def accuracy(label: str, prediction: str) -> Column:
    """Return the fraction of rows whose predicted class matches the label, as an aggregate expression."""
    return avg((col(label) == col(prediction)).cast("int"))


def leaderboard(
    predictions: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Compute errors per ``model`` and ``split``, and rank each split's models by RMSE, breaking ties by name."""
    errors = predictions.groupBy("model", "split").agg(
        count("*").alias("rows"),
        rmse(label, prediction).alias("rmse"),
        mae(label, prediction).alias("mae"),
    )
    rank_window = Window.partitionBy("split").orderBy(F.round("rmse", 9), "model")
    return errors.withColumn("place", row_number().over(rank_window))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return all four cells of the binary confusion matrix, with each cell's count and share of its actual class."""
    cells = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]
    counts = df.agg(
        *(
            count_if((col(label) == a) & (col(prediction) == p)).alias(f"cell_{a}{p}")
            for a, p in cells
        )
    )
    return counts.select(
        explode_records(
            {
                "actual": a,
                "predicted": p,
                "rows": col(f"cell_{a}{p}"),
                "share_of_actual": try_divide(
                    f"cell_{a}{p}", col(f"cell_{a}0") + col(f"cell_{a}1")
                ),
            }
            for a, p in cells
        )
    )


def _cumulative_counts_by_threshold(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    counts = (
        df.dropna(subset=[label, score])
        .groupBy(*by, col(score).alias("threshold"))
        .agg(
            count_if(col(label) == 1).alias("_ones"),
            count_if(col(label) == 0).alias("_zeros"),
        )
    )
    measures = {"true_positives": col("_ones"), "false_positives": col("_zeros")}
    return running_totals(counts, [desc("threshold")], measures, by)


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as an inclusive threshold."""
    return _cumulative_counts_by_threshold(df, label, score, by).select(
        *by,
        "threshold",
        "true_positives",
        "false_positives",
        try_divide("true_positives", "true_positives_total").alias("tpr"),
        try_divide("false_positives", "false_positives_total").alias("fpr"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    u_statistic = F.sum(col("_zeros") * (col("true_positives") - col("_ones") / 2))
    positives = zeroifnull(F.sum("_ones"))
    negatives = zeroifnull(F.sum("_zeros"))
    return (
        _cumulative_counts_by_threshold(df, label, score, by)
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
        )
    )
