"""Jobs that evaluate simple baselines and individual signals on target prediction and rare-card detection."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from patronage.domain import (
    CARD_CATEGORICAL_COLUMNS,
    DEFAULT_AS_OF,
    HISTORICAL,
    RARE_THRESHOLD,
)
from patronage.features.activity import with_activity
from patronage.features.cards import with_rare_flag
from patronage.functions.coding import indicator
from patronage.functions.dates import seconds_until
from patronage.models.baselines import group_mean_predictions
from patronage.operators import metrics
from patronage.operators.columns import (
    explode_records,
    create_local_df,
    to_long,
    union_labelled,
)
from patronage.sources.tables import Tables

RARE_LABEL = "rare_datapoints"
ACTIVITY_SIGNALS = ("history_rows", "new_rows", "declined_share", "idle_seconds")


def _labelled_cards(reader: Tables) -> DataFrame:
    return with_rare_flag(reader.read("train_cards"))


def _with_activity_signals(
    reader: Tables, transactions: DataFrame, as_of: dt.date
) -> DataFrame:
    cards = with_activity(_labelled_cards(reader), transactions)
    return cards.withColumn("idle_seconds", seconds_until(col("last_purchase"), as_of))


def regression_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four group-mean baselines by pooled error, both in-sample and with leave-one-out cross-validation."""
    predictions = group_mean_predictions(
        Tables(spark, data_dir).read("train_cards"), "target"
    )
    splits = explode_records(
        {"split": split, "prediction": col(column)}
        for split, column in (("train", "in_sample"), ("cv", "left_out"))
    )
    leaderboard = metrics.leaderboard(
        predictions.select("model", "target", splits), "target"
    )
    return leaderboard.withColumnRenamed("rows", "cards")


def rare_probability_metrics(
    spark: SparkSession, data_dir: str, threshold: float = RARE_THRESHOLD
) -> DataFrame:
    """Compare four leave-one-out baselines for rare-card probability by log loss and accuracy."""
    predictions = group_mean_predictions(
        _labelled_cards(Tables(spark, data_dir)), RARE_LABEL
    )
    flagged = predictions.withColumn("flag", indicator(col("left_out") > threshold))
    return flagged.groupBy("model").agg(
        count("*").alias("cards"),
        metrics.log_loss(RARE_LABEL, "left_out").alias("log_loss"),
        metrics.accuracy(RARE_LABEL, "flag").alias("accuracy"),
        (1 - metrics.accuracy(RARE_LABEL, "flag")).alias("misclassification"),
    )


def rare_confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = RARE_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix for flagging cards whose category combination has a rare rate above ``threshold``."""
    rates = group_mean_predictions(
        _labelled_cards(Tables(spark, data_dir)),
        RARE_LABEL,
        {"by_features": CARD_CATEGORICAL_COLUMNS},
    )
    flagged = rates.withColumn("flag", indicator(col("in_sample") > threshold))
    return metrics.confusion_matrix(flagged, RARE_LABEL, "flag").withColumnRenamed(
        "rows", "cards"
    )


def rare_roc_curve(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the full ROC curve for rare-card detection, using seconds since the last purchase as the score."""
    reader = Tables(spark, data_dir)
    history = union_labelled(
        "period", {HISTORICAL: reader.read("historical_transactions")}
    )
    return metrics.roc_curve(
        _with_activity_signals(reader, history, as_of), RARE_LABEL, "idle_seconds"
    )


def rare_auc_by_signal(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the exact ROC AUC of each activity signal as a predictor of rare cards."""
    reader = Tables(spark, data_dir)
    cards = _with_activity_signals(reader, reader.transactions(), as_of)
    auc_df = metrics.roc_auc(
        to_long(cards, [RARE_LABEL], ACTIVITY_SIGNALS, "signal"),
        RARE_LABEL,
        "value",
        ["signal"],
    )
    signals = create_local_df(
        spark, [(name,) for name in ACTIVITY_SIGNALS], "signal string"
    )
    return signals.join(auc_df, "signal", "left").fillna(0, ["positives", "negatives"])
