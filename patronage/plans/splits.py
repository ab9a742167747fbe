"""Jobs that sample, rebalance, split and assign folds to the training cards, reproducibly and with exact sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from patronage.domain import CARD_CATEGORICAL_COLUMNS, DEFAULT_SEED
from patronage.features.cards import with_rare_flag
from patronage.models.segments import (
    HIGH_RISK_ORDINARY_CARDS,
    LOW_RISK_RARE_CARDS,
    rebalance,
)
from patronage.operators import sampling
from patronage.operators.encoding import target_encode_out_of_fold
from patronage.operators.sampling import FoldSpec
from patronage.sources.files import checkpoint
from patronage.sources.tables import Tables


def _read_card_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("train_cards").select("card_id", "target")


def sample_cards_exact(
    spark: SparkSession, data_dir: str, size: int = 411, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag an exact number of training cards, sampled at random without replacement."""
    return sampling.sample_exact(
        _read_card_targets(spark, data_dir), "card_id", size, seed
    )


def rebalance_segments(
    spark: SparkSession,
    data_dir: str,
    low_rare: int = LOW_RISK_RARE_CARDS,
    high_ordinary: int = HIGH_RISK_ORDINARY_CARDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rebalance the rare-card rate of two risk segments by keeping one class in full and downsampling the other.

    No classifier is needed here: a card counts as high risk if it made no purchase in the new period.
    """
    new_purchase_counts = (
        Tables(spark, data_dir).read("new_transactions").groupBy("card_id").count()
    )
    cards = with_rare_flag(_read_card_targets(spark, data_dir)).join(
        new_purchase_counts, "card_id", "left"
    )
    segment = when(isnull("count"), "high").otherwise("low")
    segmented_df = cards.select("card_id", segment.alias("segment"), "rare_datapoints")
    return rebalance(
        segmented_df, col("segment") == "high", low_rare, high_ordinary, seed
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    holdout_percent: int = 15,
    validation_percent: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split off a holdout set of training cards, then split the remainder into validation and fitting sets."""
    percents = {"holdout": holdout_percent, "validation": validation_percent}
    return sampling.holdout_split(
        _read_card_targets(spark, data_dir), "card_id", percents, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign training cards to cross-validation folds, stratified by the rare-card flag."""
    cards = with_rare_flag(_read_card_targets(spark, data_dir)).drop("target")
    fold_spec = FoldSpec("fold", folds, "rare_datapoints")
    return sampling.explode_fold_assignments(cards, "card_id", [fold_spec], seed).drop(
        "assignment"
    )


def repeated_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    repeats: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign training cards to folds for repeated k-fold cross-validation, shuffling each repeat independently."""
    cards = _read_card_targets(spark, data_dir).select("card_id")
    fold_specs = [FoldSpec(f"repeat_{repeat}", folds) for repeat in range(repeats)]
    return sampling.explode_fold_assignments(
        cards, "card_id", fold_specs, seed
    ).withColumnRenamed("assignment", "repeat_no")


def out_of_fold_encoding(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Target-encode the categorical card columns with their out-of-fold rare-card rate, to avoid label leakage."""
    train_df = with_rare_flag(Tables(spark, data_dir).read("train_cards"))
    cards = train_df.select("card_id", "rare_datapoints", *CARD_CATEGORICAL_COLUMNS)
    fold_spec = FoldSpec("fold", folds, "rare_datapoints")
    cards_with_folds = checkpoint(
        sampling.explode_fold_assignments(cards, "card_id", [fold_spec], seed).drop(
            "assignment"
        )
    )
    return target_encode_out_of_fold(
        cards_with_folds, CARD_CATEGORICAL_COLUMNS, "rare_datapoints", "fold"
    )
