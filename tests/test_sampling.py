import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from patronage.domain import CARD_CATEGORICAL_COLUMNS
from patronage.operators import sampling
from patronage.operators.sampling import FoldSpec
from patronage.plans import splits
from tests.support import (
    assert_same_rows,
    column,
    to_pandas,
    get_physical_plan,
    read_table,
)


def size_range(fold_sizes: pd.Series) -> int:
    fold_sizes = fold_sizes.reindex(range(5), fill_value=0)
    return fold_sizes.max() - fold_sizes.min()


def test_exact_sample_depends_on_seed_not_id_order(spark, medium_dir, small_dir):
    cards = to_pandas(splits.sample_cards_exact(spark, medium_dir)).sort_values(
        "card_id"
    )
    reseeded_cards = to_pandas(
        splits.sample_cards_exact(spark, medium_dir, seed=1)
    ).sort_values("card_id")
    assert (len(cards), cards.chosen.sum(), reseeded_cards.chosen.sum()) == (
        1000,
        411,
        411,
    )
    assert 170 < cards.chosen[:500].sum() < 240
    assert 130 < (cards.chosen.values & reseeded_cards.chosen.values).sum() < 210
    assert all(column(splits.sample_cards_exact(spark, small_dir), "chosen"))


@pytest.mark.parametrize("size", [0, 40])
def test_small_sample_avoids_shuffle_and_matches_rank_based_sample(spark, size):
    df = spark.range(300, numPartitions=3).selectExpr("id * 2 AS other", "id")
    sample_df = sampling.sample_exact(df, "id", size, seed=3)
    assert "Exchange hashpartitioning" not in get_physical_plan(
        sample_df
    ) and "Window" not in get_physical_plan(sample_df)
    assert_same_rows(sample_df, sampling.sample_exact(df, "id", lit(size), seed=3))


@pytest.mark.parametrize("rows", [1, 7, 20, 101])
def test_holdout_sizes_round_up(spark, rows):
    assignments = column(
        sampling.holdout_split(
            spark.range(rows), "id", {"holdout": 15, "validation": 20}, 1
        ),
        "split",
    )
    holdout_size = math.ceil(15 * rows / 100)
    validation_size = math.ceil(20 * (rows - holdout_size) / 100)
    assert [assignments.count(name) for name in ("holdout", "validation")] == [
        holdout_size,
        validation_size,
    ]
    assert assignments.count("train") == rows - holdout_size - validation_size


def test_holdout_job_produces_expected_split_sizes(spark, medium_dir):
    sizes = (
        to_pandas(splits.holdout_split(spark, medium_dir))
        .split.value_counts()
        .to_dict()
    )
    assert sizes == {"holdout": 150, "validation": 170, "train": 680}


def test_folds_are_independent_of_row_order_partitioning_and_other_specs(
    spark, many_partitions
):
    cards_df = spark.range(203).withColumn("rare", (col("id") < 3).cast("int"))
    stratified_spec = FoldSpec("stratified", 5, "rare")
    single_spec_df = sampling.assign_folds(cards_df, "id", [stratified_spec], 3)
    multi_spec_df = sampling.assign_folds(
        cards_df.orderBy(desc("id")).repartition(3),
        "id",
        [FoldSpec(), stratified_spec],
        3,
    )
    assert_same_rows(multi_spec_df.drop("fold"), single_spec_df)
    folds = to_pandas(single_spec_df)
    assert size_range(folds.stratified.value_counts()) == 1
    assert folds[folds.id < 3].stratified.nunique() == 3


def test_stratified_folds_balance_class_counts_and_fold_sizes(spark, odd_dir):
    cards = to_pandas(splits.stratified_folds(spark, odd_dir))
    for subset in (
        cards,
        cards[cards.rare_datapoints == 1],
        cards[cards.rare_datapoints == 0],
    ):
        assert size_range(subset.fold.value_counts()) <= 1


def test_repeated_folds_are_independent(spark, medium_dir):
    folds = to_pandas(splits.repeated_folds(spark, medium_dir)).pivot(
        index="card_id", columns="repeat_no", values="fold"
    )
    assert (
        size_range(folds[0].value_counts()) == size_range(folds[1].value_counts()) == 0
    )
    assert 0.14 < (folds[0] == folds[1]).mean() < 0.26


def test_rebalancing_downsamples_only_atypical_class_per_segment(spark, odd_dir):
    cards = to_pandas(
        splits.rebalance_segments(spark, odd_dir, low_rare=2, high_ordinary=3)
    )
    active_card_ids = set(
        read_table(odd_dir, "new_transactions")["card_id"].to_pylist()
    )
    assert ((cards.segment == "low") == cards.card_id.isin(active_card_ids)).all()
    kept_by_stratum = cards.groupby(["segment", "rare_datapoints"]).kept
    assert (kept_by_stratum.sum()["low", 1], kept_by_stratum.sum()["high", 0]) == (2, 3)
    assert kept_by_stratum.all()["low", 0] and kept_by_stratum.all()["high", 1]


def test_out_of_fold_encoding_excludes_own_fold(spark, odd_dir):
    encoded = to_pandas(splits.out_of_fold_encoding(spark, odd_dir)).set_index(
        "card_id"
    )
    raw_cards = (
        read_table(odd_dir, "train_cards")
        .to_pandas()
        .set_index("card_id")
        .loc[encoded.index]
    )
    for col_name in CARD_CATEGORICAL_COLUMNS:
        for card_id, row in encoded.iterrows():
            out_of_fold_rows = encoded[
                (raw_cards[col_name] == raw_cards.at[card_id, col_name])
                & (encoded.fold != row.fold)
            ]
            assert row[col_name] == pytest.approx(
                out_of_fold_rows.rare_datapoints.mean(), nan_ok=True
            )
