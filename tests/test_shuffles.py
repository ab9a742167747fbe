"""Tests that jobs avoid unnecessary shuffles of wide rows and shuffle only the columns they need."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from patronage.domain import DEFAULT_AS_OF, PERIODS, TRAIN, TRANSACTION_FLAGS
from patronage.features.tables import FeatureTable, PeriodState, build_model_features
from patronage.models.presets import LOYALTY_BOOSTER
from patronage.models.stack import (
    STRATIFIED_FOLDS,
    build_training_set,
    train_stack,
    with_folds,
)
from patronage.models.training import VECTOR, TrainingSet
from patronage.models.trees import RandomForest
from patronage.operators.aggregate import aggregate_by_spec
from patronage.operators.columns import create_local_df
from patronage.operators.sampling import holdout_split_expr, holdout_split
from patronage.sources.files import checkpoint
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace
from tests.support import assert_same_rows, column, make_purchase, write_table


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+]: \[(.*)]", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def cards(spark, tmp_path) -> FeatureTable:
    """Build a feature table of 40 training cards and 20 scoring cards, with 10 card IDs in both sets."""
    df = spark.range(60, numPartitions=4).selectExpr(
        "if(id < 40, 'train', 'scoring') AS card_set",
        "string(id % 50) AS card_id",
        "if(id < 40, 1D, null) AS target",
        "if(id < 40, int(id < 7), null) AS rare_datapoints",
        "sqrt(id) AS spending",
    )
    workspace = Workspace.open(spark, tmp_path)
    return FeatureTable(workspace.write("cards", df), workspace)


@pytest.fixture
def feature_shuffles(monkeypatch) -> list[str]:
    """Record the feature column (raw or assembled vector) in each shuffle before tree model training."""

    def checkpoint_spy(df):
        shuffled_features.extend(
            name
            for columns in get_shuffled_columns(df)
            for name in columns & {"spending", VECTOR}
        )
        return checkpoint(df)

    shuffled_features = []
    monkeypatch.setattr("patronage.models.training.checkpoint", checkpoint_spy)
    return shuffled_features


def test_training_set_shuffles_once_and_matches_join_partitioning(
    cards, feature_shuffles, monkeypatch
):
    def collect_with_partition_ids(training_set):
        df = training_set.vectors().select(
            spark_partition_id(), *sorted(training_set.vectors().columns)
        )
        return sorted(df.collect(), key=lambda row: row.card_set)

    monkeypatch.setattr("patronage.models.training._tasks_for", lambda rows: 3)
    folds = [STRATIFIED_FOLDS]
    actual = collect_with_partition_ids(build_training_set(cards, folds, 1))
    assert feature_shuffles == [VECTOR]
    assert actual == collect_with_partition_ids(
        TrainingSet(with_folds(cards.rows, folds, 1), cards.features, "target", folds)
    )


def test_train_stack_shuffles_features_once(cards, feature_shuffles):
    predictions_df = train_stack(cards, LOYALTY_BOOSTER, 1, cards.work)
    assert feature_shuffles == [VECTOR]
    assert dict(predictions_df.groupBy("stack_fold").count().collect()) == {
        None: 20,
        **dict.fromkeys(range(5), 8),
    }


def test_integer_packing_preserves_values_types_and_nulls(spark):
    rows = [
        (0, "a", -128, None, -(2**63), 2**63 - 1, -(2**63), 0, 0),
        (1, "a", 127, None, 5 - 2**63, None, 2**63 - 1, 2**40, 2**41),
        (2, None, None, None, None, 2**63 - 4, None, None, 7),
    ]
    schema = "key int, shop string, tiny byte, absent int, low long, high long, whole long, wide long, wider long"
    df = create_local_df(spark, rows, schema).withColumns(
        {"fixed": lit(3), "flag": expr("if(key = 1, 1, 0)")}
    )
    integer_columns = df.columns[2:]
    result_df = aggregate_by_spec(
        df, ["key"], {"shop": ["nunique"], **dict.fromkeys(integer_columns, ["min"])}
    )
    assert_same_rows(
        result_df.drop("shop_nunique").toDF("key", *integer_columns), df.drop("shop")
    )


@pytest.mark.parametrize(
    ("rows", "key"), [(0, "id"), (1, "id"), (101, "id"), (101, "string(id)")]
)
def test_holdout_split_expr_matches_ranked_split_without_shuffle(spark, rows, key):
    df = spark.range(rows).selectExpr(f"{key} AS id")
    percents = {"holdout": 15, "none": 0, "validation": 20}
    split_df = df.withColumn("split", holdout_split_expr(df, "id", percents, 1))
    assert get_shuffled_columns(split_df) == []
    assert sorted(split_df.collect()) == sorted(
        holdout_split(df, "id", percents, 1).collect()
    )


def test_period_features_shuffle_excludes_price_and_unpacked_code_columns(
    spark, tmp_path
):
    for period in PERIODS:
        write_table(
            tmp_path,
            f"{period}_transactions",
            [make_purchase(), make_purchase(purchase_amount=9.0, installments=-1)],
        )
    transactions = Tables(spark, str(tmp_path)).periods()
    state = PeriodState.learn(transactions, Workspace.open(spark, tmp_path / "state"))
    features_df = state.features(transactions, DEFAULT_AS_OF)
    (shuffled_columns,) = (
        columns
        for columns in get_shuffled_columns(features_df)
        if "merchant_id" in columns
    )
    assert not shuffled_columns & {
        "price",
        "installments",
        "month_lag",
        "city_id",
        *TRANSACTION_FLAGS,
    }
    assert column(features_df, "price_sum") == pytest.approx([(0.8 - 0.5) / 1.01] * 2)


def test_training_features_aggregate_only_training_cards_but_fit_on_all_cards(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "train_cards",
        [{"card_id": "known", "target": 1.0}, {"card_id": "idle", "target": 2.0}],
    )
    write_table(tmp_path, "scoring_cards", [{"card_id": "other"}])
    scoring_purchases = [
        make_purchase(card_id="other", installments=4, purchase_amount=0.25)
    ] * 2
    for period in PERIODS:
        write_table(
            tmp_path,
            f"{period}_transactions",
            [make_purchase(card_id="known", installments=None), *scoring_purchases],
        )
    reader = Tables(spark, str(tmp_path))
    workspace = Workspace.open(spark, tmp_path / "out")
    train_only = build_model_features(
        reader, workspace.section("alone"), DEFAULT_AS_OF, [TRAIN]
    )
    assert set(column(train_only.work.read("period_features"), "card_id")) == {"known"}
    assert_same_rows(
        train_only.rows,
        build_model_features(reader, workspace.section("both"), DEFAULT_AS_OF).train,
        tolerance=0,
    )


def test_unlabelled_cards_are_scored_without_checkpoint_or_shuffle(cards):
    df = cards.rows.withColumn(
        "target", expr("if(card_id = '20', null, target * spending)")
    )
    training_set = build_training_set(
        FeatureTable(df, cards.work), [STRATIFIED_FOLDS], 1
    )
    models = training_set.fit(RandomForest(trees=1, max_depth=2))
    predictions_df = training_set.predictions(prediction=models)
    assert training_set.vectors().count() == 39
    assert not any(
        columns & {"spending", VECTOR}
        for columns in get_shuffled_columns(predictions_df)
    )
    assert_same_rows(
        predictions_df,
        models.predict(training_set.rows).select(*predictions_df.columns),
        tolerance=0,
    )
