"""Tests for learners, fold models and hyperparameter search, using NumPy references on synthetic data."""

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql.functions import avg, col, expr, floor

from patronage.models import search
from patronage.models.boosting import BoostedClassifier, BoostedRegressor, best_round
from patronage.models.linear import BayesianRidge, LeastSquares, out_of_fold_rmse
from patronage.models.presets import (
    FOREST_SPACE,
    DEFAULT_MODEL_SETTINGS,
    LOW_RISK_SPACE,
    LOYALTY_BOOSTER,
    Settings,
)
from patronage.models.store import load_models, save_models
from patronage.models.training import HELD_OUT, FoldSplit, TrainingSet, feature_vector
from patronage.models.trees import RandomForest, SparkLearner, VectorLearner
from patronage.operators.columns import MissingColumnsError, create_local_df
from patronage.operators.moments import Moments
from patronage.operators.sampling import FoldSpec
from patronage.sources import files
from tests.support import assert_same_rows, column, to_pandas, get_physical_plan

FEATURES = ["a", "b", "noise"]
RNG = np.random.default_rng(5)
X = RNG.normal(size=(240, 3))
Y = 3 * X[:, 0] - X[:, 1] + 2 + RNG.normal(size=240)
FOLD_IDS = np.arange(240) % 3


@pytest.fixture(scope="module")
def training(spark):
    """Return a training set with 240 labelled rows in three folds and one unlabelled row to score."""
    rows = [(i, *X[i], Y[i], int(FOLD_IDS[i])) for i in range(240)]
    schema = "id int, a double, b double, noise double, y double, fold int"
    df = create_local_df(spark, [*rows, (240, 1.0, 1.0, None, None, None)], schema)
    return TrainingSet(df, FEATURES, "y", [FoldSpec("fold", 3)], key="id")


def add_intercept_column(features):
    return np.column_stack([features, np.ones(len(features))])


def predictions(training, models):
    return to_pandas(training.predictions(p=models)).sort_values("id").p.to_numpy()


def test_least_squares_handles_constant_collinear_and_underdetermined_inputs():
    features = np.column_stack(
        [X, X[:, 0], X[:, 0] + X[:, 1], np.full(240, 0.1), 1.5e9 + 1e5 * X[:, 2] ** 2]
    )
    model = LeastSquares().solve(Moments.of(np.column_stack([features, Y])))
    full_rank_design = add_intercept_column(np.column_stack([X, X[:, 2] ** 2]))
    expected = full_rank_design @ np.linalg.lstsq(full_rank_design, Y)[0]
    np.testing.assert_allclose(
        features @ model.weights + model.intercept, expected, atol=1e-8
    )
    underdetermined = LeastSquares().solve(
        Moments.of(np.column_stack([features, Y])[:3])
    )
    np.testing.assert_allclose(
        features[:3] @ underdetermined.weights + underdetermined.intercept,
        Y[:3],
        atol=1e-8,
    )


def test_ridge_penalises_standardised_weights():
    standardised = (X - X.mean(axis=0)) / X.std(axis=0)
    expected = np.linalg.solve(
        standardised.T @ standardised / 240 + 0.5 * np.eye(3), standardised.T @ Y / 240
    )
    model = LeastSquares(penalty=0.5).solve(Moments.of(np.column_stack([X, Y])))
    np.testing.assert_allclose(model.weights * X.std(axis=0), expected)


@pytest.mark.parametrize("units", [[1, 1, 1], [0.1, 1, 1e8]])
def test_bayesian_ridge_matches_numpy_reference(units):
    x = (X[:30] - X[:30].mean(axis=0)) * units
    y = Y[:30] - Y[:30].mean()
    noise_precision, weight_precision, prev_weights = 30 / (y @ y), 1.0, np.inf
    while True:
        weights = (
            np.linalg.inv(x.T @ x + weight_precision / noise_precision * np.eye(3))
            @ x.T
            @ y
        )
        effective_dof = sum(
            noise_precision * e / (weight_precision + noise_precision * e)
            for e in np.linalg.svdvals(x) ** 2
        )
        weight_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (30 - effective_dof + 2e-6) / (
            ((y - x @ weights) ** 2).sum() + 2e-6
        )
        if np.abs(weights - prev_weights).sum() < 1e-3:
            break
        prev_weights = weights
    model = BayesianRidge().solve(Moments.of(np.column_stack([X * units, Y])[:30]))
    np.testing.assert_allclose(
        model.weights,
        np.linalg.inv(x.T @ x + weight_precision / noise_precision * np.eye(3))
        @ x.T
        @ y,
    )
    assert (model.noise_precision, model.weight_precision) == pytest.approx(
        (noise_precision, weight_precision)
    )


def test_bayesian_ridge_handles_constant_label():
    model = BayesianRidge().solve(Moments.of(np.column_stack([X, np.full(240, -33.1)])))
    assert (model.weights, model.intercept, model.noise_precision) == (
        [0.0] * 3,
        -33.1,
        None,
    )


@pytest.mark.parametrize(
    "learner", [lambda: LeastSquares(), lambda: SparkLearner(LinearRegression())]
)
def test_predictions_are_out_of_fold(training, learner):
    weights = np.array(
        [
            np.linalg.lstsq(
                add_intercept_column(X[FOLD_IDS != fold]), Y[FOLD_IDS != fold]
            )[0]
            for fold in range(3)
        ]
    )
    expected = [
        *(add_intercept_column(X) * weights[FOLD_IDS]).sum(axis=1),
        weights.mean(axis=0) @ [1, 1, 0, 1],
    ]
    np.testing.assert_allclose(
        predictions(training, training.fit(learner())), expected, atol=1e-5
    )


def test_rmse_from_moments_matches_row_level_rmse(training):
    models = training.fit(LeastSquares(penalty=0.3))
    expected = np.sqrt(np.mean((predictions(training, models)[:240] - Y) ** 2))
    assert out_of_fold_rmse(training, models) == pytest.approx(expected)


def test_feature_vectors_ignore_rounding_error_and_stay_finite(spark):
    df = create_local_df(
        spark,
        [(0.1 + 0.2, 1e-17, -1e300), (0.3, None, -1e299)],
        "a double, b double, c double",
    )
    first, second = column(
        df.select(feature_vector(df.columns).alias("vector")), "vector"
    )
    assert first == second and np.isfinite(first).all()


def test_training_set_rejects_label_as_feature(training):
    with pytest.raises(ValueError, match="cannot be features"):
        TrainingSet(training.rows, ["a", "y"], "y", key="id")


@pytest.mark.parametrize(
    "learner",
    [
        BayesianRidge(),
        RandomForest(trees=3, max_depth=3),
        BoostedRegressor(rounds=2, max_depth=3, patience=1),
        BoostedClassifier(rounds=3, max_depth=2),
    ],
)
def test_save_and_load_preserves_predictions(spark, training, tmp_path, learner):
    binary_label_df = training.rows.withColumn("y", expr("int(y > 2)"))
    training = TrainingSet(binary_label_df, FEATURES, "y", training.assignments, "id")
    models = training.fit(learner)
    save_models(spark, models, str(tmp_path))
    loaded_models = load_models(spark, str(tmp_path))
    reordered_df = training.rows.select(*reversed(training.rows.columns))
    expected_df = training.predictions(p=models).select("id", "p")
    assert_same_rows(
        loaded_models.predict(reordered_df, "p").select("id", "p"),
        expected_df,
        tolerance=0,
    )
    with pytest.raises(MissingColumnsError, match="noise"):
        loaded_models.predict(reordered_df.drop("noise"))
    with pytest.raises(FileNotFoundError, match="no models"):
        load_models(spark, str(tmp_path / "elsewhere"))


def test_best_round_ignores_losses_after_early_stopping():
    assert best_round([5, 4, 4, 4, 1], patience=2) == 2
    assert best_round([5, 4, 6, 3, 2], patience=2) == 5
    assert best_round([1, 2], patience=200) == 1


def test_early_stopping_truncates_booster_to_best_round(training):
    split = FoldSplit("fold", 0)
    booster = BoostedRegressor(
        rounds=12, patience=1, max_depth=2, min_leaf=1, learning_rate=1.0
    )
    validation_rmse = np.sqrt(
        booster.boost(training.split_rows(split), "y").left_out_losses
    )
    best_num_rounds = int(np.argmin(validation_rmse)) + 1
    assert len(validation_rmse) == best_num_rounds + 1 < 12

    early_stop_preds = predictions(training, training.fit(booster, [split]))
    refit_preds = predictions(
        training,
        training.fit(replace(booster, rounds=best_num_rounds, patience=None), [split]),
    )
    np.testing.assert_allclose(early_stop_preds, refit_preds)
    assert np.sqrt(np.nanmean((early_stop_preds[:240] - Y) ** 2)) == pytest.approx(
        validation_rmse[best_num_rounds - 1]
    )


def fit_reference_tree(x, response, weight, depth):
    """Return the fitted values of a regression tree using exhaustive split search and at least 20 rows per leaf."""

    def weighted_sse(mask):
        return (
            weight[mask]
            @ (response[mask] - np.average(response[mask], weights=weight[mask])) ** 2
        )

    fitted = np.full(len(x), np.average(response, weights=weight))
    split_masks = [
        values <= threshold
        for values in x.T
        for threshold in np.unique(values)
        if 20 <= (values <= threshold).sum() <= len(x) - 20
    ]
    if depth and split_masks:
        left_mask = min(
            split_masks, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask)
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = fit_reference_tree(
                x[mask], response[mask], weight[mask], depth - 1
            )
    return fitted


def with_low_cardinality_features(training, label_expr="y"):
    """Return a training set with features binned coarsely enough that Spark evaluates every possible split."""
    binned_df = training.rows.withColumns(
        {name: floor(2 * col(name)) for name in FEATURES} | {"y": expr(label_expr)}
    )
    return TrainingSet(binned_df, FEATURES, "y", key="id")


def test_boosted_regressor_matches_numpy_reference(spark, training):
    expected = np.full(240, Y.mean())
    binned_training = with_low_cardinality_features(training)
    for _ in range(10):
        expected += 0.3 * fit_reference_tree(
            np.floor(2 * X), Y - expected, np.ones(240), depth=3
        )
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    models = binned_training.fit(
        BoostedRegressor(rounds=10, max_depth=3, learning_rate=0.3)
    )
    np.testing.assert_allclose(predictions(binned_training, models)[:240], expected)
    assert set(spark._jsc.getPersistentRDDs()) <= initial_rdd_ids


@pytest.mark.parametrize("balanced", [False, True])
def test_classifier_takes_newton_steps_from_prior_log_odds(training, balanced):
    label = (Y > 4).astype(int)
    binned_training = with_low_cardinality_features(training, "int(y > 4)")
    weight = 1 / np.bincount(label)[label] if balanced else np.ones(240)
    odds = np.full(240, (weight @ label) / (weight @ (1 - label)))
    for _ in range(3):
        probs = odds / (1 + odds)
        hessian = probs * (1 - probs)
        odds *= np.exp(
            0.3
            * fit_reference_tree(
                np.floor(2 * X), (label - probs) / hessian, weight * hessian, depth=2
            )
        )
    models = binned_training.fit(
        BoostedClassifier(rounds=3, max_depth=2, learning_rate=0.3, balanced=balanced)
    )
    np.testing.assert_allclose(
        predictions(binned_training, models)[:240], odds / (1 + odds)
    )


def test_booster_retains_one_checkpoint_and_cleans_up_after_training(
    spark, training, monkeypatch
):
    def list_checkpoints() -> set[str]:
        return set(files.list_names(spark, spark.sparkContext.getCheckpointDir()))

    def spy_keep(checkpoint, df):
        checkpointed_df = original_keep(checkpoint, df)
        checkpoint_counts.append(len(list_checkpoints() - initial_checkpoints))
        return checkpointed_df

    train_df = training.split_rows(None)
    original_keep = files.RollingCheckpoint.keep
    initial_checkpoints = list_checkpoints()
    checkpoint_counts = []
    monkeypatch.setattr("patronage.models.boosting._ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(files.RollingCheckpoint, "keep", spy_keep)
    run = BoostedRegressor(rounds=7, max_depth=1).boost(train_df, training.label)
    assert (
        checkpoint_counts == [1, 1, 1] and not list_checkpoints() - initial_checkpoints
    )
    mse = (
        run.model.transform(train_df)
        .agg(avg((col(training.label) - col("prediction")) ** 2))
        .first()[0]
    )
    assert mse == pytest.approx(run.fitted_losses[-1])


def test_small_learning_rate_barely_improves_on_mean_baseline(training):
    models = training.fit(
        BoostedRegressor(rounds=5, max_depth=8, learning_rate=0.0001), [None]
    )
    assert (
        0.999 * Y.std()
        < np.sqrt(np.mean((predictions(training, models)[:240] - Y) ** 2))
        < Y.std()
    )


def test_booster_respects_min_split_gain(spark, training, tmp_path):
    gains = {}
    for min_gain in (0.0, 1.0):
        models = training.fit(
            BoostedRegressor(rounds=1, max_depth=4, min_split_gain=min_gain), [None]
        )
        save_models(spark, models, str(tmp_path / str(min_gain)))
        nodes_df = spark.read.parquet(
            str(tmp_path / str(min_gain) / "model_0/data")
        ).select("nodeData.*")
        gains[min_gain] = column(nodes_df.where("leftChild >= 0"), "gain")
    assert min(gains[0.0]) < 1.0 <= min(gains[1.0])


@pytest.mark.parametrize(("rows", "tasks"), [(2500, 1), (10_000, 2), (250_000, 10)])
def test_training_partition_count_depends_only_on_row_count(spark, rows, tasks):
    df = spark.range(rows).selectExpr("id", "id AS a", "id AS y")
    assert (
        TrainingSet(df, ["a"], "y", key="id").split_rows(None).rdd.getNumPartitions()
        == tasks
    )


@pytest.mark.parametrize("balanced", [False, True])
def test_classifier_returns_probabilities_with_single_class_training_data(
    training, balanced
):
    learner = BoostedClassifier(
        rounds=2, max_depth=2, learning_rate=0.5, balanced=balanced
    )
    binary_label_df = training.rows.withColumn(
        "y", ((col("a") > 0) & (col("fold") == 0)).cast("int")
    )
    binary_training = TrainingSet(
        binary_label_df, FEATURES, "y", training.assignments, key="id"
    )
    probs = predictions(binary_training, binary_training.fit(learner))[:240]
    assert (probs[FOLD_IDS == 0] == 0).all() and ((0 <= probs) & (probs <= 1)).all()
    assert (
        probs[(FOLD_IDS > 0) & (X[:, 0] > 0)].mean()
        > probs[(FOLD_IDS > 0) & (X[:, 0] < 0)].mean() + 0.3
    )


def test_param_grid_samples_are_unique_and_seeded():
    grid = {"depth": (1, 2, 3), "trees": (10, 20)}
    samples = search.sample_param_grid(grid, 10, seed=1)
    assert len({tuple(params.values()) for params in samples}) == len(samples) == 6
    assert (
        samples
        == search.sample_param_grid(grid, 10, seed=1)
        != search.sample_param_grid(grid, 10, seed=2)
    )
    assert search.rank_trials([0.3, 0.1, 0.3]) == [2, 1, 3]


def test_bayesian_search_outperforms_random_search_with_same_budget():
    def loss(params):
        return (params["share"] - 0.3) ** 2 + ((params["depth"] - 7) / 10) ** 2

    bounds = {"share": (0.0, 1.0), "depth": (1, 11)}
    bayesian_runs = [
        search.bayesian_search(loss, bounds, 12, seed) for seed in range(5)
    ]
    random_runs = [
        search.bayesian_search(loss, bounds, 0, seed, random_trials=14)
        for seed in range(5)
    ]
    assert [trial.guided for trial in bayesian_runs[0]] == [False] * 2 + [True] * 12
    assert all(
        type(trial.settings["depth"]) is int and 1 <= trial.settings["depth"] <= 11
        for trial in bayesian_runs[0]
    )
    bayesian_loss, random_loss = (
        sum(min(trial.loss for trial in run) for run in runs)
        for runs in (bayesian_runs, random_runs)
    )
    assert bayesian_loss < random_loss / 10


def test_model_settings_limits_only_reduce_model_size():
    assert (
        DEFAULT_MODEL_SETTINGS.sized(LOYALTY_BOOSTER) == LOYALTY_BOOSTER
        and DEFAULT_MODEL_SETTINGS.sized_space(FOREST_SPACE) == FOREST_SPACE
    )
    assert Settings(max_rounds=50).sized(LOYALTY_BOOSTER) == replace(
        LOYALTY_BOOSTER, rounds=50
    )
    assert Settings(max_rounds=5, max_search_rounds=30).sized_space(
        LOW_RISK_SPACE
    ).bounds["rounds"] == (10, 30)
    with pytest.raises(ValueError, match="at least 12"):
        Settings(max_trees=10).sized_space(FOREST_SPACE)


def test_booster_does_not_cache_copy_of_feature_vectors(spark, training, monkeypatch):
    def spy_fit(estimator, df):
        new_rdd_ids.append(set(spark._jsc.getPersistentRDDs()) - initial_rdd_ids)
        return original_fit(estimator, df)

    train_df = training.split_rows(None)
    original_fit = RandomForestRegressor.fit
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    new_rdd_ids = []
    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    BoostedRegressor(rounds=3, max_depth=1).boost(train_df, training.label)
    assert new_rdd_ids == [set()] * (1 + 3)


@pytest.mark.parametrize(("patience", "needed"), [(None, "false"), (1, HELD_OUT)])
def test_fold_models_compute_only_losses_needed_for_early_stopping(
    training, patience, needed
):
    class LossCheckingRegressor(BoostedRegressor):
        def objective(self, mean_label):
            base = super().objective(mean_label)
            return base._replace(
                loss=f"if({needed}, {base.loss}, raise_error('a needless loss was measured'))"
            )

    split = FoldSplit("fold", 0)
    params = {"rounds": 2, "max_depth": 1, "patience": patience}
    split_df = training.split_rows(split)
    with_curves = BoostedRegressor(**params).boost(split_df, "y").model
    without_curves = LossCheckingRegressor(**params).fit_one(split_df, "y", 0)
    assert column(without_curves.transform(split_df), "prediction") == column(
        with_curves.transform(split_df), "prediction"
    )


def test_feature_vector_avoids_higher_order_functions(spark):
    values = {
        "a": "0.1D",
        "b c": "double('nan')",
        "d": "double('-inf')",
        "e": "double(null)",
        "f": "1234567891",
    }
    df = spark.range(1).select(
        *(expr(f"id + {value}").alias(name) for name, value in values.items())
    )
    vectors_df = df.select(feature_vector(df.columns).alias("vector"))
    float32_max = np.finfo(np.float32).max
    assert "lambdafunction" not in get_physical_plan(vectors_df)
    assert (
        list(vectors_df.first().vector)
        == np.float32([0.1, float32_max, -float32_max, 0, 1234567891]).tolist()
    )


@pytest.mark.parametrize(("tasks_per_core", "side_by_side"), [(1, 3), (4, 1)])
def test_fits_run_sequentially_when_they_saturate_the_cluster(
    spark, training, monkeypatch, tasks_per_core, side_by_side
):
    class ConcurrencyTrackingLearner(VectorLearner):
        def fit_one(self, df, label, model_index):
            active_fits.add(model_index)
            time.sleep(0.5)
            active_counts.append(len(active_fits))
            active_fits.remove(model_index)

    active_fits = set()
    active_counts = []
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "patronage.models.training._tasks_for", lambda row_count: num_tasks
    )
    TrainingSet(training.rows, FEATURES, "y", training.assignments, "id").fit(
        ConcurrencyTrackingLearner()
    )
    assert (len(active_counts), max(active_counts)) == (3, side_by_side)


@pytest.mark.parametrize(("rounds", "passes"), [(3, 1), (9, 2)])
def test_loss_evaluation_is_batched_when_early_stopping_cannot_trigger(
    training, monkeypatch, rounds, passes
):
    def spy_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    split_df = training.split_rows(FoldSplit("fold", 0))
    plans = []
    original_collect = type(split_df).collect
    monkeypatch.setattr(type(split_df), "collect", spy_collect)
    run = BoostedRegressor(rounds=rounds, max_depth=1, patience=20).boost(
        split_df, "y", curves=False
    )
    assert (
        sum("FILTER (WHERE" in plan for plan in plans) == passes
        and len(run.left_out_losses) == rounds
    )
    mse = (
        run.model.transform(split_df.where(HELD_OUT))
        .agg(expr("avg(pow(y - prediction, 2))"))
        .first()[0]
    )
    assert mse == pytest.approx(min(run.left_out_losses))


@pytest.mark.parametrize("patience", [2, 3])
def test_no_rounds_are_fitted_after_early_stopping(training, patience):
    booster = BoostedRegressor(
        rounds=30, patience=patience, max_depth=4, min_leaf=1, learning_rate=1.0
    )
    run = booster.boost(training.split_rows(FoldSplit("fold", 0)), "y", curves=False)
    assert run.best_round == np.argmin(run.left_out_losses) + 1
    assert len(run.left_out_losses) == run.best_round + patience < 30


@pytest.mark.parametrize(("patience", "kept_rows"), [(None, 160), (20, 240)])
def test_booster_checkpoints_only_rows_needed_by_later_rounds(
    training, monkeypatch, patience, kept_rows
):
    def spy_keep(checkpoint, df):
        row_counts.append(df.count())
        return original_keep(checkpoint, df)

    row_counts = []
    original_keep = files.RollingCheckpoint.keep
    monkeypatch.setattr("patronage.models.boosting._ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(files.RollingCheckpoint, "keep", spy_keep)
    training.fit(
        BoostedRegressor(rounds=4, max_depth=1, patience=patience),
        [FoldSplit("fold", 0)],
    )
    assert row_counts == [kept_rows]
