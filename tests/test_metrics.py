import numpy as np
import pytest

from patronage.operators import metrics
from patronage.operators.columns import create_local_df
from patronage.operators.correlation import CorrelationMatrix
from patronage.operators.moments import grouped_moments, moments


@pytest.fixture
def scored(spark):
    return create_local_df(
        spark,
        [(0, 0.1, 0), (0, 0.4, 1), (1, 0.4, 1), (1, 0.8, 1)],
        "y int, p double, flag int",
    )


def test_aggregate_metrics_match_expected_values(scored):
    errors = scored.agg(
        *(metric("y", "p") for metric in (metrics.rmse, metrics.mae, metrics.log_loss))
    ).first()
    assert tuple(errors) == pytest.approx((0.377492, 0.325, 0.438905), abs=1e-6)
    assert scored.agg(metrics.accuracy("y", "flag")).first()[0] == 0.75


def test_log_loss_clips_zero_probability(spark):
    loss = (
        create_local_df(spark, [(1, 0.0)], "y int, p double")
        .agg(metrics.log_loss("y", "p"))
        .first()[0]
    )
    assert loss == pytest.approx(-np.log(1e-15))


def test_roc_auc_counts_tied_scores_as_half(scored, many_partitions):
    assert metrics.roc_auc(scored, "y", "p").collect() == [(2, 2, 0.875)]
    assert metrics.roc_auc(scored.filter("y = 0"), "y", "p").collect() == [(0, 2, None)]
    curve = sorted(metrics.roc_curve(scored, "y", "p").collect())
    assert curve == [
        (0.1, 2, 2, 1.0, 1.0),
        (0.4, 2, 1, 1.0, 0.5),
        (0.8, 1, 0, 0.5, 0.0),
    ]


def test_confusion_matrix_always_has_four_cells(scored):
    cells = metrics.confusion_matrix(scored.filter("y = 1"), "y", "flag").collect()
    assert cells == [(0, 0, 0, None), (0, 1, 0, None), (1, 0, 0, 0.0), (1, 1, 2, 1.0)]


def test_moments_merge_accurately_across_partitions_with_large_mean(spark):
    values = np.random.default_rng(2).normal(size=(300, 3)) + [0, 1.5e9, 0]
    values[:, 2] = 0.1
    rows = [(index % 2, *row) for index, row in enumerate(values.tolist())]
    df = create_local_df(
        spark, rows, "fold int, a double, b double, c double"
    ).repartition(7)
    fold_moments = grouped_moments(df, ["a", "b", "c"], ["fold"])[1,]
    assert fold_moments.count == 150
    np.testing.assert_allclose(
        fold_moments.scatter / 149, np.cov(values[1::2].T), atol=1e-6
    )
    assert fold_moments.varies.tolist() == [True, True, False]
    assert moments(df.limit(0), ["a"]).count == 0


def test_correlation_pruning_respects_column_order_and_sign(spark):
    values = {
        "a": [1, 2, 3, 4, 5],
        "b": [2, 1, 3, 4, 5],
        "c": [2, 1, 3, 5, 4],
        "d": [5, 4, 3, 2, 1],
    }
    values |= {"flat": [7] * 5, "void": [None] * 5}
    df = create_local_df(
        spark,
        zip(*values.values(), strict=True),
        ", ".join(f"`{name}` int" for name in values),
    )
    correlations = CorrelationMatrix.of(df, df.columns)
    assert correlations.between("b", "c") == pytest.approx(0.9)
    assert (
        correlations.between("flat", "flat") is None
        and correlations.between("a", "void") is None
    )
    assert correlations.displaced_by(df.columns) == {"b": "a"}
