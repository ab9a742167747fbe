"""Tests for column helpers, aggregation, imputation, encoding and profiling on data small enough to check by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from patronage.functions.aggregates import weighted_squared_deviations
from patronage.operators import columns, compaction, distributions, encoding, profile
from patronage.operators.aggregate import aggregate_by_spec, group_mode
from patronage.operators.columns import create_local_df
from patronage.operators.impute import fill_nulls, compute_means, compute_modes
from tests.support import column


def test_align_columns_reports_all_missing_columns(spark):
    df = create_local_df(spark, [(1, 2)], "a int, b int")
    assert columns.align_columns(df, ["b", "a"]).collect() == [(2, 1)]
    with pytest.raises(
        columns.MissingColumnsError, match="scoring lacks the columns c, d"
    ):
        columns.align_columns(df, ["a", "c", "d"], "scoring")


def test_column_helpers_prefix_deduplicate_union_and_unpivot(spark):
    df = create_local_df(spark, [(1, 2, 3)], "id int, a int, b int")
    assert columns.prefix_columns(df, "new_", ["id"]).columns == [
        "id",
        "new_a",
        "new_b",
    ]
    assert columns.dedupe_columns(df.toDF("id", "a", "id")).first().asDict() == {
        "id": 1,
        "a": 2,
    }
    assert columns.union_all(df, df.select("b", "id"), df).collect() == [
        (1, 2, 3),
        (1, None, 3),
        (1, 2, 3),
    ]
    assert columns.to_long(df, ["id"], ["a", "b"]).collect() == [
        (1, "a", 2.0),
        (1, "b", 3.0),
    ]


def test_aggregation_handles_small_and_constant_groups(spark):
    groups = {
        "null": [None],
        "one": [1.0],
        "two": [1.0, 2.0],
        "flat": [0.1] * 3,
        "four": [1.0, 2.0, 4.0, 10.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (None, 5.0)
    ]
    spec = {
        "x": (
            "size",
            "sum",
            "mean",
            "nunique",
            "var",
            "skew",
            "mode",
            ("range", "max({0}) - min({0})".format),
        )
    }
    result_df = aggregate_by_spec(
        create_local_df(spark, rows, "key string, x double"), ["key"], spec, "p_"
    )
    assert result_df.columns[:3] == ["key", "p_x_size", "p_x_sum"]
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        "null": (1, 0.0, None, 0, None, None, None, None),
        "one": (1, 1.0, 1.0, 1, None, None, 1.0, 0.0),
        "two": (2, 3.0, 1.5, 2, 0.5, None, 1.0, 1.0),
        "flat": pytest.approx((3, 0.3, 0.1, 1, 0.0, 0.0, 0.1, 0.0)),
        "four": pytest.approx((4, 17.0, 4.25, 4, 16.25, 1.469335, 1.0, 9.0)),
    }


@pytest.mark.parametrize(
    "codes", [[*range(-75, 140)], [5], [-(2**63), 5, 2**63 - 1], [5, 1028], [5, 1029]]
)
def test_distinct_counts_are_exact_for_any_range_and_type(spark, codes):
    df = create_local_df(
        spark,
        [(1, code) for code in codes * 2] + [(1, None), (2, None), (3, 5)],
        "key int, x bigint",
    )
    df = df.selectExpr(
        "*", "string(x) AS text", "double(x) AS number", "int(null) AS absent"
    )
    counts_df = aggregate_by_spec(
        df, ["key"], dict.fromkeys(df.columns[1:], ["nunique"])
    )
    assert sorted(counts_df.collect()) == [
        (1, *[len(codes)] * 3, 0),
        (2, 0, 0, 0, 0),
        (3, 1, 1, 1, 0),
    ]


def test_aggregation_rejects_unknown_statistic(spark):
    with pytest.raises(ValueError, match="median"):
        aggregate_by_spec(spark.range(1), ["id"], {"id": ["median"]})


def test_weighted_group_mode(spark):
    df = create_local_df(
        spark,
        [(1, "a", 1), (1, "a", 1), (1, "b", 3), (2, None, 9)],
        "key int, grade string, w int",
    )
    assert group_mode(df, ["key"], "grade", col("w")).collect() == [(1, "b")]


def test_weighted_squared_deviations_preserve_precision_for_close_values(spark):
    values = [1000.000001, 1000.000002, 1000.000004]
    weights = [3, 1, 5]
    df = create_local_df(spark, zip(values, weights, strict=True), "x double, w bigint")
    repeated = np.repeat(values, weights)
    expected = ((repeated - repeated.mean()) ** 2).sum()
    assert df.selectExpr(weighted_squared_deviations("x", "w")).first()[
        0
    ] == pytest.approx(expected, 1e-5, 0)


def test_fill_values_are_fitted_on_train_and_applied_to_holdout(spark):
    schema = "n bigint, text string, day date, nothing double"
    day, large_int = dt.date(2017, 1, 1), 2**60 + 1
    train_df = create_local_df(
        spark,
        [
            (3, "b", day, None),
            (large_int, "B", None, None),
            (large_int, None, None, None),
        ],
        schema,
    )
    fill_values = compute_modes(train_df, train_df.columns)
    assert fill_values == {"n": large_int, "text": "B", "day": day, "nothing": None}
    holdout_df = create_local_df(
        spark, [(None, None, None, None), (1, "", None, 2.0)], schema
    )
    assert fill_nulls(holdout_df, fill_values).collect() == [
        (large_int, "B", day, None),
        (1, "", day, 2.0),
    ]


def test_fill_values_with_weights_and_rounding(spark):
    df = create_local_df(
        spark,
        [(0.1 + 0.2, 1), (0.3, 1), (0.2, 1), (0.9, 3), (None, 50)],
        "x double, w int",
    )
    assert compute_modes(df, ["x"]) == {"x": 0.2}
    assert compute_modes(df, ["x"], decimals=9) == {"x": 0.3}
    assert compute_modes(df, ["x"], col("w")) == {"x": 0.9}
    assert compute_means(df, ["x"], col("w")) == {"x": pytest.approx(3.5 / 6)}


def test_target_encoding_returns_null_for_unseen_categories(spark):
    train_df = create_local_df(
        spark, [(1, 1), (1, 0), (2, 0), (None, 1)], "code int, rare int"
    )
    scoring_df = create_local_df(spark, [(1,), (2,), (3,), (None,)], "code int")
    encoded_df = encoding.target_encode(
        scoring_df, "code", encoding.fit_target_encoding(train_df, "code", "rare")
    )
    assert column(encoded_df, "code") == [0.5, 0.0, None, None]


def test_fit_vocabulary_enforces_max_levels(spark):
    df = create_local_df(spark, [("b",), ("a",), (None,), ("b",)], "grade string")
    assert encoding.fit_vocabulary(df, "grade") == ["a", "b"]
    with pytest.raises(ValueError, match="more than 1 levels"):
        encoding.fit_vocabulary(df, "grade", max_levels=1)


def test_downcasting_requires_values_strictly_within_type_bounds(spark):
    df = create_local_df(
        spark,
        [
            (0, 0, -128, 2**31 - 1, 0.5, 0.5, 1e39, None),
            (126, 127, 0, 0, math.nan, math.inf, 0.0, None),
        ],
        "a int, b bigint, c int, d int, e double, f double, g double, h bigint",
    )
    choices = compaction.choose_types(df)
    expected = [
        "tinyint",
        "smallint",
        "smallint",
        "bigint",
        "float",
        "double",
        "double",
        "bigint",
    ]
    assert [choice.compact_type for choice in choices] == expected
    assert [
        dtype for _, dtype in compaction.downcast_types(df, choices).dtypes
    ] == expected
    lossless_choices = compaction.choose_types(df, narrow_doubles=False)
    assert (
        dict(compaction.downcast_types(df, lossless_choices).dtypes)["e"]
        == lossless_choices[4].compact_type
        == "double"
    )


def test_profiles_list_columns_of_empty_dataframe(spark):
    empty_df = create_local_df(spark, [], "a string, b double")
    assert profile.distinct_report(empty_df).collect() == [
        ("a", "string", 0, 0, 0),
        ("b", "double", 0, 0, 0),
    ]
    assert column(profile.table_profile(empty_df), "row_count") == [0, 0]
    assert profile.missing_report(empty_df).collect() == []
    assert profile.condition_percentages(
        empty_df, {"positive": col("b") > 0}
    ).collect() == [("positive", 0, 0, None)]


def test_distributions_handle_constant_series(spark):
    df = create_local_df(
        spark,
        [("flat", 2.0), ("flat", 2.0), ("void", math.nan)],
        "series string, x double",
    )
    bins = sorted(distributions.histogram(df, "series", "x", bins=2).collect())
    assert bins == [("flat", 0, 1.5, 2.0, 0), ("flat", 1, 2.0, 2.5, 2)]
    assert distributions.kernel_density(df, "series", "x").collect() == []


def test_kernel_density_with_extreme_outlier_matches_numpy_reference(spark):
    values = np.array([0.0, 0.1, 0.1, 0.4, 500.0])
    df = create_local_df(
        spark, [("s", value) for value in values], "series string, v double"
    )
    curve = distributions.kernel_density(
        df, "series", "v", points=50, bandwidth=2.0
    ).collect()
    assert len(curve) == 50
    for point in curve:
        expected = np.exp(-(((point.x - values) / 2) ** 2) / 2).mean() / (
            2 * math.sqrt(2 * math.pi)
        )
        assert point.density == pytest.approx(expected, rel=1e-9, abs=1e-300)
