import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, lit, struct, transform
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from patronage.domain import DEFAULT_AS_OF, HOLIDAYS
from patronage.functions import coding, dates, numeric, parsing
from patronage.operators.columns import create_local_df, alias_expressions


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def evaluate(column_fn, values, data_type):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate


def test_non_finite_numbers_become_null(apply):
    assert apply(
        numeric.finite, [1.5, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.5, None, None, None, None]


def test_clip_upper_preserves_nulls_and_values_below_limit(apply):
    assert apply(
        lambda x: numeric.clip_upper(x, 0.8), [0.5, 6e6, None, -9.0], "double"
    ) == [0.5, 0.8, None, -9.0]


def test_round_float_preserves_large_values(apply):
    values = [0.1 + 0.2, -1.0000000004, 1 / 1024, 1_519_862_400.0, -1e300, None]
    expected = [0.3, -1.0, 0.000976563, 1_519_862_400.0, -1e300, None]
    assert apply(lambda x: numeric.round_float(x, 9), values, "double") == expected


def test_right_closed_bins(apply):
    values = [1.0, 2.0, 3.0, 3.5, None]
    assert apply(
        lambda x: numeric.right_closed_bin(x, [1, 2, 3]), values, "double"
    ) == [None, 0, 1, None, None]
    assert apply(
        lambda x: numeric.right_closed_bin(x, [1, 2, 2, 3], True), values, "double"
    ) == [0, 0, 2, None, None]
    assert apply(lambda x: numeric.right_closed_bin(x, []), [1.0], "double") == [None]


def test_row_statistics_null_handling(spark):
    df = create_local_df(
        spark, [(1.0, None, 3.0), (None, None, 2.0)], "a double, b double, c double"
    )
    two_value_stats, one_value_stats = df.select(
        *alias_expressions(numeric.row_statistics([df.a, df.b, df.c]))
    ).collect()
    assert two_value_stats == (None, None, 3.0, 1.0, pytest.approx(math.sqrt(2)))
    assert one_value_stats == (None, None, 2.0, 2.0, None)


def test_flags_are_matched_exactly(apply):
    flags = ["Y", "N", "y", " Y", "", None]
    assert apply(coding.yes_no, flags, "string") == [1, 0, None, None, None, None]
    assert apply(lambda x: coding.yes_no(x, default=0), flags, "string") == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_one_hot_returns_zeros_for_null_and_unknown_levels(spark):
    df = create_local_df(spark, [("A",), (None,), ("Z",)], "grade string")
    encoded_df = df.select(
        *alias_expressions(coding.one_hot_encode({"grade": ["A", "B"]}))
    )
    assert encoded_df.columns == ["grade_a", "grade_b"]
    assert encoded_df.collect() == [(1, 0), (0, 0), (0, 0)]
    with pytest.raises(ValueError, match="grade_a"):
        coding.one_hot_encode({"grade": ["A", "a"]})


def test_month_start_returns_null_for_malformed_months(apply):
    months = [
        "2017-06",
        "2017-6",
        "2017-13",
        "2017-00",
        " 2017-06",
        "2017-06\n",
        "2017-06-01",
        "",
        None,
    ]
    assert (
        apply(dates.month_start, months, "string") == [dt.date(2017, 6, 1)] + [None] * 8
    )


def test_calendar_label_boundaries(apply):
    hours = [dt.datetime(2018, 1, 5, hour) for hour in (3, 4, 12, 17, 22)]
    assert apply(dates.day_part, hours, "timestamp_ntz") == [
        "Night",
        "Morning",
        "Afternoon",
        "Evening",
        "Night",
    ]
    days = [dt.date(2018, 1, day) for day in (10, 11, 20, 21)]
    assert apply(dates.month_phase, days, "date") == ["Early", "Mid", "Mid", "End"]
    friday = [dt.date(2018, 1, 5)]
    assert apply(dates.weekend_flag, friday, "date") == [0]
    assert apply(
        lambda x: dates.weekend_flag(x, dates.LONG_WEEKEND), friday, "date"
    ) == [1]
    new_years = [dt.date(year, 1, 1) for year in (2016, 2017, 2018)]
    assert apply(lambda x: dates.holiday_flag(x, HOLIDAYS), new_years, "date") == [
        0,
        1,
        1,
    ]


def test_month_diff_rounds_down_for_purchases_after_as_of_date(apply):
    days = [DEFAULT_AS_OF + dt.timedelta(offset) for offset in (-30, -29, 0, 1)]
    assert apply(
        lambda x: dates.month_diff(x, lit(0), DEFAULT_AS_OF), days, "date"
    ) == [1, 0, 0, -1]


def test_seconds_until_ignores_dst_and_fractional_seconds(apply):
    dst_gap_timestamp = dt.datetime(2017, 10, 15, 0, 30, 5)
    expected = (dt.datetime(2018, 5, 1) - dst_gap_timestamp).total_seconds()
    timestamps = [dst_gap_timestamp, dst_gap_timestamp.replace(microsecond=900_000)]
    assert (
        apply(
            lambda x: dates.seconds_until(x, DEFAULT_AS_OF), timestamps, "timestamp_ntz"
        )
        == [expected] * 2
    )


def test_csv_fields(apply):
    lines = [
        "a,,b,",
        '"a,b","c""d",""',
        '"open',
        'a"b,c',
        '"a"b',
        '"' + 'x""' * 50_000 + '"',
    ]
    fields = apply(
        lambda x: transform(parsing.split_fields(x), parsing.field_text),
        lines,
        "string",
    )
    assert fields == [
        ["a", None, "b", None],
        ["a,b", 'c"d', None],
        None,
        None,
        None,
        ['x"' * 50_000],
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7, None: None},
            ["1.0", " 1", "1 ", "2147483648", "٣", "-"],
        ),
        (
            DoubleType(),
            {
                "1e-3": 0.001,
                ".5": 0.5,
                "5.": 5.0,
                "-inf": None,
                "nan": None,
                "1e999": None,
            },
            ["1,5", "1d", " 1", "0x1p3", ".", "Infinity"],
        ),
        (
            TimestampNTZType(),
            {"2017-10-15 00:30:00": dt.datetime(2017, 10, 15, 0, 30)},
            [
                "2017-02-30 00:00:00",
                "2017-01-01",
                "2017-01-01T00:00:00",
                "2017-01-01 24:00:00",
                "2017-01-01 23:59:60",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(apply, data_type, readable, unreadable):
    results = apply(
        lambda x: struct(*parsing.parse_value(x, data_type)),
        [*readable, *unreadable],
        "string",
    )
    assert results[: len(readable)] == [(value, False) for value in readable.values()]
    assert all(is_malformed for _, is_malformed in results[len(readable) :])
