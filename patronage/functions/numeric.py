"""Row-level arithmetic. Missing values are always represented as null; NaN and infinities are converted to null."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

_LARGEST_EXACT_INTEGER = float(2**53)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. This relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def clip_upper(value: Column, upper: float) -> Column:
    """Cap a value at ``upper``. Unlike ``least``, this preserves nulls."""
    return when(value > upper, upper).otherwise(value)


def nullify_sentinels(value: Column, sentinels: Sequence) -> Column:
    """Replace sentinel values that mean "unknown" with null."""
    return when(~value.isin(*sentinels), value)


def round_float(value: Column, decimals: int) -> Column:
    """Round half away from zero in floating point, which is much cheaper than decimal ``round``."""
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    rounded = signum(value) * floor(scaled + 0.5) / scale
    return when(scaled < _LARGEST_EXACT_INTEGER, rounded).otherwise(value)


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the value's index among ``num_bins`` equal-width bins from ``low`` to ``high``. The last bin includes ``high``."""
    bin_index = floor(num_bins * (value - low) / (high - low))
    return (
        when(high > low, least(bin_index, lit(num_bins - 1))).otherwise(0).cast("int")
    )


def right_closed_bin(
    value: Column, edges: Sequence[float], include_lowest: bool = False
) -> Column:
    """Return the bin index k such that ``edges[k] < value <= edges[k + 1]``, or null if the value is out of range."""
    if not edges:
        return lit(None).cast("int")
    below_range = value < edges[0] if include_lowest else value <= edges[0]
    result = when(below_range, lit(None).cast("int"))
    for index, upper in enumerate(edges[1:]):
        result = result.when(value <= upper, index)
    return result


def row_statistics(columns: Sequence[Column]) -> dict[str, Column]:
    """Return the row-wise sum, mean, max, min and sample standard deviation of two or more columns.

    The sum and mean are null if any input is null; the other three ignore nulls.
    """
    total = sum_columns(columns)
    non_null_count = sum_columns(column.isNotNull().cast("int") for column in columns)
    non_null_mean = try_divide(
        sum_columns(zeroifnull(column) for column in columns), non_null_count
    )
    sum_of_squares = sum_columns(
        zeroifnull((column - non_null_mean) ** 2) for column in columns
    )
    return {
        "sum": total,
        "mean": total / len(columns),
        "max": greatest(*columns),
        "min": least(*columns),
        "std": when(non_null_count > 1, sqrt(sum_of_squares / (non_null_count - 1))),
    }
