"""Aggregations for histograms, density curves and scatter plots.

Each operator takes multiple series in long format and makes two passes over the data: one to compute the
ranges and one to count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
    zeroifnull,
)

from patronage.functions.numeric import equal_width_bin, finite
from patronage.operators.joins import lookup_join, materialize

# Beyond this many bandwidths, a Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39


def _filter_finite(df: DataFrame, *columns: str) -> DataFrame:
    for name in columns:
        df = df.filter(finite(col(name)).isNotNull())
    return df


def _steps(count: int):
    return explode(sequence(lit(0), lit(count - 1)))


def histogram(df: DataFrame, series_col: str, column: str, bins: int = 10) -> DataFrame:
    """Count each series' finite values in equal-width bins, including empty bins.

    The last bin includes the maximum. If all values are equal, the range is extended by 0.5 on each side.
    """
    values_df = _filter_finite(df.select(series_col, column), column)
    margin = when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    ranges_df = materialize(
        values_df.groupBy(series_col).agg(
            (F.min(column) - margin).alias("_low"),
            (F.max(column) + margin).alias("_high"),
        )
    )
    low = col("_low")
    high = col("_high")
    bin_index = col("bin")
    counts_df = (
        lookup_join(values_df, ranges_df, [series_col], "inner")
        .groupBy(series_col, equal_width_bin(col(column), low, high, bins).alias("bin"))
        .count()
    )
    return (
        ranges_df.withColumn("bin", _steps(bins))
        .join(counts_df, [series_col, "bin"], "left")
        .select(
            series_col,
            "bin",
            (low + bin_index * (high - low) / bins).alias("lower_edge"),
            (low + (bin_index + 1) * (high - low) / bins).alias("upper_edge"),
            zeroifnull("count").alias("row_count"),
        )
    )


def kernel_density(
    df: DataFrame,
    series_col: str,
    column: str,
    points: int = 100,
    bandwidth: float | None = None,
) -> DataFrame:
    """Estimate each series' Gaussian kernel density on a uniform grid extending three bandwidths past its range.

    The bandwidth defaults to Scott's rule: the sample standard deviation times ``n^(-1/5)``. Series with
    fewer than two distinct values are omitted. Each distinct value is evaluated once, and only at the grid
    points where its kernel is nonzero.
    """
    values_df = _filter_finite(df.select(series_col, column), column)
    kernel_width = (
        lit(float(bandwidth))
        if bandwidth
        else stddev_samp(column) * F.count("*") ** -0.2
    )
    grid_start = F.min(column) - 3 * kernel_width
    grid_end = F.max(column) + 3 * kernel_width
    grids_df = materialize(
        values_df.groupBy(series_col)
        .agg(
            F.count("*").alias("_values"),
            kernel_width.alias("bandwidth"),
            grid_start.alias("_start"),
            ((grid_end - grid_start) / (points - 1)).alias("_step"),
            (F.min(column) < F.max(column)).alias("_varies"),
        )
        .filter("_varies")
    )
    value = col(column)
    kernel_width = col("bandwidth")
    step = col("_step")
    x = col("_start") + col("point") * step
    grid_position = (value - col("_start")) / step
    cutoff_steps = _KERNEL_CUTOFF * kernel_width / step
    first_point = greatest(floor(grid_position - cutoff_steps), lit(0)).cast("int")
    last_point = least(ceil(grid_position + cutoff_steps), lit(points - 1)).cast("int")
    kernel_sums_df = (
        lookup_join(
            values_df.groupBy(series_col, column).count(),
            grids_df,
            [series_col],
            "inner",
        )
        .withColumn("point", explode(sequence(first_point, last_point)))
        .groupBy(series_col, "point")
        .agg(
            F.sum(col("count") * exp(-(((x - value) / kernel_width) ** 2) / 2)).alias(
                "_mass"
            )
        )
    )
    density = (
        zeroifnull("_mass") / col("_values") / (kernel_width * math.sqrt(2 * math.pi))
    )
    return (
        grids_df.withColumn("point", _steps(points))
        .join(kernel_sums_df, [series_col, "point"], "left")
        .select(
            series_col, "point", x.alias("x"), "bandwidth", density.alias("density")
        )
    )


def joint_distribution(
    df: DataFrame, series_col: str, x_col: str, y_col: str, bins: int = 20
) -> DataFrame:
    """Compute an equal-width 2D histogram per series, with ``rows`` and ``y_mean`` for each non-empty bin."""
    pairs_df = _filter_finite(df.select(series_col, x_col, y_col), x_col, y_col)
    ranges_df = pairs_df.groupBy(series_col).agg(
        F.min(x_col).alias("_x_low"),
        F.max(x_col).alias("_x_high"),
        F.min(y_col).alias("_y_low"),
        F.max(y_col).alias("_y_high"),
    )
    return (
        lookup_join(pairs_df, materialize(ranges_df), [series_col], "inner")
        .groupBy(
            series_col,
            equal_width_bin(col(x_col), col("_x_low"), col("_x_high"), bins).alias(
                "x_bin"
            ),
            equal_width_bin(col(y_col), col("_y_low"), col("_y_high"), bins).alias(
                "y_bin"
            ),
        )
        .agg(F.count("*").alias("rows"), avg(y_col).alias("y_mean"))
    )
