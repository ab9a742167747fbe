"""Exact percentiles, quantile bins and box plot statistics.

Spark's ``percentile`` collects every distinct value of a group in one task. This module uses a distributed
value count and running totals instead, so a group may be as large as the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from patronage.functions.numeric import right_closed_bin
from patronage.operators.joins import lookup_join, materialize
from patronage.operators.ordering import running_totals


def _cumulative_value_counts(
    df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's distinct values with their row counts and cumulative row counts."""
    counts = (
        df.filter(isnotnull(column))
        .groupBy(*by, col(column).cast("double").alias("_value"))
        .agg(count("*").alias("_rows"))
    )
    return running_totals(counts, ["_value"], {"_through": col("_rows")}, by)


def _interpolate_percentiles(
    cumulative_counts: DataFrame, percents: Sequence[float], by: Sequence[str]
) -> DataFrame:
    scaled_index = (col("_through_total") - 1) * col("percent")
    fraction = scaled_index % 100 / 100
    lower_index = floor(scaled_index / 100)
    upper_index = ceil(scaled_index / 100)
    first_index = col("_through") - col("_rows")
    last_index = col("_through") - 1
    low, high = F.min("_value"), F.max("_value")
    return (
        cumulative_counts.withColumn("percent", explode(lit(list(percents))))
        .filter(
            lower_index.between(first_index, last_index)
            | upper_index.between(first_index, last_index)
        )
        .groupBy(*by, "percent")
        .agg((low + F.max(fraction) * (high - low)).alias("value"))
    )


def percentiles(
    df: DataFrame, column: str, percents: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact percentiles as ``percent`` and ``value`` rows for each group with non-null values.

    For n sorted non-null values, the percentile is the value at zero-based index ``(n - 1) * percent / 100``,
    interpolated linearly between its neighbours.
    """
    return _interpolate_percentiles(
        _cumulative_value_counts(df, column, by), percents, by
    )


def quantile_bins(
    df: DataFrame,
    column: str,
    output_col: str,
    num_bins: int = 10,
    include_lowest: bool = False,
    rank_error: float = 0.0,
) -> DataFrame:
    """Add the zero-based index of each value's equal-frequency bin.

    Bins are right-closed, so the minimum value has no bin unless ``include_lowest`` is set. A positive
    ``rank_error`` takes the edges from a single-pass sketch instead of exact percentiles. The input is read
    twice: checkpoint it first if it is expensive to compute or contains non-deterministic floating-point sums.
    """
    if rank_error:
        edges = df.approxQuantile(
            column, [i / num_bins for i in range(num_bins + 1)], rank_error
        )
    else:
        edges_df = percentiles(
            df, column, [100 * i / num_bins for i in range(num_bins + 1)]
        )
        edges = [row.value for row in sorted(edges_df.collect())]
    return df.withColumn(
        output_col, right_closed_bin(col(column), edges, include_lowest)
    )


def box_statistics(
    df: DataFrame, column: str, by: Sequence[str], count_col: str = "rows"
) -> DataFrame:
    """Compute each group's row count, quartiles, whiskers and outlier count.

    The whiskers are the most extreme values within 1.5 interquartile ranges of the box.
    """
    cumulative_counts = _cumulative_value_counts(
        df.withColumn("_box", struct(*by)), column, ["_box"]
    )
    quartiles = {"q1": 25, "median": 50, "q3": 75}
    quartiles_df = (
        _interpolate_percentiles(cumulative_counts, list(quartiles.values()), ["_box"])
        .groupBy("_box")
        .agg(
            *(
                F.max(when(col("percent") == pct, col("value"))).alias(q)
                for q, pct in quartiles.items()
            )
        )
    )
    value = col("_value")
    fence_offset = 1.5 * (col("q3") - col("q1"))
    is_inlier = value.between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        lookup_join(
            cumulative_counts.select("_box", "_value", "_rows"),
            materialize(quartiles_df),
            ["_box"],
            "inner",
        )
        .groupBy(*(col("_box")[name].alias(name) for name in by))
        .agg(
            F.sum("_rows").alias(count_col),
            *(F.max(name).alias(name) for name in quartiles),
            F.min(when(is_inlier, value)).alias("lower_whisker"),
            F.max(when(is_inlier, value)).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("_rows"))).alias("outliers"),
        )
    )
