"""Grouped aggregations, specified as a list of statistics per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from patronage.concurrency import run_concurrently
from patronage.functions import aggregates
from patronage.operators.bit_fields import BitFields
from patronage.operators.columns import (
    align_columns,
    alias_expressions,
    quoted,
    filter_not_null,
)
from patronage.operators.joins import left_join_blocks, with_salt_bucket_count

# A statistic is either a built-in name or a (name, function) pair, where the function maps a column's SQL
# to an aggregate SQL expression: for example ``("range", lambda x: f"max({x}) - min({x})")``.
Statistic = str | tuple[str, Callable[[str], str]]
AggregationSpec = Mapping[str, Sequence[Statistic]]

# Distinct counts use a bitmap for integer columns whose range spans at most this many values.
_MAX_BITMAP_BITS = 1024

_FIXED_SIZE_STATISTICS: dict[str, Callable[[str], str]] = {
    "size": lambda _: "count(*)",
    "count": "count({})".format,
    "sum": aggregates.total,
    "mean": aggregates.mean,
    "min": "min({})".format,
    "max": "max({})".format,
    "var": "var_samp({})".format,
    "std": "stddev_samp({})".format,
    "skew": aggregates.sample_skewness,
    "ptp": aggregates.day_span,
}


def _expand_spec(
    spec: AggregationSpec, prefix: str
) -> list[tuple[str, str, Statistic]]:
    return [
        (
            f"{prefix}{column}_{statistic if isinstance(statistic, str) else statistic[0]}",
            column,
            statistic,
        )
        for column, statistics in spec.items()
        for statistic in statistics
    ]


def output_names(spec: AggregationSpec, prefix: str = "") -> list[str]:
    """Return the names of the non-key columns that ``aggregate_by_spec`` produces, in order."""
    return [name for name, _, _ in _expand_spec(spec, prefix)]


def aggregate_by_spec(
    df: DataFrame,
    keys: Sequence[str],
    spec: AggregationSpec,
    prefix: str = "",
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Aggregate to one row per non-null key, with a ``{prefix}{column}_{statistic}`` column per spec entry.

    The built-in statistics are ``size`` (row count), ``count``, ``sum`` (0 if empty), ``mean``, ``min``,
    ``max``, the sample ``var``, ``std`` and ``skew``, ``ptp`` (days from earliest to latest), exact
    ``nunique``, and ``mode`` (the smallest value on ties). All except ``size`` ignore nulls.

    The statistics share one scan and one aggregation; see ``_prepare_distinct_counts`` for ``nunique``.
    ``derive`` adds derived columns for the other statistics after any row-level shuffle, which keeps the
    shuffled rows narrow. Modes need per-value state, so each uses a separate narrow aggregation by key
    *and* value.
    """
    df = filter_not_null(df, keys)
    outputs = _expand_spec(spec, prefix)
    prepared_df, distinct_count_exprs = _prepare_distinct_counts(df, keys, spec)
    shared_aggs, separate_aggs, blocks = {}, {}, []
    for name, column, statistic in outputs:
        if statistic == "nunique" and column in distinct_count_exprs:
            shared_aggs[name] = distinct_count_exprs[column]
        elif statistic == "nunique":
            separate_aggs[name] = count_distinct(column)
        elif statistic == "mode":
            blocks.append(
                group_mode(derive(df), keys, column).withColumnRenamed(column, name)
            )
        elif not isinstance(statistic, str):
            shared_aggs[name] = statistic[1](quoted(column))
        elif statistic in _FIXED_SIZE_STATISTICS:
            shared_aggs[name] = _FIXED_SIZE_STATISTICS[statistic](quoted(column))
        else:
            raise ValueError(f"unknown statistic {statistic!r} for column {column}")
    if separate_aggs:
        blocks.append(df.groupBy(*keys).agg(*alias_expressions(separate_aggs)))
    base_df = (
        derive(prepared_df).groupBy(*keys).agg(*alias_expressions(shared_aggs))
        if shared_aggs
        else df.select(*keys).distinct()
    )
    return align_columns(
        left_join_blocks(base_df, keys, *blocks), [*keys, *output_names(spec, prefix)]
    )


def _get_integer_ranges(df: DataFrame, integer_cols: Sequence[str]) -> dict[str, range]:
    """Return the value range of each integer column, or ``range(0, 1)`` if it has no non-null values."""
    bounds = (
        df.agg(
            *(array(F.min(name), F.max(name)) for name in map(quoted, integer_cols))
        ).first()
        if integer_cols
        else []
    )
    return {
        name: range(low or 0, (high or 0) + 1)
        for name, (low, high) in zip(integer_cols, bounds, strict=True)
    }


def _prepare_distinct_counts(
    df: DataFrame, keys: Sequence[str], spec: AggregationSpec
) -> tuple[DataFrame, dict[str, str]]:
    """Return the DataFrame to aggregate and, per column, an exact distinct-count expression with fixed-size state.

    Integer columns with a small range use a bitmap with one bit per value. One non-integer column is counted by
    flagging the first occurrence of each value, which requires a shuffle; the spec's integer columns are
    bit-packed for it. Any remaining columns are omitted and need a separate aggregation.
    """
    nunique_cols = [
        column for column, statistics in spec.items() if "nunique" in statistics
    ]
    integer_cols = [
        field.name
        for field in df.schema
        if field.name in spec and isinstance(field.dataType, IntegralType)
    ]
    flagged_col = next(
        (name for name in nunique_cols if name not in integer_cols), None
    )
    value_ranges, prepared_df = run_concurrently(
        df.sparkSession,
        lambda: _get_integer_ranges(
            df, [name for name in integer_cols if flagged_col or name in nunique_cols]
        ),
        lambda: with_salt_bucket_count(df, keys, "_pieces") if flagged_col else df,
    )
    count_exprs = {
        name: aggregates.count_distinct_in_range(quoted(name), value_range)
        for name, value_range in value_ranges.items()
        if name in nunique_cols
        and value_range.stop - value_range.start <= _MAX_BITMAP_BITS
    }
    if not flagged_col:
        return prepared_df, count_exprs
    bit_fields = BitFields.of(
        df,
        {
            name: value_range
            for name, value_range in value_ranges.items()
            if name not in keys
        },
    )
    return bit_fields.unpack(
        _flag_first_occurrences(bit_fields.pack(prepared_df), keys, flagged_col)
    ), count_exprs | {flagged_col: "count_if(_is_first)"}


def _flag_first_occurrences(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Repartition by key and set ``_is_first`` on one row per distinct non-null value of ``column`` in each key.

    Hot keys are salted into ``_pieces`` buckets by a hash of the value, so the flags still sum to the distinct
    count. Each bucket lands in one task, so a downstream aggregation shuffles one partial state per bucket.
    """
    salted_df = df.withColumn(
        "_piece", pmod(xxhash64(column), col("_pieces"))
    ).repartition(*keys, "_piece")
    # Lead with a hash: the sort falls back to full row comparisons when the first sort key's prefixes tie,
    # as they always do for periods and prefixed IDs.
    previous_value = lag(column).over(
        Window.partitionBy(xxhash64(*keys), *keys, "_piece").orderBy(column)
    )
    return salted_df.withColumn("_is_first", ~col(column).eqNullSafe(previous_value))


def group_mode(
    df: DataFrame, keys: Sequence[str], column: str, weight: Column | None = None
) -> DataFrame:
    """Return the most frequent non-null value per key, the smallest on ties. Keys with only nulls are omitted."""
    frequency = count("*") if weight is None else F.sum(weight)
    counts_df = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg((-frequency).alias("_rarity"))
    )
    return counts_df.groupBy(*keys).agg(
        F.min(struct("_rarity", column))[column].alias(column)
    )
