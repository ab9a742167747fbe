"""Null imputation: compute fill values from one DataFrame and apply them to any other."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from patronage.functions.aggregates import weighted_mean
from patronage.operators.cells import UnpivotedTable
from patronage.operators.columns import alias_expressions, quoted

# Maps each column name to its fill value, or to None if the column had no non-null values.
FillValues = dict[str, Any]


def compute_modes(
    df: DataFrame,
    columns: Sequence[str],
    weight: Column | int = 1,
    decimals: int | None = None,
) -> FillValues:
    """Return each column's most frequent non-null value, the smallest on ties.

    Values are counted with a shuffle rather than ``mode()``, whose aggregation state would hold all of a
    column's distinct values in one task. If ``decimals`` is set, floating-point values are rounded first,
    so that computed values differing only by rounding error are counted together.
    """
    unpivoted = UnpivotedTable.of(df, columns, weight)
    counts_df = (
        (unpivoted if decimals is None else unpivoted.rounded(decimals))
        .frequencies()
        .dropna("all", subset=unpivoted.slots)
    )
    modes_df = counts_df.groupBy("place").agg(
        F.min(struct(-col("weight"), *unpivoted.slots))
    )
    names = unpivoted.names
    modes = {
        names[index]: mode_row[unpivoted.slot_of[names[index]]]
        for index, mode_row in modes_df.collect()
    }
    return {name: modes.get(name) for name in columns}


def compute_means(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> FillValues:
    """Return the weighted mean of each column's non-null values."""
    mean_exprs = {
        name: weighted_mean(quoted(name), f"nvl2({quoted(name)}, _weight, 0)")
        for name in columns
    }
    return (
        df.withColumn("_weight", lit(weight))
        .agg(*alias_expressions(mean_exprs))
        .first()
        .asDict()
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with each column's fill value. Columns without a fill value are left unchanged."""
    replacements = {
        name: value if isinstance(value, (bool, int, float, str)) else str(value)
        for name, value in fill_values.items()
        if value is not None
    }
    return df.fillna(replacements) if replacements else df
