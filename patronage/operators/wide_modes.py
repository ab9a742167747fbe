"""Per-column modes for wide tables of doubles.

Unpivoting to one row per cell would cost a hash lookup per cell. Instead, tasks count whole columns by sorting
and shuffle each column's distinct values as arrays.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from patronage.operators.columns import double_array

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 4
# Each column's values are hash-partitioned into one bucket per this many rows, to bound what a task aggregates.
_ROWS_PER_SHARE = 500_000
_VALUE_COUNTS_SCHEMA = (
    "place bigint, share bigint, values array<double>, counts array<int>"
)


def _round_values(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round values to match ``round_float``, normalising -0 to 0."""
    scale = 10.0**decimals
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.abs(values) * scale
        rounded = np.where(
            scaled < 2.0**53, np.sign(values) * np.floor(scaled + 0.5) / scale, values
        )
    return rounded + 0.0


def _count_values(
    column_index: int, column_values: np.ndarray, decimals: int, num_buckets: int
) -> pa.RecordBatch:
    """Return one row per non-empty hash bucket, with its distinct rounded values and their counts."""
    raw_values, counts = np.unique(column_values, return_counts=True)
    values, inverse = np.unique(
        _round_values(raw_values, decimals), return_inverse=True
    )
    counts = np.bincount(inverse, counts)
    bucket_ids = (
        (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32) * num_buckets
        >> 32
    ).astype(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    distinct_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    offsets = np.append(starts, len(values)).astype(np.int32)
    return pa.record_batch(
        {
            "place": np.full(len(distinct_buckets), column_index, np.int64),
            "share": distinct_buckets,
            "values": pa.ListArray.from_arrays(offsets, values[order]),
            "counts": pa.ListArray.from_arrays(offsets, counts[order].astype(np.int32)),
        }
    )


def _extract_column_values(rows: pa.ListArray) -> list[np.ndarray]:
    """Return one array of values per column, dropping nulls and NaN."""
    matrix = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return [
        column[valid_mask]
        for column, valid_mask in zip(matrix.T, ~np.isnan(matrix).T, strict=True)
    ]


def _count_values_in_batches(
    batches: Iterator[pa.RecordBatch], decimals: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    batch_columns = (
        _extract_column_values(batch["cells"]) for batch in batches if batch.num_rows
    )
    while chunk := list(islice(batch_columns, _BATCHES_PER_CHUNK)):
        for column_index, column_values in enumerate(
            map(np.concatenate, zip(*chunk, strict=True))
        ):
            if len(column_values):
                yield _count_values(column_index, column_values, decimals, num_buckets)


def _select_mode(tallies: pa.Table) -> pa.Table:
    """Return the mode of one hash bucket of a column, breaking ties by the smallest value."""
    values, counts = (
        tallies[name].combine_chunks().flatten().to_numpy()
        for name in ("values", "counts")
    )
    distinct_values, inverse = np.unique(values, return_inverse=True)
    totals = np.bincount(inverse, counts)
    return pa.table(
        {
            "place": tallies["place"][:1],
            "count": [totals.max()],
            "value": [distinct_values[totals.argmax()]],
        }
    )


def compute_wide_modes(
    df: DataFrame, columns: Sequence[str], decimals: int
) -> dict[str, float | None]:
    """Compute the same result as ``compute_modes`` for double columns rounded to ``decimals``. Counts are exact."""
    num_buckets = max(1, math.ceil(df.count() / _ROWS_PER_SHARE))
    rows = df.select(double_array(columns).alias("cells"))
    partial_counts = rows.mapInArrow(
        lambda batches: _count_values_in_batches(batches, decimals, num_buckets),
        _VALUE_COUNTS_SCHEMA,
    )
    bucket_modes = partial_counts.groupBy("place", "share").applyInArrow(
        _select_mode, "place bigint, count double, value double"
    )
    modes = dict(
        bucket_modes.groupBy("place")
        .agg(F.min(struct(-col("count"), "value"))["value"])
        .collect()
    )
    return {name: modes.get(column_index) for column_index, name in enumerate(columns)}
