"""Means and centred cross-products of many columns, computed in a single pass.

These are sufficient statistics for correlations, linear fits and their errors, and their size depends only
on the number of columns.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, floor, spark_partition_id

from patronage.operators.columns import double_array

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A column whose range is below this tolerance is treated as constant.
CONSTANT_RANGE_TOLERANCE = 1e-9

# Partial aggregates are merged on executors: first per 64 tasks, then into at most 16 partitions per group.
_MAX_MERGE_PARTITIONS = 16
_TASKS_PER_MERGE_PARTITION = 64
_PARTIAL_SCHEMA = "labels array<int>, state array<double>"

GroupKey = tuple[int, ...]


@dataclass(frozen=True)
class Moments:
    """Row count and per-column mean, minimum and maximum; ``scatter`` is the centred ``X'X`` matrix."""

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> Moments:
        return cls(
            0,
            np.zeros(num_columns),
            np.full(num_columns, np.inf),
            np.full(num_columns, -np.inf),
            np.zeros((num_columns, num_columns)),
        )

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        # Shifting by the first row keeps a constant column's mean and scatter exact.
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        centred = rows - mean
        return cls(
            len(rows), mean, rows.min(axis=0), rows.max(axis=0), centred.T @ centred
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.high - self.low >= CONSTANT_RANGE_TOLERANCE

    def flatten(self) -> np.ndarray:
        return np.concatenate(
            [
                [self.count, len(self.mean)],
                self.mean,
                self.low,
                self.high,
                self.scatter.ravel(),
            ]
        )

    @classmethod
    def unflatten(cls, state: np.ndarray) -> Moments:
        rows = state[2:].reshape(-1, int(state[1]))
        return cls(int(state[0]), rows[0], rows[1], rows[2], rows[3:])


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    values = list_array.flatten().fill_null(0).to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _merge_by_group(
    partials: Iterable[tuple[GroupKey, Moments]],
) -> dict[GroupKey, Moments]:
    totals: dict[GroupKey, Moments] = {}
    for group, partial in partials:
        totals[group] = totals[group] + partial if group in totals else partial
    return totals


def _moments_from_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[GroupKey, Moments]]:
    for batch in batches:
        if batch.num_rows:
            groups, group_indices = np.unique(
                _to_matrix(batch["labels"]), axis=0, return_inverse=True
            )
            rows = _to_matrix(batch["values"])
            for index, group in enumerate(groups.tolist()):
                yield tuple(group), Moments.of(rows[group_indices.ravel() == index])


def _deserialise_partials(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[GroupKey, Moments]]:
    for batch in batches:
        for labels, state in zip(batch["labels"], batch["state"], strict=True):
            yield tuple(labels.as_py()), Moments.unflatten(state.values.to_numpy())


def _serialise_partials(
    partials: Iterable[tuple[GroupKey, Moments]],
) -> Iterator[pa.RecordBatch]:
    for group, total in _merge_by_group(partials).items():
        labels = pa.array([list(group)], pa.list_(pa.int32()))
        yield pa.record_batch({"labels": labels, "state": pa.array([total.flatten()])})


def grouped_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[GroupKey, Moments]:
    """Compute moments grouped by a few low-cardinality integer columns, such as fold numbers.

    Nulls are treated as 0, so impute them first. Input rows are not shuffled: each task aggregates its own partition.
    """
    rows = df.select(
        array(*by).cast("array<int>").alias("labels"),
        double_array(columns).alias("values"),
    )
    merged = rows.mapInArrow(
        lambda batches: _serialise_partials(_moments_from_rows(batches)),
        _PARTIAL_SCHEMA,
    )
    for partition_key in (
        floor(spark_partition_id() / _TASKS_PER_MERGE_PARTITION),
        spark_partition_id() % _MAX_MERGE_PARTITIONS,
    ):
        merged = merged.repartition("labels", partition_key)
        merged = merged.mapInArrow(
            lambda batches: _serialise_partials(_deserialise_partials(batches)),
            _PARTIAL_SCHEMA,
        )
    return _merge_by_group(_deserialise_partials(merged.toArrow().to_batches()))


def merge_moments(partials: Iterable[Moments], num_columns: int) -> Moments:
    """Merge the moments of several groups."""
    return reduce(Moments.__add__, partials, Moments.empty(num_columns))


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the given columns over all rows."""
    return merge_moments(grouped_moments(df, columns, ()).values(), len(columns))
