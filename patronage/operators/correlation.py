"""Pearson correlations between columns, and pruning of highly correlated columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patronage.operators.moments import moments
from patronage.operators.ordering import with_row_number

REDUNDANCY_THRESHOLD = 0.85


@dataclass(frozen=True)
class CorrelationMatrix:
    """Pairwise column correlations. Entries of ``matrix`` that involve a constant column are NaN."""

    columns: list[str]
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> CorrelationMatrix:
        """Compute correlations over all rows in one pass. Each column must have either no nulls or only nulls."""
        stats = moments(df, columns)
        norms = np.where(stats.varies, np.sqrt(np.diag(stats.scatter)), np.nan)
        matrix = np.clip(
            (stats.scatter + stats.scatter.T) / 2 / np.outer(norms, norms), -1, 1
        )
        np.fill_diagonal(matrix, np.where(stats.varies, 1.0, np.nan))
        return cls(list(columns), matrix)

    def between(self, column_a: str, column_b: str) -> float | None:
        r = self.matrix[self.columns.index(column_a), self.columns.index(column_b)]
        return None if np.isnan(r) else float(r)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ordered column pair, with a null ``r`` where the correlation is undefined."""
        num_columns = len(self.columns)
        pairs = {
            "feature_a": np.repeat(self.columns, num_columns),
            "feature_b": np.tile(self.columns, num_columns),
            "r": pa.array(self.matrix.ravel(), from_pandas=True),
        }
        return spark.createDataFrame(pa.table(pairs))

    def close_pairs(
        self, spark: SparkSession, threshold: float = REDUNDANCY_THRESHOLD
    ) -> DataFrame:
        """Return the ordered pairs whose signed correlation exceeds the threshold, ranked by ascending ``r``."""
        pairs_df = self.table(spark).where(col("r") > threshold)
        ranked_df = with_row_number(
            pairs_df, [F.round("r", 6), "feature_a", "feature_b"]
        )
        return ranked_df.withColumn("place", col("place").cast("int"))

    def displaced_by(
        self, candidates: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
    ) -> dict[str, str]:
        """Map each redundant candidate to the first retained column that it is highly correlated with.

        Candidates are checked in order. A column is redundant if its signed correlation with an earlier
        retained column is at least the threshold. Redundant columns are excluded from later comparisons.
        """
        retained_indices: list[int] = []
        redundant_to_retained = {}
        for name in candidates:
            index = self.columns.index(name)
            correlated_positions = np.flatnonzero(
                self.matrix[index, retained_indices] >= threshold
            )
            if correlated_positions.size:
                redundant_to_retained[name] = self.columns[
                    retained_indices[correlated_positions[0]]
                ]
            else:
                retained_indices.append(index)
        return redundant_to_retained
