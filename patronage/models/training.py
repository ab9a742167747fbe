"""Training sets, their cross-validation splits, and the model sets fitted on them."""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Protocol, TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from patronage.operators.columns import double_array, quoted, require_columns
from patronage.operators.compaction import FLOAT32_MAX
from patronage.operators.joins import (
    left_join_blocks,
    left_join_partitioned,
    lookup_join,
)
from patronage.operators.moments import (
    GroupKey,
    Moments,
    grouped_moments,
    merge_moments,
)
from patronage.operators.sampling import FoldSpec
from patronage.sources.files import checkpoint

# Feature columns for the two model input formats: a Spark ML vector or an array of doubles.
VECTOR, VALUES = "_vector", "_values"
# Boolean column that flags the rows in a split's held-out fold.
HELD_OUT = "_left_out"

Cell = TypeVar("Cell")

_UNUSED_FOLD = -1
_QUANTIZATION_SCALE = 2.0**30
# Every task in a tree fit sends a full set of split statistics, so it needs enough rows to amortise that cost.
_MIN_ROWS_PER_TASK = 2_500
_MAX_ROWS_PER_TASK = 100_000


class FoldSplit(NamedTuple):
    """A split that trains on rows where ``column`` differs from ``fold``. Rows where it is null are excluded."""

    column: str
    fold: int


class LabelSummary(NamedTuple):
    """The count, minimum and maximum of the labels. All are 0 if there are no labels."""

    rows: int
    lowest: float
    highest: float


def build_fold_splits(*fold_specs: FoldSpec) -> list[FoldSplit]:
    """Return one split per fold of each fold spec."""
    return [
        FoldSplit(spec.name, fold) for spec in fold_specs for fold in range(spec.count)
    ]


def _quantize_features(features: Sequence[str]) -> Column:
    """Quantize the features into a float array, replacing nulls with 0.

    Values are rounded to about seven significant digits and nine decimal places. The last digits of a
    floating-point sum depend on row order, so a tree that split on them would give non-deterministic scores.
    """
    # Use one expression per feature: Spark compiles these, whereas it would interpret a lambda over the array.
    rounded_exprs = (
        f"rint(coalesce(double({quoted(name)}), 0D) * {_QUANTIZATION_SCALE!r}D) * {1 / _QUANTIZATION_SCALE!r}D"
        for name in features
    )
    clamped_exprs = (
        f"float(greatest(least({expr}, {FLOAT32_MAX!r}D), -{FLOAT32_MAX!r}D))"
        for expr in rounded_exprs
    )
    return F.expr(f"array({', '.join(clamped_exprs)})")


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the quantized features into a vector for tree models, replacing nulls with 0."""
    return array_to_vector(_quantize_features(features))


class Model(Protocol):
    """Interface for a single fitted model."""

    reads: str

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column computed from the input column named by ``reads``: ``VECTOR`` or ``VALUES``."""

    def save(self, path: str) -> dict:
        """Write any large artifacts to ``path`` and return the metadata needed to load the model."""


class Learner(Protocol):
    """Interface for a training algorithm and its hyperparameters."""

    def fit(
        self, training_set: TrainingSet, splits: Sequence[FoldSplit | None]
    ) -> list[Model]:
        """Fit one model per split. A ``None`` split uses all labelled rows."""


@dataclass(frozen=True)
class ModelSet:
    """Models that share an ordered feature list, each paired with the split it was fitted on.

    For tree models, ``settings`` holds the learner's hyperparameters.
    """

    features: list[str]
    members: list[tuple[FoldSplit | None, Model]]
    settings: dict | None = None

    def only(self, splits: Sequence[FoldSplit | None]) -> ModelSet:
        """Return a model set with only the members fitted on the given splits."""
        return replace(
            self, members=[member for member in self.members if member[0] in splits]
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add each row's mean prediction across the members that were not fitted on it."""
        return predict_all(df, {output_col: self}, df.columns)


def _average_predictions(df: DataFrame, models: ModelSet, output_col: str) -> DataFrame:
    columns = df.columns
    sum_terms = []
    count_terms = []
    for index, (split, model) in enumerate(models.members):
        df = model.predict(df, f"_member_{index}")
        is_out_of_fold = "true"
        if split is not None and split.column in columns:
            is_out_of_fold = f"coalesce({quoted(split.column)} = {split.fold}, true)"
        sum_terms.append(f"if({is_out_of_fold}, _member_{index}, 0d)")
        count_terms.append(f"int({is_out_of_fold})")
    return df.selectExpr(
        *map(quoted, columns),
        f"try_divide({' + '.join(sum_terms)}, {' + '.join(count_terms)}) AS {quoted(output_col)}",
    )


def _required_input_formats(model_sets: Mapping[str, ModelSet]) -> set[str]:
    return {
        model.reads for models in model_sets.values() for _, model in models.members
    }


def predict_all(
    df: DataFrame, model_sets: Mapping[str, ModelSet], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` plus one prediction column per model set, without a shuffle.

    Rows assigned to a fold are scored by the models that held out that fold. Other rows are scored by all models.
    """
    features = next(iter(model_sets.values())).features
    if any(models.features != features for models in model_sets.values()):
        raise ValueError("model sets that predict together must have the same features")
    require_columns(df, features, "the table to score")
    assemblers = {VECTOR: feature_vector, VALUES: double_array}
    df = df.select(
        *keep_cols,
        *(
            assemblers[input_col](features).alias(input_col)
            for input_col in _required_input_formats(model_sets)
        ),
    )
    for output_col, models in model_sets.items():
        df = _average_predictions(df, models, output_col)
    return df.drop(*assemblers)


def _tasks_for(rows: int) -> int:
    """Return the task count, which grows with the square root of ``rows`` until tasks reach their maximum size."""
    return math.ceil(
        max(1, math.sqrt(rows / _MIN_ROWS_PER_TASK), rows / _MAX_ROWS_PER_TASK)
    )


class TrainingSet:
    """A dataset with feature, label and fold columns, prepared once and reused across fits.

    Rows with a null label, such as scoring cards, are excluded from training but still get predictions.
    The prediction output includes all non-feature columns and the features listed in ``carried``.

    Fold columns can be passed separately as ``fold_table``, which is joined on the key and any other columns it
    shares with ``rows``. For tree models, this avoids an extra shuffle of all features.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label_col: str,
        fold_specs: Sequence[FoldSpec] = (),
        key: str = "card_id",
        carried: Sequence[str] = (),
        fold_table: DataFrame | None = None,
    ):
        self._given = rows
        self._fold_table = fold_table
        self._matched_by = [key]
        if fold_table is not None:
            self._matched_by += [
                name
                for name in fold_table.columns
                if name != key and name in rows.columns
            ]
            rows = left_join_blocks(rows, self._matched_by, fold_table)
        require_columns(
            rows,
            [key, label_col, *features, *(spec.name for spec in fold_specs)],
            "the training set",
        )
        if label_col in features or key in features:
            raise ValueError("the key and the label cannot be features")
        self.spark = rows.sparkSession
        self.rows = rows
        self.features = list(features)
        self.label = label_col
        self.assignments = list(fold_specs)
        self.key = key
        columns = dict.fromkeys([*self._given.columns, *rows.columns])
        self._others = [
            name for name in columns if name in carried or name not in self.features
        ]
        self._fold_columns = [spec.name for spec in fold_specs]
        self._preparing = threading.RLock()
        self._measuring = threading.Lock()
        self._vectors: DataFrame | None = None
        self._has_label = isnotnull(label_col)
        self._labels: dict[GroupKey, LabelSummary] | None = None
        self._moments: dict[GroupKey, Moments] | None = None

    def relabelled(self, label_col: str, fold_specs: Sequence[FoldSpec]) -> TrainingSet:
        """Return a training set that reuses these vectors with another label and folds already present on the rows."""
        training_set = TrainingSet(
            self._given,
            self.features,
            label_col,
            fold_specs,
            self.key,
            self._others,
            self._fold_table,
        )
        training_set._vectors, training_set._has_label = self.vectors(), self._has_label
        return training_set

    def fit(
        self, learner: Learner, splits: Sequence[FoldSplit | None] | None = None
    ) -> ModelSet:
        """Fit one model per split. Defaults to one per fold, or one on all labelled rows if there are no folds."""
        splits = list(splits or build_fold_splits(*self.assignments) or [None])
        members = list(zip(splits, learner.fit(self, splits), strict=True))
        return ModelSet(self.features, members, getattr(learner, "settings", None))

    def predictions(self, **model_sets: ModelSet) -> DataFrame:
        """Return all rows with one out-of-fold prediction column per model set, named after its keyword."""
        if VALUES in _required_input_formats(model_sets):
            return predict_all(self.rows, model_sets, self._others)
        df = self.vectors()
        if self._unlabelled_vectors is not None:
            df = df.unionByName(self._unlabelled_vectors)
        for output_col, models in model_sets.items():
            df = _average_predictions(df, models, output_col)
        return df.drop(VECTOR)

    @cached_property
    def tasks(self) -> int:
        """The number of partitions of the vectors, which is also the number of tasks per training pass."""
        return _tasks_for(self._given.filter(isnotnull(self.label)).count())

    def vectors(self) -> DataFrame:
        """Return the labelled rows with features in ``VECTOR``, checkpointed because every training pass scans them.

        Trees break ties by row order. Partitioning and sort order depend only on the labelled keys, so the same
        training cards produce the same models regardless of the cluster or the rows being scored.
        """
        with self._preparing:
            if self._vectors is None:
                df = self._packed(
                    self._given.filter(self._has_label),
                    _quantize_features(self.features),
                )
                if self._fold_table is None:
                    df = df.repartition(self.tasks, self.key)
                else:
                    df = left_join_partitioned(
                        df, self._matched_by, self._fold_table, self.tasks
                    )
                sorted_df = df.sortWithinPartitions(self.key)
                self._vectors = checkpoint(
                    sorted_df.withColumn(VECTOR, array_to_vector(col(VECTOR)))
                )
        return self._vectors

    @cached_property
    def _unlabelled_vectors(self) -> DataFrame | None:
        """The vectorized unlabelled rows, or ``None`` if there are none. Not checkpointed, as training never reads them."""
        unlabelled_df = self._given.filter(~self._has_label)
        join_keys = self._matched_by
        if not unlabelled_df.count():
            return None
        vectors_df = self._packed(unlabelled_df, feature_vector(self.features))
        if self._fold_table is None:
            return vectors_df
        folds_df = self._fold_table.join(
            unlabelled_df.select(*join_keys).hint("merge"), join_keys, "left_semi"
        )
        fold_exprs = {
            name: F.max(name).over(Window.partitionBy(*join_keys))
            for name in folds_df.columns
            if name not in join_keys
        }
        return lookup_join(
            vectors_df, folds_df.withColumns(fold_exprs).distinct(), join_keys
        )

    def _packed(self, rows: DataFrame, features: Column) -> DataFrame:
        return rows.select(
            *(name for name in rows.columns if name in self._others),
            features.alias(VECTOR),
        )

    def split_rows(self, split: FoldSplit | None) -> DataFrame:
        """Return a split's labelled training and held-out vectors, with the latter flagged in ``HELD_OUT``."""
        is_held_out = lit(False) if split is None else col(split.column) == split.fold
        split_df = self.vectors().filter(
            isnotnull(self.label) & is_held_out.isNotNull()
        )
        return split_df.select(VECTOR, self.label, is_held_out.alias(HELD_OUT))

    def labels(self, split: FoldSplit | None, left_out: bool = False) -> LabelSummary:
        """Return the label count and range for a split's training rows, or for its held-out fold if ``left_out``."""
        with self._preparing:
            if self._labels is None:
                agg_exprs = count("*"), F.min(self.label), F.max(self.label)
                group_stats = (
                    self._labelled(self.vectors())
                    .groupBy(*self._fold_columns)
                    .agg(*agg_exprs)
                    .dropna()
                )
                self._labels = {
                    row[:-3]: LabelSummary(*row[-3:]) for row in group_stats.collect()
                }
        group_stats = self._cells(self._labels, split, left_out)
        return LabelSummary(
            sum(stats.rows for stats in group_stats),
            min((stats.lowest for stats in group_stats), default=0),
            max((stats.highest for stats in group_stats), default=0),
        )

    def moments(self, split: FoldSplit | None, left_out: bool = False) -> Moments:
        """Return the moments of ``[*features, label]`` for a split's training rows, or its held-out fold if ``left_out``."""
        with self._measuring:
            if self._moments is None:
                columns = [*self.features, self.label]
                self._moments = grouped_moments(
                    self._labelled(self.rows), columns, self._fold_columns
                )
        return merge_moments(
            self._cells(self._moments, split, left_out), len(self.features) + 1
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.filter(isnotnull(self.label)).fillna(
            _UNUSED_FOLD, self._fold_columns
        )

    def _cells(
        self,
        stats_by_folds: Mapping[GroupKey, Cell],
        split: FoldSplit | None,
        left_out: bool,
    ) -> list[Cell]:
        """Select the statistics that belong to a split from those precomputed for each combination of folds."""
        keys = sorted(stats_by_folds)
        if split is not None:
            col_index = self._fold_columns.index(split.column)
            keys = [
                key
                for key in keys
                if key[col_index] != _UNUSED_FOLD
                and (key[col_index] == split.fold) == left_out
            ]
        return [stats_by_folds[key] for key in keys]
