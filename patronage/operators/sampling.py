"""Exact-size samples, holdout splits and cross-validation folds.

Rows are ordered by a seeded hash of their unique key, so results depend only on the seed and the keys,
not on row order, partitioning or task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from patronage.operators.columns import explode_records
from patronage.operators.ordering import MAX_TOP_ROWS, running_totals, top_rows

# The hash is uniform, so its leading bits split the hash order into evenly sized buckets.
_BUCKET_BITS = 14


def _seeded_hash(key: str, seed: Column | int | str) -> Column:
    return xxhash64(lit(seed), key)


def with_random_rank(
    df: DataFrame,
    key: str,
    seed: Column | int | str,
    by: Sequence[str] = (),
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add ``_rank``, a random 1-based rank within each group, and ``_rank_total``, the group size.

    Rows in the same stratum get consecutive ranks.
    """
    hashed = df.withColumn("_draw", _seeded_hash(key, seed))
    bucket_expr = struct(
        *strata, shiftright("_draw", 64 - _BUCKET_BITS).alias("_leading_bits")
    )
    return running_totals(
        hashed, ["_draw", key], {"_rank": lit(1)}, by, bucket_expr
    ).drop("_draw")


def sample_exact(
    df: DataFrame,
    key: str,
    size: Column | int,
    seed: int,
    by: Sequence[str] = (),
    output_col: str = "chosen",
) -> DataFrame:
    """Flag a random sample of ``size`` rows in each group, or every row if the group is smaller.

    ``size`` may be an expression over the group's columns; where it is null, the whole group is selected.
    A small ungrouped sample takes the lowest hashes with a top-N query, avoiding a full shuffle and ranking.
    """
    sample_seed = f"sample {seed}"
    if not by and isinstance(size, int) and 0 <= size <= MAX_TOP_ROWS:
        sampled_keys = top_rows(
            df.select(key), [_seeded_hash(key, sample_seed), key], size
        ).withColumn("_drawn", lit(True))
        return df.join(broadcast(sampled_keys), key, "left").select(
            *df.columns, isnotnull("_drawn").alias(output_col)
        )
    ranked = with_random_rank(df, key, sample_seed, by)
    return ranked.select(
        *df.columns, coalesce(col("_rank") <= size, lit(True)).alias(output_col)
    )


def holdout_split(
    df: DataFrame,
    key: str,
    percents: Mapping[str, int],
    seed: int,
    default_split: str = "train",
) -> DataFrame:
    """Add a ``split`` column. Each named split in turn takes its percentage of the remaining rows, rounded up."""
    split = when(lit(False), default_split)
    cutoff = lit(0)
    for name, percent in percents.items():
        cutoff = cutoff + ceil((col("_rank_total") - cutoff) * percent / 100)
        split = split.when(col("_rank") <= cutoff, name)
    return with_random_rank(df, key, f"split {seed}").select(
        *df.columns, split.otherwise(default_split).alias("split")
    )


def holdout_split_expr(
    df: DataFrame,
    key: str,
    percents: Mapping[str, int],
    seed: int,
    default_split: str = "train",
) -> Column:
    """Return the ``holdout_split`` assignment as an expression over the key, to avoid shuffling wide rows.

    Splits are contiguous in hash order, so only the upper bound of each is needed.
    """
    sort_key = struct(
        _seeded_hash(key, f"split {seed}").alias("draw"), col(key).alias("key")
    )
    bounds_df = (
        holdout_split(df.select(key), key, percents, seed, default_split)
        .groupBy("split")
        .agg(F.max(sort_key).alias("end"))
    )
    upper_bounds = dict(bounds_df.collect())
    split = when(lit(False), default_split)
    for name in percents:
        if name in upper_bounds:
            split = split.when(
                sort_key
                <= struct(*map(lit, upper_bounds[name])).cast(
                    bounds_df.schema["end"].dataType
                ),
                name,
            )
    return split.otherwise(default_split)


@dataclass(frozen=True)
class FoldSpec:
    """Specification for assigning rows to ``count`` folds, stored in the column ``name``.

    Fold sizes differ by at most one row, both overall and for each value of ``stratify_by``.
    Specs with different names are independent, so repeated cross-validation is a list of specs.
    """

    name: str = "fold"
    count: int = 5
    stratify_by: str | None = None


def explode_fold_assignments(
    df: DataFrame, key: str, fold_specs: Sequence[FoldSpec], seed: int
) -> DataFrame:
    """Repeat each row once per fold spec, adding the spec's index as ``assignment`` and the row's ``fold``."""
    exploded_specs = explode_records(
        {
            "assignment": index,
            "_seed": f"{spec.name} {seed}",
            "_folds": spec.count,
            "_stratum": (col(spec.stratify_by) if spec.stratify_by else lit("")).cast(
                "string"
            ),
        }
        for index, spec in enumerate(fold_specs)
    )
    ranked = with_random_rank(
        df.select("*", exploded_specs), key, col("_seed"), ["assignment"], ["_stratum"]
    )
    fold = ((col("_rank") - 1) % col("_folds")).cast("int")
    return ranked.select(*df.columns, "assignment", fold.alias("fold"))


def assign_folds(
    df: DataFrame, key: str, fold_specs: Sequence[FoldSpec], seed: int
) -> DataFrame:
    """Return the key and one fold column per spec. All specs share a single ranking pass."""
    strata = sorted({spec.stratify_by for spec in fold_specs if spec.stratify_by})
    assignments = explode_fold_assignments(
        df.select(key, *strata), key, fold_specs, seed
    )
    return assignments.groupBy(key).agg(
        *(
            F.max(when(col("assignment") == index, col("fold"))).alias(spec.name)
            for index, spec in enumerate(fold_specs)
        )
    )
