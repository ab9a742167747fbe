"""Exact ranks and running totals over groups of any size, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from patronage.operators.columns import constant_array
from patronage.sources.files import checkpoint

# The low bits of monotonically_increasing_id(), which hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1
# Up to this many rows are selected with a top-N query instead of a full ranking.
MAX_TOP_ROWS = 1000


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Add each measure's inclusive cumulative sum as ``name`` and its group total as ``name_total``.

    ``order`` must have no ties within a group. Each group is split into consecutive buckets. One window sums
    the rows within a bucket, and a second, over one row per bucket, supplies the offset from preceding buckets.

    ``bucket_expr`` must be non-decreasing along ``order`` and distribute rows evenly. By default, the
    buckets are Spark's range partitions, checkpointed so that both windows see the same boundaries.
    """
    df = df.withColumn("_group", struct(*by) if by else lit(0))
    if bucket_expr is None:
        df = checkpoint(
            df.repartitionByRange(*by, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_slice", bucket_expr)

    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy("_group", "_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_group",
            "_slice",
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_before")
                for name in measures
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col(f"_{name}_before") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        df.join(offsets, ["_group", "_slice"])
        .withColumns(totals)
        .drop("_group", "_slice", *(f"_{name}_before" for name in measures))
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number using one range-partitioning shuffle. ``order`` must have no ties."""
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), output_col: local_index + 1}
        )
    )
    sizes = dict(numbered.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    return numbered.withColumn(
        output_col,
        col(output_col) + constant_array(list(offsets), "bigint")[col("_slice")],
    ).drop("_slice")


def paginate(
    df: DataFrame, order: Sequence[Column | str], limit: int, offset: int = 0
) -> DataFrame:
    """Return ``limit`` rows after ``offset``, with their row number in ``place``. Early pages avoid a full sort."""
    candidates = (
        top_rows(df, order, offset + limit) if offset + limit <= MAX_TOP_ROWS else df
    )
    return with_row_number(candidates, order).filter(
        col("place").between(offset + 1, offset + limit)
    )


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows. Each task keeps only that many, avoiding a full sort and shuffle."""
    return df.orderBy(*order).limit(limit)
