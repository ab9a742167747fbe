"""Join strategies that handle skewed join keys."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from patronage.concurrency import map_concurrently
from patronage.functions.numeric import sum_columns
from patronage.operators.columns import create_local_df, union_all, filter_not_null
from patronage.sources.files import checkpoint

# Broadcast threshold for lookup tables, compared against their measured size in bytes.
BROADCAST_BYTES_SETTING = "spark.patronage.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_MAX_LOCAL_ROWS = 1000
_BYTES_PER_FIELD = 8
# Bytes budgeted for each 64-bit bitmap word stored as a broadcast row, including its index.
_BYTES_PER_WORD = 64
# Salt buckets are hash-partitioned across tasks, so they must be small enough for several to share a task.
_SALT_BUCKETS_PER_TASK = 8
# Fraction of rows sampled to detect hot keys. The estimate affects the query plan, never the result.
_SAMPLE_FRACTION = 0.01


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of group statistics for reuse.

    The result is checkpointed, then converted to a local DataFrame if it has at most ``_MAX_LOCAL_ROWS`` rows.
    """
    materialized_df = df if df.isLocal() else checkpoint(df)
    head_rows = materialized_df.coalesce(1).limit(_MAX_LOCAL_ROWS + 1).collect()
    return (
        create_local_df(df.sparkSession, head_rows, df.schema)
        if len(head_rows) <= _MAX_LOCAL_ROWS
        else checkpoint(materialized_df)
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of a DataFrame in bytes by scanning its data."""
    size_exprs = [lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("bigint")]
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size_exprs.append(zeroifnull(octet_length(col(field.name).cast("string"))))
    if df.isLocal():
        return sum(size for (size,) in df.select(sum_columns(size_exprs)).collect())
    return df.agg(F.sum(sum_columns(size_exprs))).first()[0] or 0


def _get_broadcast_threshold(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    broadcast_allowed = df.isLocal() or not conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
        if broadcast_allowed
        else 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the broadcast threshold.

    If automatic broadcast joins are disabled for the session, only local DataFrames qualify.
    """
    threshold = _get_broadcast_threshold(df)
    return threshold > 0 and measure_size_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its measured size allows. Intended for joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left or inner equi-join, broadcasting the lookup if it fits and salting hot keys otherwise.

    The lookup is computed only once: the size check and the join both read its checkpoint.
    """
    lookup_df = lookup_df if lookup_df.isLocal() else checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(on), how)
    return salted_join(fact_df, lookup_df, on, how)


def prefilter_by_keys(fact_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys_df`` ahead of a join, if a broadcast semi-join can do so without a shuffle."""
    return (
        fact_df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else fact_df
    )


def prefilter_by_key_bitmap(fact_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like ``prefilter_by_keys``, but fall back to a bitmap of key hashes if the keys are too large to broadcast.

    The bitmap has a bounded size. Like a Bloom filter, it allows false positives but no false negatives.
    """
    filtered_df = prefilter_by_keys(fact_df, keys_df)
    num_words = _get_broadcast_threshold(keys_df) // _BYTES_PER_WORD
    if filtered_df is not fact_df or num_words < 1:
        return filtered_df
    key_hash = _join_key_hash(fact_df, keys_df, keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return fact_df.join(broadcast(bitmap_df), is_bit_set, "left_semi")


def _join_key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys after casting them to common types, so equal keys hash the same on both sides."""
    common_schema = left.select(*on).union(right.select(*on)).schema
    return xxhash64(*(col(field.name).cast(field.dataType) for field in common_schema))


def _find_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key (one with more rows than a salt bucket holds) to the number of buckets it needs.

    There are fewer hot keys than buckets, regardless of table size. A single pass over the key columns gives
    both the per-key counts and the total, which is the rollup row with a null key.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .limit(num_buckets + 1)
        .collect()
    )
    rows_per_bucket = max(key_counts.pop(None, 0) / num_buckets, 1)
    return {
        key: math.ceil(count / rows_per_bucket)
        for key, count in key_counts.items()
        if count > rows_per_bucket
    }


def with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of salt buckets needed to distribute each row's key evenly: 1 unless the key is hot."""
    key_hash = xxhash64(*keys)
    hot_keys_df = create_local_df(
        df.sparkSession,
        _find_hot_keys(df, key_hash).items(),
        f"_hot_key bigint, {output_col} int",
    )
    return (
        df.join(broadcast(hot_keys_df), key_hash == col("_hot_key"), "left")
        .fillna(1, [output_col])
        .drop("_hot_key")
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left or inner shuffle join, salting hot keys on either side to balance rows across tasks.

    Rows of a key that is hot on one side are split into salt buckets, and the other side's rows for that key
    are replicated to every bucket. All other rows are shuffled once, as in a regular join.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a salted join is 'left' or 'inner', not {how!r}")
    spark = left.sparkSession
    right = filter_not_null(right, on)
    key_hash = _join_key_hash(left, right, on)
    left_hot_keys, right_hot_keys = map_concurrently(
        spark, lambda df: _find_hot_keys(df, key_hash), (left, right)
    )
    hot_keys_df = create_local_df(
        spark,
        [
            (key, left_hot_keys.get(key, 1), right_hot_keys.get(key, 1))
            for key in left_hot_keys | right_hot_keys
        ],
        "_hot_key bigint, _left_pieces int, _right_pieces int",
    )
    salt_cols = ["_left_salt", "_right_salt"]

    def add_salt_columns(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Salt by input partition ID. This reads no columns, can spread identical rows across buckets, and
        # assigns each row to the same bucket when a task is retried.
        return (
            df.join(broadcast(hot_keys_df), key_hash == col("_hot_key"), "left")
            .fillna(1, ["_left_pieces", "_right_pieces"])
            .withColumn(f"_{side}_salt", spark_partition_id() % col(f"_{side}_pieces"))
            .withColumn(
                f"_{other_side}_salt",
                explode(sequence(lit(0), col(f"_{other_side}_pieces") - 1)),
            )
        )

    salted_right = add_salt_columns(right, "right", "left").select(
        *right.columns, *salt_cols, lit(True).alias("_matched")
    )
    joined_df = add_salt_columns(left, "left", "right").join(
        salted_right, [*on, *salt_cols], how
    )
    # Left rows are only replicated for keys present on the right, so unmatched replicas can be dropped.
    return joined_df.filter(col("_matched") | (col("_right_pieces") == 1)).drop(
        *hot_keys_df.columns, *salt_cols, "_matched"
    )


def left_join_blocks(
    base_df: DataFrame, on: Sequence[str], *blocks: DataFrame
) -> DataFrame:
    """Left join ``blocks``, each with at most one row per key, onto ``base_df``. Unmatched rows get nulls.

    Blocks are about as large as the base, so they use sort-merge joins and are never broadcast. All the joins
    share one partitioning, which an aggregation on the same key already provides.
    """
    return reduce(
        lambda left, block: left.join(block.hint("merge"), list(on), "left"),
        blocks,
        base_df,
    )


def left_join_partitioned(
    base_df: DataFrame, on: Sequence[str], block: DataFrame, num_partitions: int
) -> DataFrame:
    """Like ``left_join_blocks`` followed by ``repartition(num_partitions, on[0])``, but with a single shuffle."""
    union_df = union_all(
        base_df.withColumn("_in_base", lit(True)), filter_not_null(block, on)
    ).repartition(num_partitions, on[0])
    block_exprs = {
        name: F.max(name).over(Window.partitionBy(*on))
        for name in block.columns
        if name not in on
    }
    return union_df.withColumns(block_exprs).filter("_in_base").drop("_in_base")
