"""Count keys across a corpus, and sum values from a lookup table of any size over each document's keys.

A document has one key per word or byte, far too many to explode into rows. Blocks of documents therefore exchange
only their *distinct* keys with the table's buckets, packed into one row per block and bucket. The table is never
broadcast.

A hot key that occurs in every document still appears once per block. To keep its bucket from growing with the
corpus, blocks are assigned to fixed-size *shards* (also called lanes), each with its own buckets.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, spark_partition_id

from patronage.llm.arrays import (
    MEGABYTE,
    column_to_numpy,
    lengths_to_offsets,
    pack,
    iter_chunks,
    find_run_offsets,
    sum_segments,
    unpack,
)
from patronage.llm.corpus import count_blocks, count_partitions, assign_blocks

BLOCK_BYTES = 8 * MEGABYTE
BLOCKS_PER_SHARD = 100_000
ENTRIES_PER_BUCKET = 2_000_000
_BLOCKS_PER_BUCKET = 4

# Maps texts to a flat array of their signed 64-bit keys and the offset of each text in that array.
KeyExtractor = Callable[[pa.Array | pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]


def plan_shards_and_buckets(
    num_blocks: int, lane_blocks: int = BLOCKS_PER_SHARD, fewest_buckets: int = 1
) -> tuple[int, int]:
    """Return the shard count and buckets per shard. The latter is an odd prime, so all key bytes affect bucketing."""
    num_shards = count_partitions(num_blocks, lane_blocks)
    candidates = count(
        max(
            count_partitions(num_blocks, num_shards * _BLOCKS_PER_BUCKET),
            fewest_buckets,
            3,
        )
    )
    return num_shards, next(
        n
        for n in candidates
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    run_starts = find_run_offsets(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _count_keys_by_bucket(
    rows: pa.Table | pa.RecordBatch, extract_keys: KeyExtractor, num_buckets: int
) -> dict[str, np.ndarray | pa.Array]:
    """Return the distinct keys of the texts and their counts, packed into one row per bucket."""
    partial_counts = [
        np.unique(extract_keys(chunk["text"])[0], return_counts=True)
        for chunk in iter_chunks([rows], "text")
    ]
    keys, counts = _sum_counts_by_key(*map(np.concatenate, zip(*partial_counts)))
    bucket_ids = keys % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "keys": pack(keys[order], offsets),
        "counts": pack(counts[order], offsets),
    }


def count_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    block_bytes: int = BLOCK_BYTES,
    lane_blocks: int = BLOCKS_PER_SHARD,
) -> DataFrame:
    """Return each ``key`` and its corpus-wide ``count``. The size parameters bound task memory, not the result."""
    num_shards, num_buckets = plan_shards_and_buckets(
        count_blocks(docs, block_bytes), lane_blocks
    )

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_count_keys_by_bucket(chunk, extract_keys, num_buckets))
            for chunk in iter_chunks(batches, "text", block_bytes)
        )

    def merge_counts(rows: pa.Table) -> pa.Table:
        keys, counts = _sum_counts_by_key(
            unpack(rows["keys"], np.int64)[0], unpack(rows["counts"], np.int64)[0]
        )
        return pa.table({"key": keys, "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_partition_keys, "bucket bigint, keys binary, counts binary"
    )
    by_bucket = partial_counts.withColumn(
        "lane", spark_partition_id() % num_shards
    ).groupBy("lane", "bucket")
    shard_counts = by_bucket.applyInArrow(merge_counts, "key bigint, count bigint")
    return (
        shard_counts
        if num_shards == 1
        else shard_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )


def sum_key_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    lookup_table: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    lane_blocks: int = BLOCKS_PER_SHARD,
    bucket_entries: int = ENTRIES_PER_BUCKET,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_keys``, the ``total`` of its keys' values and ``missing`` keys (with duplicates).

    ``lookup_table`` has a unique ``key`` and a ``value``. The documents are shuffled once and the shuffle output is
    read twice. The table is replicated to each shard, in buckets of at most about ``bucket_entries`` rows, however
    small the corpus is.
    """
    num_blocks = count_blocks(docs, block_bytes)
    num_shards, num_buckets = plan_shards_and_buckets(
        num_blocks, lane_blocks, count_partitions(lookup_table.count(), bucket_entries)
    )

    def build_requests(rows: pa.Table) -> pa.Table:
        distinct_keys = pa.table(
            _count_keys_by_bucket(rows, extract_keys, num_buckets)
        ).drop_columns("counts")
        return distinct_keys.append_column(
            "block", pa.repeat(rows["block"][0], len(distinct_keys))
        )

    def lookup_values(requests: pa.Table, entries: pa.Table) -> pa.Table:
        keys, offsets = unpack(requests["keys"], np.int64)
        indices = pd.Index(column_to_numpy(entries, "key")).get_indexer(keys)
        found = indices >= 0
        offsets = lengths_to_offsets(sum_segments(found, offsets, np.int64))
        values = pack(column_to_numpy(entries, "value")[indices[found]], offsets)
        return pa.table(
            {
                "block": requests["block"],
                "keys": pack(keys[found], offsets),
                "values": values,
            }
        )

    def sum_per_document(rows: pa.Table, responses: pa.Table) -> pa.Table:
        key_index = pd.Index(unpack(responses["keys"], np.int64)[0])
        # A missing key gets index -1, which selects the appended 0.
        values = np.append(unpack(responses["values"], np.float64)[0], 0.0)
        results = []
        for chunk in iter_chunks([rows], "text"):
            keys, offsets = extract_keys(chunk["text"])
            indices = key_index.get_indexer(keys)
            missing = np.flatnonzero(indices < 0)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_keys": np.diff(offsets),
                "total": sum_segments(values[indices], offsets, np.float64),
                "missing": pa.ListArray.from_arrays(
                    np.searchsorted(missing, offsets), keys[missing]
                ),
            }
            results.append(pa.table(columns))
        return pa.concat_tables(results)

    replica_buckets = sequence(
        pmod("key", lit(num_buckets)),
        lit(num_shards * num_buckets - 1),
        lit(num_buckets),
    )
    entries = lookup_table.select(
        explode(replica_buckets).alias("bucket"), "key", col("value").cast("double")
    )
    requests = (
        assign_blocks(docs, num_blocks)
        .groupBy("block")
        .applyInArrow(build_requests, "bucket bigint, keys binary, block bigint")
    )
    requests = requests.withColumn(
        "bucket", col("block") % num_shards * num_buckets + col("bucket")
    )
    by_bucket = requests.groupBy("bucket").cogroup(entries.groupBy("bucket"))
    responses = by_bucket.applyInArrow(
        lookup_values, "block bigint, keys binary, values binary"
    )
    by_block = (
        assign_blocks(docs, num_blocks)
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    return by_block.applyInArrow(
        sum_per_document,
        "doc_id bigint, n_keys bigint, total double, missing array<bigint>",
    )
