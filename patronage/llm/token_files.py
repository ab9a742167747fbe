"""Compressed token id files, stored in document order with random access.

File layout (all numbers are little-endian):

- the Huffman-encoded token ids of each document;
- one byte per vocabulary id giving its codeword length, which defines the canonical code;
- 64-bit integers: document ids, token counts, then the bit offset of every block;
- a trailer: the sizes of those sections, the number of ids per block, and ``MAGIC``.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import shards
from patronage.llm.arrays import (
    MEGABYTE,
    column_to_numpy,
    lengths_to_offsets,
    pack,
    compute_chunk_offsets,
    iter_chunks,
    sum_segments,
    unpack,
)
from patronage.llm.corpus import prepare_session, scratch_tables
from patronage.llm.huffman import MAX_CODE_BITS, HuffmanCode, compute_code_lengths
from patronage.llm.tokens import TOKEN_ID_DTYPE

MAGIC = b"HUFFIDS1"
_TRAILER = struct.Struct("<5q8s")
_IDS_PER_READ = 1_000_000


def count_token_ids(tokens: DataFrame) -> np.ndarray:
    """Return the frequency of each token id across all documents. The array is no longer than the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "ids", 8 * MEGABYTE):
            ids, _ = unpack(batch["ids"], TOKEN_ID_DTYPE)
            if ids.max() >= 2**MAX_CODE_BITS:
                raise ValueError(f"ids must be under {2**MAX_CODE_BITS}")
            counts = np.bincount(ids)
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(column_to_numpy(totals, "id").max(initial=0) + 1, np.int64)
    counts[column_to_numpy(totals, "id")] = column_to_numpy(totals, "count")
    return counts


def _compute_encoded_sizes(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "ids"):
        ids, offsets = unpack(batch["ids"], TOKEN_ID_DTYPE)
        sizes = (sum_segments(code.lengths[ids], offsets, np.int64) + 7) // 8
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "size": sizes}
        )


def _serialise_token_file(
    _: int, batches: Iterator[pa.RecordBatch], code: HuffmanCode
) -> Iterator:
    bytes_written = 0
    doc_ids = []
    token_counts = []
    checkpoints = []
    for batch in batches:
        content, offsets = unpack(batch["coded"])
        bit_offsets, block_offsets = unpack(batch["checkpoints"], np.int64)
        checkpoints.append(
            bit_offsets
            + np.repeat(8 * (bytes_written + offsets[:-1]), np.diff(block_offsets))
        )
        doc_ids.append(column_to_numpy(batch, "doc_id").copy())
        token_counts.append(column_to_numpy(batch, "n_tokens").copy())
        bytes_written += len(content)
        yield content
    yield code.lengths
    yield np.concatenate([*doc_ids, *token_counts, *checkpoints]).astype(
        "<i8"
    ).tobytes()
    num_docs = sum(map(len, doc_ids))
    num_blocks = sum(map(len, checkpoints))
    yield _TRAILER.pack(
        bytes_written, len(code.lengths), num_docs, num_blocks, code.block_ids, MAGIC
    )


def write_token_files(
    tokens: DataFrame,
    folder: str,
    shard_bytes: int = 32 * MEGABYTE,
    max_bits: int = 18,
    block_ids: int = 256,
) -> list[shards.Shard]:
    """Write :func:`patronage.llm.tokens.tokenize` output in ascending ``doc_id`` order; return the manifest entries.

    All files share one Huffman code built from global token frequencies. Null and empty texts are stored as just
    the end-of-text id. Documents are never split, so a file may exceed ``shard_bytes``. Frequency ties are broken
    by token id, so the output is byte-for-byte deterministic. Empty input produces a manifest with no files.
    """
    spark = tokens.sparkSession
    shards.require_no_committed_output(spark, folder)
    prepare_session(spark)
    with scratch_tables(spark) as scratch:
        tokens = scratch(tokens.select("doc_id", "ids"))
        code = HuffmanCode(
            compute_code_lengths(count_token_ids(tokens), max_bits), block_ids
        )
        sizes = tokens.mapInArrow(
            partial(_compute_encoded_sizes, code=code),
            "doc_id bigint, n_tokens bigint, size bigint",
        )
        plan = shards.plan_shards(
            scratch(sizes), "doc_id", shard_bytes, F.sum("n_tokens").alias("tokens")
        )
        shard_lookup = shards.make_shard_lookup(plan)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, "ids"):
                ids, offsets = unpack(batch["ids"], TOKEN_ID_DTYPE)
                content, byte_offsets, checkpoints = code.encode(ids, offsets)
                yield pa.record_batch(
                    {
                        "shard": shard_lookup(column_to_numpy(batch, "doc_id")),
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "coded": pack(content, byte_offsets),
                        "checkpoints": pack(
                            checkpoints,
                            lengths_to_offsets(code.blocks_of(np.diff(offsets))),
                        ),
                    }
                )

        encoded_df = tokens.mapInArrow(
            encode_partition,
            "shard int, doc_id bigint, n_tokens bigint, coded binary, checkpoints binary",
        )
        return shards.write_shards(
            encoded_df,
            ["doc_id"],
            plan,
            folder,
            "tokens",
            partial(_serialise_token_file, code=code),
        )


class TokenFile:
    """Random-access reader for an open token file. Decoding a range of documents reads only that range's bytes."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer = file.read_at(_TRAILER.size, file.size() - _TRAILER.size)
        encoded_bytes, vocab_size, num_docs, num_blocks, block_ids, magic = (
            _TRAILER.unpack(trailer)
        )
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.code = HuffmanCode(
            np.frombuffer(file.read_at(vocab_size, encoded_bytes), np.uint8), block_ids
        )
        index = np.frombuffer(
            file.read_at(8 * (2 * num_docs + num_blocks), encoded_bytes + vocab_size),
            "<i8",
        )
        self.doc_ids, self.counts, checkpoints = np.split(
            index, [num_docs, 2 * num_docs]
        )
        self._checkpoints = np.append(checkpoints, 8 * encoded_bytes)
        self._first_blocks = lengths_to_offsets(self.code.blocks_of(self.counts))

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids of the documents at positions ``start`` (inclusive) to ``end`` (exclusive)."""
        bit_offsets = self._checkpoints[
            self._first_blocks[start] : self._first_blocks[end] + 1
        ]
        content = self._file.read_at(
            (bit_offsets[-1] - bit_offsets[0]) // 8, bit_offsets[0] // 8
        )
        return self.code.decode(
            np.frombuffer(content, np.uint8),
            bit_offsets[:-1] - bit_offsets[0],
            self.counts[start:end],
        )


def _parse_token_file(
    file: pa.NativeFile, shard: shards.Shard
) -> Iterator[pa.RecordBatch]:
    reader = TokenFile(file)
    token_offsets = shard["start"] + lengths_to_offsets(reader.counts)
    for start, end in pairwise(
        compute_chunk_offsets(reader.counts + reader.code.block_ids, _IDS_PER_READ)
    ):
        counts = reader.counts[start:end]
        ids = pack(
            reader.read(start, end).astype(TOKEN_ID_DTYPE, copy=False),
            lengths_to_offsets(counts),
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:end],
                "start": token_offsets[start:end],
                "n_tokens": counts,
                "ids": ids,
            }
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    manifest = shards.read_manifest(spark, folder)
    token_offsets = accumulate((shard["tokens"] for shard in manifest), initial=0)
    shards_with_offsets = [
        shard | {"start": start} for shard, start in zip(manifest, token_offsets)
    ]
    return shards.read_shards(
        spark,
        folder,
        shards_with_offsets,
        _parse_token_file,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
