"""SimHash near-duplicate detection, using covering locality-sensitive hashing to avoid false negatives.

See Pagh, "Locality-sensitive hashing without false negatives" (2016).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    getbit,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from patronage.llm.arrays import (
    lengths_to_offsets,
    compute_chunk_offsets,
    iter_chunks,
    concat_ranges,
)
from patronage.llm.components import EDGE_SCHEMA, label_components, compute_star_edges
from patronage.llm.corpus import stored, prepare_documents
from patronage.llm.words import TokenizedTexts
from patronage.operators.joins import lookup_join
from patronage.sources.files import checkpoint

FINGERPRINT_BITS = 64
SEED = 42
# The number of hash tables doubles with each additional bit of Hamming distance.
MAX_DISTANCE = 7

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_COMPARISON_BATCH_SIZE = 500_000


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(pc.ascii_lower(texts))
    joined, word_offsets = words.joined()
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(words.offsets[:-1], counts)
    byte_ranges = zip(
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_starts + np.repeat(widths, counts)] - 1).tolist(),
    )
    content = joined.tobytes()
    hashes = np.array(
        [xxh64_intdigest(content[start:end], SEED) for start, end in byte_ranges], "<u8"
    )

    # Building a 256-bin histogram per byte is eight times less work than counting each bit separately.
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each document.

    A fingerprint bit is set if it is set in more than half of the document's shingle hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is hashed with XXH64. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "fingerprint": _compute_simhash(rows["text"], shingle_words),
                }
            )

    return prepare_documents(docs).mapInArrow(
        hash_texts, "doc_id bigint, fingerprint bigint"
    )


def build_covering_masks(distance: int) -> list[int]:
    """Build signed 64-bit masks such that any ``distance`` bit positions are all excluded by at least one mask.

    Each position is labelled with a non-zero vector of ``distance + 1`` bits. A vector's mask contains the
    positions whose label is not orthogonal to it, and any ``distance`` labels share an orthogonal vector.
    """
    vectors = range(1, 2 ** (distance + 1))
    # Put the unit vectors first so that no mask is empty on the lowest positions.
    labels = sorted(vectors, key=int.bit_count)
    masks = [
        sum(
            ((labels[position % len(labels)] & vector).bit_count() % 2) << position
            for position in range(FINGERPRINT_BITS)
        )
        for vector in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _deposit_bits(pattern: Column, target_mask: Column) -> Column:
    """Deposit the low bits of ``pattern``, in order, into the positions set in ``target_mask`` (like PDEP)."""
    positions = F.filter(
        sequence(lit(0), lit(FINGERPRINT_BITS - 1)),
        lambda position: getbit(target_mask, position) == 1,
    )
    shifted_bits = transform(
        positions,
        lambda position, rank: call_function(
            "shiftleft", getbit(pattern, rank).cast("bigint"), position
        ),
    )
    return aggregate(
        shifted_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
    )


def _split_buckets_by_masks(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each member to one sub-bucket per mask, shared by the bucket's members that agree on the masked bits."""
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return members.withColumn("mask", explode(masks)).select(
        bucket.alias("bucket"), "node", "fingerprint"
    )


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each small bucket, and yield only a spanning forest of the pairs within ``distance``."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        nodes, fingerprints = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        pair_counts = (
            np.repeat(lengths_to_offsets(sizes)[1:], sizes) - np.arange(len(nodes)) - 1
        )
        for indices in np.split(
            np.arange(len(nodes)),
            compute_chunk_offsets(pair_counts, _COMPARISON_BATCH_SIZE)[1:-1],
        ):
            left = np.repeat(indices, pair_counts[indices])
            right = concat_ranges(indices + 1, pair_counts[indices])
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= distance
            )
            yield compute_star_edges(nodes[left[is_match]], nodes[right[is_match]])


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, distance: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within Hamming ``distance``.

    ``distinct_fingerprints`` must have ``node`` and ``fingerprint`` columns, with no duplicate fingerprints. A bucket
    with more than ``bucket_size`` members is never collected. Instead it is split using covering masks over the bits
    on which its members differ, which still keeps every near-duplicate pair together in at least one sub-bucket.
    """
    if not 0 <= distance <= MAX_DISTANCE or bucket_size < 2**distance:
        raise ValueError(
            f"distance must be 0 to {MAX_DISTANCE}, and bucket_size at least 2 to that power"
        )
    masks = array(
        *(lit(mask).cast("bigint") for mask in build_covering_masks(distance))
    )
    members = _split_buckets_by_masks(
        distinct_fingerprints.withColumn("bucket", lit(0)), masks
    )
    edge_dfs = []

    def append_edges(small_bucket_members: DataFrame) -> None:
        buckets = small_bucket_members.groupBy("bucket").agg(
            collect_list(struct("node", "fingerprint")).alias("members")
        )
        candidate_buckets = buckets.filter(size("members") > 1).select("members")
        edge_dfs.append(
            checkpoint(
                candidate_buckets.mapInArrow(
                    partial(_link_within_buckets, distance=distance), EDGE_SCHEMA
                )
            )
        )

    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        refined_masks = array_distinct(
            transform(masks, lambda mask: _deposit_bits(mask, col("varying")))
        )
        oversized_buckets = checkpoint(
            members.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > bucket_size)
            .select("bucket", refined_masks.alias("masks"))
        )
        if not oversized_buckets.count():
            append_edges(members)
            return reduce(lambda left, right: left.union(right), edge_dfs)
        members = lookup_join(members, oversized_buckets, ["bucket"])
        append_edges(members.filter(isnull("masks")))
        members = checkpoint(_split_buckets_by_masks(members, col("masks")))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id`` and ``fingerprint`` rows. Identical fingerprints share one node."""
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    labelled = label_components(
        nodes,
        "node",
        find_near_duplicate_edges(nodes, max_distance, bucket_size),
        "component_id",
    )
    return lookup_join(fingerprints, labelled.drop("node"), ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. A bit set in exactly
    half of the shingle hashes is 0. Null and empty texts have fingerprint 0 and are clustered like any other, and
    long texts are not truncated. Rows with a null id are dropped, duplicate ids are deduplicated, and empty input
    returns no rows.
    """
    return cluster_fingerprints(
        stored(compute_fingerprints(docs, shingle_words)), max_distance
    )
