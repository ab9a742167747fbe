"""SpotSigs: document fingerprints built from the words that follow stopwords.

Stopwords are frequent in prose and rare in menus and lists, so the signatures capture a document's main content. See
Theobald, Siddharth and Paepcke, "SpotSigs" (2008).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    floor,
    greatest,
    least,
    log,
    row_number,
    sha2,
    struct,
    transform,
    when,
)

from patronage.llm.arrays import (
    splitmix64,
    column_to_numpy,
    lengths_to_offsets,
    pack,
    iter_chunks,
    find_run_offsets,
    sum_segments,
)
from patronage.llm.components import label_components
from patronage.llm.corpus import (
    count_partitions,
    prepare_session,
    scratch_tables,
    stored,
    prepare_documents,
    assign_blocks,
)
from patronage.llm.recurrence import (
    KEY_OCCURRENCE_SCHEMA,
    RecurringKeyExchange,
    KeyOccurrences,
)
from patronage.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from patronage.operators.joins import broadcast_if_small, lookup_join, salted_join

# Articles, auxiliaries and other very common words in English, German, French and Spanish.
STOPWORDS = tuple("""
    the a an of and to in is are was were be been that this it for with as on by from have has had can will
    der die das den dem des ein eine und ist sind war von mit zu auf für nicht sich
    le la les un une du de et est sont en que qui dans pour par sur avec au
    el los las una del y es son por para con se no
    """.split())

_SIGNATURE_BITS = 48
_BLOCK_SIGNATURES = 1_000_000
_LANE_BLOCKS = 10_000


@dataclass(frozen=True)
class SpotSigs:
    """Extract signatures made of an anchor and the next ``chain_length`` content words, ``spot_distance`` apart.

    ``anchors`` are stopwords. To also cover lists and other languages, the first word of a text is treated as an
    anchor, as is every word more than ``max_gap`` words after the preceding stopword or first word.

    With a distance of 1 and a gap no longer than the chain, every word belongs to a signature. Short chains keep
    near-duplicates similar, because an edit changes every chain that includes it.
    """

    anchors: tuple[str, ...] = STOPWORDS
    spot_distance: int = 1
    chain_length: int = 2
    max_gap: int = 2

    def signature_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 48-bit signatures of up to 65,536 texts as a flat array with per-text offsets."""
        words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_MASK)
        hashes = words.hashes()
        positions = np.arange(len(words))
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        stopword_hashes = TokenizedTexts(
            pc.utf8_lower(pa.array(self.anchors, pa.string())), ALPHANUMERIC_MASK
        ).hashes()
        is_stopword = pc.is_in(hashes, pa.array(stopword_hashes)).to_numpy(
            zero_copy_only=False
        )
        is_anchor = is_stopword | (positions == words.offsets[text_indices])
        anchors = np.flatnonzero(
            is_anchor
            | (positions - np.maximum.accumulate(positions * is_anchor) > self.max_gap)
        )

        content_positions = np.flatnonzero(~is_stopword)
        chain_starts = np.cumsum(~is_stopword)[anchors]
        signatures = hashes[anchors]
        text_indices = text_indices[anchors]
        limits = np.searchsorted(content_positions, words.offsets[1:])[text_indices]
        for step in range(self.chain_length):
            indices = chain_starts + step * self.spot_distance
            in_bounds = indices < limits
            signatures[in_bounds] = (
                splitmix64(signatures[in_bounds])
                + hashes[content_positions[indices[in_bounds]]]
            )

        keys = np.sort(
            text_indices.view(np.uint64) << _SIGNATURE_BITS
            | splitmix64(signatures) >> (64 - _SIGNATURE_BITS)
        )
        keys = keys[find_run_offsets(keys)[:-1]]
        offsets = np.searchsorted(
            (keys >> _SIGNATURE_BITS).view(np.int64), np.arange(len(texts) + 1)
        )
        return (keys & (2**_SIGNATURE_BITS - 1)).view(np.int64), offsets

    def of(self, text: Column | str) -> Column:
        """Return a struct column of sorted ``signatures`` and a ``fingerprint`` encoding each as 12 hex digits."""
        prepare_session(SparkSession.active())

        @arrow_udf("signatures array<bigint>, fingerprint string")
        def spot_signatures(texts: pa.Array) -> pa.Array:
            chunks = []
            for batch in iter_chunks(
                [pa.record_batch({"text": texts.fill_null("")})], "text"
            ):
                signatures, offsets = self.signature_sets(batch["text"])
                octets = (
                    signatures.astype(">i8")
                    .view(np.uint8)
                    .reshape(-1, 8)[:, -_SIGNATURE_BITS // 8 :]
                )
                hex_digits = pack(
                    np.frombuffer(octets.tobytes().hex().encode(), np.uint8),
                    offsets * _SIGNATURE_BITS // 4,
                )
                fields = [
                    pa.ListArray.from_arrays(offsets, signatures),
                    hex_digits.cast(pa.string()),
                ]
                chunks.append(
                    pa.StructArray.from_arrays(fields, ["signatures", "fingerprint"])
                )
            return pa.concat_arrays(chunks)

        return spot_signatures(text)


def jaccard_similarity(
    left: Column | str, right: Column | str, at_least: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1. Two empty sets have similarity 1.

    Returns null without comparing the sets if their sizes alone rule out a similarity of ``at_least``.
    """
    sizes = F.size(left), F.size(right)
    # Wrap the intersection size in a one-element array so it is computed once but can be referenced twice.
    intersection_size = array(F.size(array_intersect(left, right)))
    similarity = transform(
        intersection_size, lambda overlap: overlap / (sizes[0] + sizes[1] - overlap)
    )[0]
    return when(greatest(*sizes) == 0, 1.0).when(
        least(*sizes) / greatest(*sizes) >= at_least, similarity
    )


def fingerprint_documents(
    docs: DataFrame, spot_sigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return ``doc_id``, ``signatures`` and ``fingerprint`` per document. Identical texts share a fingerprint.

    Null, empty and wordless texts produce an empty set, and long texts are not truncated. Rows with a null id are
    dropped, the rest are deduplicated by id, and empty input returns no rows.
    """
    return (
        prepare_documents(docs)
        .select("doc_id", spot_sigs.of("text").alias("spots"))
        .select("doc_id", "spots.*")
    )


def _filter_candidate_sets(
    sets: DataFrame,
    num_blocks: int,
    threshold: float,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter distinct sets to those sharing enough signatures with all other sets combined to reach the threshold.

    Returns each set's ``node``, full ``size`` and ``recurring`` signatures, the only ones that can be in an
    intersection. Blocks shuffle short, packed keys instead of one row per signature. Key collisions can only cause
    false positives.
    """
    prepare_session(sets.sparkSession)
    exchange = RecurringKeyExchange(count_partitions(num_blocks, _LANE_BLOCKS))

    def compute_keys(table: pa.Table) -> np.ndarray:
        hashes = splitmix64(
            pc.list_flatten(table["signatures"]).to_numpy().view(np.uint64)
        )
        return (hashes % np.uint64(num_blocks << 32)).view(np.int64)

    def report_occurrences(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(compute_keys(table), return_counts=True)
        return exchange.report(
            table["block"][0].as_py(),
            KeyOccurrences(keys, np.zeros_like(keys), counts > 1),
        )

    def filter_block(table: pa.Table, recurring_keys: pa.Table) -> pa.Table:
        is_recurring, _ = exchange.look_up(compute_keys(table), recurring_keys)
        sizes = pc.list_value_length(table["signatures"]).to_numpy().astype(np.int32)
        counts = sum_segments(is_recurring, lengths_to_offsets(sizes), np.int64)
        recurring = pa.ListArray.from_arrays(
            lengths_to_offsets(counts),
            pc.list_flatten(table["signatures"]).to_numpy()[is_recurring],
        )
        pruned_sets = pa.table(
            {
                "node": column_to_numpy(table, "doc_id"),
                "size": sizes,
                "recurring": recurring,
            }
        )
        return pruned_sets.filter(counts / sizes >= threshold)

    sets_by_block = assign_blocks(
        sets.filter(F.size("signatures") > 0), num_blocks
    ).groupBy("block")
    recurring_by_block = exchange.recurring(
        sets_by_block.applyInArrow(report_occurrences, KEY_OCCURRENCE_SCHEMA), persist
    ).groupBy("block")
    return sets_by_block.cogroup(recurring_by_block).applyInArrow(
        filter_block, "node bigint, size int, recurring array<bigint>"
    )


def _pruned_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index on ``length_part`` and ``signature`` where any two similar sets share a posting list.

    Length buckets are wide enough that similar sets fall in the same or adjacent buckets. Prefix filtering orders
    signatures from rarest to most frequent and indexes a set only under those where the remaining signature count
    (``left``) is enough to reach the threshold.
    """
    postings = sets.select("node", "size", explode("recurring").alias("signature"))
    shared_signatures = postings.groupBy("signature").count().filter("count > 1")
    most_frequent_first = Window.partitionBy("node").orderBy(
        desc("count"), desc("signature")
    )
    length_bucket = floor(log("size") / -math.log(0.999 * threshold))
    return (
        lookup_join(postings, shared_signatures, ["signature"], "inner")
        .withColumn("left", row_number().over(most_frequent_first))
        .filter(col("left") / col("size") >= threshold)
        .select(
            explode(array(length_bucket, length_bucket + 1)).alias("length_part"),
            "signature",
            "node",
            "size",
            "left",
        )
    )


def _find_similar_pairs(
    postings: DataFrame, candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Pair indexed sets with candidates from the same posting list and another cluster that meet the threshold."""
    join_keys = ["length_part", "signature"]
    candidates = candidates.select(
        *join_keys, struct("node", "size", "left", "class_id").alias("partner")
    )
    max_overlap = least("left", "partner.left")
    pairs = (
        salted_join(postings, candidates, join_keys, "inner")
        .filter("class_id != partner.class_id")
        .filter(
            max_overlap / (col("size") + col("partner.size") - max_overlap) >= threshold
        )
        .select(
            greatest("node", "partner.node").alias("node"),
            least("node", "partner.node").alias("other"),
        )
    )
    pairs = stored(pairs.distinct())
    for side in ("node", "other"):
        side_sets = sets.toDF(side, f"{side}_size", f"{side}_set").join(
            pairs.select(side).distinct(), side
        )
        pairs = lookup_join(pairs, side_sets, [side])
    # Wrap the intersection size in a one-element array so it is computed once but can be referenced twice.
    intersection_size = array(F.size(array_intersect("node_set", "other_set")))
    is_similar = exists(
        intersection_size,
        lambda overlap: overlap / (col("node_size") + col("other_size") - overlap)
        >= threshold,
    )
    return pairs.filter(is_similar).select("node", "other")


def cluster_by_similarity(fingerprints: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component.

    ``fingerprints`` is the output of :func:`fingerprint_documents`. Documents are connected when their Jaccard
    similarity is at least ``threshold``, with no false negatives. Identical sets are deduplicated up front.

    The first pass compares each posting list only with its first member, which merges a large group of
    near-duplicates in linear time. The second compares only the sets outside a list's largest cluster with the
    other clusters in that list.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be over 0 and at most 1")
    index_keys = ["length_part", "signature"]
    with scratch_tables(fingerprints.sparkSession) as scratch:
        set_key = sha2("fingerprint", 256).alias("set_key")
        size = F.size("signatures").alias("size")
        keyed_docs = scratch(fingerprints.select("doc_id", set_key, size, "signatures"))
        representatives = scratch(
            keyed_docs.groupBy("set_key").agg(F.min("doc_id").alias("node"))
        )
        representative_ids = broadcast_if_small(
            representatives.select(col("node").alias("doc_id"))
        )
        distinct_sets = keyed_docs.select("doc_id", "signatures").join(
            representative_ids, "doc_id", "left_semi"
        )
        num_blocks = count_partitions(
            keyed_docs.agg(F.sum("size")).first()[0], _BLOCK_SIGNATURES
        )
        sets = scratch(
            _filter_candidate_sets(distinct_sets, num_blocks, threshold, scratch)
        )
        index = scratch(_pruned_index(sets, threshold))

        singletons = index.withColumn("class_id", col("node"))
        list_heads = singletons.groupBy(*index_keys).agg(
            F.min(struct("node", "size", "left", "class_id")).alias("head")
        )
        edges = scratch(
            _find_similar_pairs(
                singletons, list_heads.select(*index_keys, "head.*"), sets, threshold
            )
        )

        labeled_index = scratch(label_components(index, "node", edges, "class_id"))
        largest_clusters = (
            labeled_index.groupBy(*index_keys, "class_id").count().groupBy(*index_keys)
        )
        largest_clusters = largest_clusters.agg(
            F.max(struct("count", "class_id")).class_id.alias("largest")
        )
        remaining_postings = scratch(
            lookup_join(labeled_index, largest_clusters, index_keys).filter(
                "class_id != largest"
            )
        )
        edges = edges.union(
            _find_similar_pairs(labeled_index, remaining_postings, sets, threshold)
        )

        clusters = label_components(representatives, "node", edges, "class_id").drop(
            "node"
        )
        return stored(
            lookup_join(
                keyed_docs.select("doc_id", "set_key"), clusters, ["set_key"]
            ).drop("set_key")
        )
