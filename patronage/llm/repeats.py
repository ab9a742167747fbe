"""Remove passages that already occur in an earlier document, using sharded Aho-Corasick automata.

1. Hash every sliding window of words. Aggregating the hashes across all documents identifies the recurring windows
   and each one's *owner*, the first document that contains it.
2. Compile the owners' recurring passages into automata, sharded by owner.
3. Stream all documents again. Each segment of words is routed to the only shard that can match it, whose automaton
   finds the exact word-level matches. Hashes are only used for routing; a hash match alone never removes text.

Running every document through every shard would be quadratic in the corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from patronage.llm.arrays import (
    MEGABYTE,
    splitmix64,
    column_to_numpy,
    lengths_to_offsets,
    pack,
    compute_chunk_offsets,
    iter_chunks,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)
from patronage.llm.corpus import (
    count_blocks,
    count_partitions,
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
from patronage.llm.words import TokenizedTexts
from patronage.operators.joins import broadcast_if_small, lookup_join

_SEGMENT_SCHEMA = (
    "owner bigint, doc_id bigint, start bigint, windows bigint, text binary"
)
_MATCH_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, first_doc_id bigint, unmatched binary"
)

_WINDOWS_PER_SEGMENT = 4096
# Automata read each word as one code point. These start above the surrogate range, which is invalid in text.
_UNKNOWN_WORD_CODE_POINT = 0x10000


@dataclass(frozen=True)
class RepeatFinder:
    """Finds windows of ``window_words`` words that also occur in a document with a smaller id.

    The other settings limit per-task memory and never affect the result. ``key_bits`` is the number of hash bits
    that distinguish windows within a bucket; using fewer only sends more windows to the exact comparison.
    """

    window_words: int = 13
    block_bytes: int = 4 * MEGABYTE
    shard_windows: int = 25_000
    key_bits: int = 32
    lane_blocks: int = 10_000

    def __post_init__(self):
        if self.window_words < 1 or not 0 <= self.key_bits <= 32:
            raise ValueError("a window has at least one word, and a key up to 32 bits")

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return the repeated word ranges in ``texts`` as ``doc_id``, ``start``, ``end`` and ``first_doc_id``."""
        with scratch_tables(texts.sparkSession) as scratch:
            matches = scratch(
                self._locate(scratch(self._recurring_stretches(texts, scratch)))
            )
            # A window whose key collides with an earlier, different window is in no automaton. All its copies end up here.
            unmatched = matches.filter(isnotnull("unmatched")).drop("first_doc_id")
            first_docs = unmatched.groupBy("unmatched").agg(
                F.min("doc_id").alias("first_doc_id")
            )
            resolved = lookup_join(
                unmatched, first_docs, ["unmatched"], "inner"
            ).unionByName(matches)
            return stored(resolved.filter("first_doc_id < doc_id").drop("unmatched"))

    def _window_starts(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each window's first word, and the index of the text it belongs to."""
        counts = np.maximum(words.counts - self.window_words + 1, 0)
        return concat_ranges(words.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def _keys(
        self, words: TokenizedTexts, starts: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        """Return each window's key: its bucket id in the high 32 bits and ``key_bits`` of its hash in the low bits."""
        word_hashes = words.hashes()
        rolling_hashes = np.zeros(max(len(words) - self.window_words + 1, 0), np.uint64)
        for offset in range(self.window_words):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
        hashes = splitmix64(rolling_hashes[starts])
        return (
            (hashes >> 32) * np.uint64(num_buckets) >> 32 << 32
            | hashes & (2**self.key_bits - 1)
        ).view(np.int64)

    def _recurring_stretches(
        self, texts: DataFrame, scratch: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return segments of consecutive windows whose keys recur across documents and share an owner, with their text.

        Each block, and each lane of blocks, emits a key only once, however many documents contain the passage.
        """
        num_blocks = count_blocks(texts, self.block_bytes)
        num_buckets = count_partitions(num_blocks, 2)
        exchange = RecurringKeyExchange(count_partitions(num_blocks, self.lane_blocks))

        def emit_key_occurrences(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("doc_id")
            words = TokenizedTexts(rows["text"])
            starts, text_indices = self._window_starts(words)
            keys = self._keys(words, starts, num_buckets)
            order = np.argsort(keys)
            run_starts = find_run_offsets(keys[order])[:-1]
            first = np.minimum.reduceat(order, run_starts)
            last = np.maximum.reduceat(order, run_starts)
            is_shared = np.zeros(len(keys), bool)
            is_shared[first] = text_indices[first] != text_indices[last]
            # Restore text order so that the document ids form runs, which compress well.
            first = np.sort(first)
            occurrences = KeyOccurrences(
                keys[first],
                column_to_numpy(rows, "doc_id")[text_indices[first]],
                is_shared[first],
            )
            return exchange.report(rows["block"][0].as_py(), occurrences)

        def extract_segments(rows: pa.Table, recurring_keys: pa.Table) -> pa.Table:
            words = TokenizedTexts(rows["text"])
            starts, text_indices = self._window_starts(words)
            is_recurring, owners = exchange.look_up(
                self._keys(words, starts, num_buckets), recurring_keys
            )
            starts = starts[is_recurring]
            text_indices = text_indices[is_recurring]
            doc_positions = starts - words.offsets[text_indices]
            run_offsets = find_run_offsets(
                starts - np.arange(len(starts)),
                text_indices,
                owners,
                doc_positions // _WINDOWS_PER_SEGMENT,
            )
            first = run_offsets[:-1]
            last = run_offsets[1:] - 1
            byte_ranges = zip(
                words.starts[starts[first]],
                words.ends[starts[last] + self.window_words - 1],
            )
            return pa.table(
                {
                    "owner": owners[first],
                    "doc_id": column_to_numpy(rows, "doc_id")[text_indices[first]],
                    "start": doc_positions[first],
                    "windows": np.diff(run_offsets),
                    "text": pa.array(
                        [
                            words.content[start:end].tobytes()
                            for start, end in byte_ranges
                        ],
                        pa.binary(),
                    ),
                }
            )

        by_block = assign_blocks(texts, num_blocks).groupBy("block")
        recurring_keys = exchange.recurring(
            by_block.applyInArrow(emit_key_occurrences, KEY_OCCURRENCE_SCHEMA), scratch
        )
        return by_block.cogroup(recurring_keys.groupBy("block")).applyInArrow(
            extract_segments, _SEGMENT_SCHEMA
        )

    def _locate(self, segments: DataFrame) -> DataFrame:
        """Match each segment against its shard. Skewed shards are salted into lanes that each compile the automaton."""
        is_passage = col("owner") == col("doc_id")
        num_shards = count_partitions(
            segments.filter(is_passage).agg(F.sum("windows")).first()[0],
            self.shard_windows,
        )
        segments = segments.withColumn(
            "shard", pmod(xxhash64("owner"), lit(num_shards))
        )
        num_lanes = ceil(F.sum(octet_length("text")) / self.block_bytes)
        skewed_shards = (
            segments.filter(~is_passage)
            .groupBy("shard")
            .agg(num_lanes.alias("lanes"))
            .filter("lanes > 1")
        )
        target_lanes = when(is_passage, sequence(lit(0), col("lanes") - 1)).otherwise(
            array(pmod(xxhash64("doc_id", "start"), "lanes"))
        )
        salted = (
            lookup_join(segments, skewed_shards, ["shard"])
            .fillna(1, ["lanes"])
            .withColumn("lane", explode(target_lanes))
        )
        return salted.groupBy("shard", "lane").applyInArrow(
            lambda rows: self._match(rows), _MATCH_SCHEMA
        )

    def _compile(self, passages: pa.Table) -> tuple[ahocorasick.Automaton, pa.Array]:
        """Build an automaton that maps each window to its passage index, and return it with its vocabulary."""
        words = TokenizedTexts(passages["text"])
        encoded = words.values().dictionary_encode()
        symbols = _encode_as_code_points(encoded.indices)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for start, passage_index in zip(
            *(column.tolist() for column in self._window_starts(words))
        ):
            automaton.add_word(
                symbols[start : start + self.window_words], passage_index
            )
        automaton.make_automaton()
        return automaton, encoded.dictionary

    def _match(self, rows: pa.Table) -> pa.Table:
        is_passage = pc.equal(rows["owner"], rows["doc_id"])
        passages = rows.filter(is_passage)
        segments = rows.filter(pc.invert(is_passage))
        words = TokenizedTexts(segments["text"])
        tokens, sources = words.values(), np.full(len(words), -1)
        # A very long owner document can exceed the shard size, so compile and match the shard in chunks.
        sizes = column_to_numpy(passages, "windows") + self.window_words
        for chunk_start, chunk_end in pairwise(
            compute_chunk_offsets(sizes, 2 * self.shard_windows)
        ):
            automaton, vocabulary = self._compile(passages[chunk_start:chunk_end])
            matches = automaton.iter(
                _encode_as_code_points(pc.index_in(tokens, vocabulary))
            )
            match_ends, passage_indices = (
                np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
            )
            sources[match_ends - self.window_words + 1] = chunk_start + passage_indices
            automaton.clear()

        starts, segment_indices = self._window_starts(words)
        sources = sources[starts]
        run_offsets = find_run_offsets(
            segment_indices, np.where(sources < 0, -1 - starts, sources)
        )
        starts, segment_indices, sources = (
            starts[run_offsets[:-1]],
            segment_indices[run_offsets[:-1]],
            sources[run_offsets[:-1]],
        )
        doc_positions = (
            column_to_numpy(segments, "start")[segment_indices]
            + starts
            - words.offsets[segment_indices]
        )
        unmatched = [
            (
                b" ".join(tokens[start : start + self.window_words].to_pylist())
                if source < 0
                else None
            )
            for start, source in zip(starts.tolist(), sources.tolist())
        ]
        return pa.table(
            {
                "doc_id": column_to_numpy(segments, "doc_id")[segment_indices],
                "start": doc_positions,
                "end": doc_positions + np.diff(run_offsets) + self.window_words - 1,
                "first_doc_id": passages["doc_id"].take(
                    pa.array(sources, mask=sources < 0)
                ),
                "unmatched": pa.array(unmatched, pa.binary()),
            }
        )


def _encode_as_code_points(word_ids: pa.Array) -> str:
    return (
        (word_ids.fill_null(-1).to_numpy() + _UNKNOWN_WORD_CODE_POINT + 1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in iter_chunks(batches, "text"):
        words = TokenizedTexts(rows["text"])
        base_offsets = np.repeat(
            words.offsets[:-1], rows["spans"].value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(base_offsets + bound.to_numpy(), minlength=len(words) + 1)
            for bound in rows["spans"].flatten().flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        removed_indices = np.flatnonzero(is_removed)
        text_ends = np.repeat(words.text_offsets[1:], words.counts)
        byte_lengths = (
            np.minimum(np.append(words.starts, len(words.content))[1:], text_ends)
            - words.starts
        )
        remaining_bytes = np.delete(
            words.content,
            concat_ranges(words.starts[removed_indices], byte_lengths[removed_indices]),
        )
        offsets = (
            words.text_offsets
            - lengths_to_offsets(byte_lengths * is_removed)[words.offsets]
        )
        yield (
            rows.drop_columns("spans")
            .set_column(1, "text", pack(remaining_bytes, offsets).cast(pa.string()))
            .append_column("n_words", pa.array(words.counts))
            .append_column(
                "n_removed", pa.array(sum_segments(is_removed, words.offsets, np.int64))
            )
        )


def find_repeated_spans(
    docs: DataFrame, finder: RepeatFinder = RepeatFinder()
) -> DataFrame:
    """Return the word ranges ``start`` to ``end`` (exclusive) of each ``doc_id`` that already occur in ``first_doc_id``.

    Ranges within a document may overlap. See :func:`remove_repeats` for the matching rules.
    """
    return finder.spans(prepare_documents(docs))


def remove_repeats(
    docs: DataFrame,
    finder: RepeatFinder = RepeatFinder(),
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Remove the passages of each document that already occur in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, the ``carried`` pass-through columns, ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are removed if any
    window covering it also occurs in a document with a smaller id. All windows are evaluated against the original
    input. Among identical documents, the one with the smallest id is kept intact. Passages repeated only within a
    single document are also kept.

    Null text is treated as empty, texts shorter than a window are kept, and long texts are not truncated. Rows with
    a null id are dropped, duplicate ids are deduplicated, and empty input returns no rows.
    """
    texts = prepare_documents(docs, *carried)
    spans = finder.spans(texts.select("doc_id", "text")).groupBy("doc_id")
    spans = stored(spans.agg(collect_list(struct("start", "end")).alias("spans")))
    texts_with_spans = texts.join(broadcast_if_small(spans), "doc_id", "left")
    counts_schema = StructType.fromDDL("n_words bigint, n_removed bigint")
    return texts_with_spans.mapInArrow(
        _remove_spans, StructType([*texts.schema, *counts_schema])
    )
