"""Adaptive PPM scoring: each document is encoded with a trie that starts empty and is updated after every byte.

The score measures the document's size under standalone PPM compression. It needs no training corpus, and the size is
small for repetitive text and large for noise in any language. Escapes and exclusion follow :mod:`patronage.llm.ppm`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.llm.arrays import (
    MEGABYTE,
    lengths_to_offsets,
    compute_chunk_offsets,
    iter_chunks,
    concat_ranges,
    find_run_offsets,
    sum_segments,
    stable_argsort,
)
from patronage.llm.corpus import prepare_documents
from patronage.llm.ppm import ALPHABET_SIZE, byte_grams

_CHUNK_BYTES = MEGABYTE // 8
_LOOKUP_BATCH_SIZE = 1_000_000


class _TrieLevel:
    """The trie nodes at one depth, with the text positions that visit each node.

    ``visits`` holds all positions, sorted by node and then by position. A node's id is the index of its first entry in
    that array. For each position, ``node`` is the visited node and ``count`` is the number of earlier visits to it.
    """

    def __init__(self, keys: np.ndarray):
        self.visits = stable_argsort(keys)
        run_offsets = find_run_offsets(keys[self.visits])
        nodes = np.repeat(run_offsets[:-1], np.diff(run_offsets))
        self.node = np.empty_like(nodes)
        self.count = np.empty_like(nodes)
        self.node[self.visits], self.count[self.visits] = (
            nodes,
            np.arange(len(keys)) - nodes,
        )
        self._node_and_time = nodes * len(keys) + self.visits

    def counts_at(self, nodes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the number of visits to each node before the corresponding position."""
        return (
            np.searchsorted(self._node_and_time, nodes * len(self.visits) + positions)
            - nodes
        )


def _compute_exclusion_counts(
    escape_positions: np.ndarray, num_excluded: np.ndarray, lower_level: _TrieLevel
) -> np.ndarray:
    """For each escape, sum the counts of its excluded symbols in the next lower-order context, as of that position.

    ``escape_positions`` are the positions where a symbol first occurs in a context, sorted by context and position.
    Entry ``i`` excludes the symbols of the ``num_excluded[i]`` entries before it.
    """
    totals = []
    for start, end in pairwise(compute_chunk_offsets(num_excluded, _LOOKUP_BATCH_SIZE)):
        sizes = num_excluded[start:end]
        excluded_nodes = lower_level.node[
            escape_positions[concat_ranges(np.arange(start, end) - sizes, sizes)]
        ]
        counts = lower_level.counts_at(
            excluded_nodes, np.repeat(escape_positions[start:end], sizes)
        )
        totals.append(sum_segments(counts, lengths_to_offsets(sizes), np.int64))
    return np.concatenate(totals)


def _compute_log_probabilities(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the log10 probability of each symbol given the preceding symbols in its text.

    Each context order, from empty to longest, is vectorized over all positions. A text's last symbol occurs nowhere
    else in that text, so the context that carries over to the next text's first symbol is always unseen.
    """
    level = _TrieLevel(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)))
    context = level.node
    context_count = level.count
    sorted_positions = level.visits
    numerator = np.ones(len(symbols))
    denominator = np.full(len(symbols), ALPHABET_SIZE)
    for depth in range(order + 1):
        lower_level = level
        level = _TrieLevel(context * ALPHABET_SIZE + symbols)
        is_new = level.count[sorted_positions] == 0
        cumulative_new = lengths_to_offsets(is_new)[:-1]
        distinct_count = np.empty_like(context_count)
        distinct_count[sorted_positions] = (
            cumulative_new - cumulative_new[context[sorted_positions]]
        )

        escape_positions = sorted_positions[is_new]
        exclusion_counts = (
            _compute_exclusion_counts(
                escape_positions, distinct_count[escape_positions], lower_level
            )
            if depth
            else distinct_count[escape_positions]
        )
        effective_count = level.count.astype(np.float64)
        effective_count[escape_positions] = (
            distinct_count[escape_positions]
            * numerator[escape_positions]
            / (denominator[escape_positions] - exclusion_counts)
        )
        numerator = np.where(context_count > 0, effective_count, numerator)
        denominator = np.where(
            context_count > 0, context_count + distinct_count, denominator
        )

        # The node visited at one position is the next position's context at the next depth.
        context = np.roll(level.node, 1)
        context_count = np.roll(level.count, 1)
        sorted_positions = (level.visits + 1) % len(symbols)
    return np.log10(numerator / denominator)


def compute_adaptive_scores(docs: DataFrame, order: int = 4) -> DataFrame:
    """Return ``doc_id``, ``score`` (log10 probability), ``n_symbols`` and ``bits_per_byte`` for each document.

    Each score depends only on its own text, so no text is shuffled and identical texts score the same. A null or empty
    text is encoded as just the end-of-text symbol, at eight bits, and long texts are not truncated. Rows with a null id
    are dropped, repeated ids are deduplicated, other columns are ignored, and an empty input gives an empty result.
    """
    if order < 0:
        raise ValueError("the order cannot be negative")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            symbols, offsets = byte_grams(chunk["text"], order=0)
            scores = sum_segments(
                _compute_log_probabilities(symbols, offsets, order), offsets, np.float64
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": scores,
                    "n_symbols": np.diff(offsets),
                }
            )

    scored_df = prepare_documents(docs).mapInArrow(
        score_batches, "doc_id bigint, score double, n_symbols bigint"
    )
    return scored_df.withColumn(
        "bits_per_byte", -col("score") / math.log10(2) / col("n_symbols")
    )
