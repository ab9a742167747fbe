"""Pack documents into training sequences of several context sizes, grouped into load-balanced steps.

Attention cost is quadratic in piece length, so short documents train cheaply in short windows while long ones
keep their context. See Yao et al., "Hierarchical Balance Packing" (2025).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from patronage.llm.arrays import (
    MEGABYTE,
    column_to_numpy,
    lengths_to_offsets,
    pack,
    unpack,
)
from patronage.llm.corpus import count_blocks, prepare_documents, assign_blocks
from patronage.llm.tokens import TOKEN_ID_DTYPE, tokenize

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "tier bigint, step_id bigint, rank bigint, ids binary"
)

# Where possible, avoid leaving a gap or the remainder of a split piece shorter than this.
_MIN_GAP_TOKENS = 32


class Piece(NamedTuple):
    """A contiguous span of one document's tokens. Pieces sort by length."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    """A training sequence of up to ``tier`` tokens."""

    tier: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def _pop_best_fit(gap: int, pending: list[Piece]) -> Piece:
    """Pop an exact fit, else the longest piece that leaves a usable gap, else a longer piece split to fit."""
    exact_index = bisect_left(pending, (gap,))
    if exact_index < len(pending) and pending[exact_index].length == gap:
        return pending.pop(exact_index)
    if num_shorter := bisect_left(pending, (gap - _MIN_GAP_TOKENS + 1,)):
        return pending.pop(num_shorter - 1)
    piece = pending.pop(
        min(bisect_left(pending, (gap + _MIN_GAP_TOKENS,)), len(pending) - 1)
    )
    if piece.length > gap:
        insort(pending, Piece(piece.length - gap, piece.document, piece.start + gap))
    return piece._replace(length=min(piece.length, gap))


def pack_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Pack all tokens of documents with the given lengths into windows. Every window but the last is full.

    Documents are split at the longest tier size, and each piece belongs to the shortest tier that fits it. Tiers are
    packed longest first, and the gaps in their windows are filled with pieces from the shorter tiers.
    """
    pending = sorted(
        Piece(min(length - start, tiers[-1]), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    windows = []
    for tier, shorter_tier in zip(tiers[::-1], [*tiers[-2::-1], 0]):
        while pending and pending[-1].length > shorter_tier:
            pieces = [pending.pop()]
            gap = tier - pieces[0].length
            while gap and pending:
                pieces.append(_pop_best_fit(gap, pending))
                gap -= pieces[-1].length
            windows.append(Window(tier, pieces))
    return windows


def balance_steps(
    windows: Sequence[Window], num_ranks: int, tokens_per_rank: int
) -> Iterator[tuple[int, int, Window]]:
    """Assign each window to a training step and a data-parallel rank, yielding ``(step, rank, window)``.

    A step holds windows of one tier and of similar cost, up to ``tokens_per_rank`` tokens for each rank. Within a
    step, each window goes to the least loaded rank with spare capacity.
    """
    step = 0
    for tier in sorted({window.tier for window in windows}, reverse=True):
        sorted_windows = sorted(
            (window for window in windows if window.tier == tier),
            key=lambda w: -w.attention_cost,
        )
        windows_per_rank = tokens_per_rank // tier
        for start in range(0, len(sorted_windows), num_ranks * windows_per_rank):
            rank_costs = [[] for _ in range(num_ranks)]
            for window in sorted_windows[start : start + num_ranks * windows_per_rank]:
                rank = min(
                    range(num_ranks),
                    key=lambda rank: (
                        len(rank_costs[rank]) == windows_per_rank,
                        sum(rank_costs[rank]),
                    ),
                )
                rank_costs[rank].append(window.attention_cost)
                yield step, rank, window
            step += 1


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    num_ranks: int = 8,
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence; see ``PIECE_SCHEMA``.

    Each token belongs to exactly one piece. Documents are randomly partitioned into blocks of about ``block_bytes``
    of text, which are packed independently: a block has at most one padded sequence and one partial step per tier.
    Sequence and step ids are unique, but not consecutive across blocks.

    A null or empty text yields only the EOS token, and a long text spans several sequences. Length ties are broken by
    ``doc_id``. Rows with a null ``doc_id`` are dropped, ids are deduplicated, and empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or num_ranks < 1:
        raise ValueError("give at least one positive tier and one rank")

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        token_counts = column_to_numpy(table, "n_tokens")
        placements = []
        assignments = balance_steps(
            pack_windows(token_counts.tolist(), tiers), num_ranks, tiers[-1]
        )
        for sequence, (step, rank, window) in enumerate(assignments):
            offset = 0
            for piece in window.pieces:
                placements.append(
                    (
                        piece.document,
                        piece.start,
                        piece.length,
                        sequence,
                        offset,
                        window.tier,
                        step,
                        rank,
                    )
                )
                offset += piece.length
        doc_index, start, length, sequence, offset, tier, step, rank = np.array(
            sorted(placements), np.int64
        ).T
        base_id = table["block"][0].as_py() << 32
        return pa.table(
            {
                "doc_id": column_to_numpy(table, "doc_id")[doc_index],
                "start": start,
                "length": length,
                "doc_tokens": token_counts[doc_index],
                "sequence_id": base_id + sequence,
                "offset": offset,
                "tier": tier,
                "step_id": base_id + step,
                "rank": rank,
                "ids": pack(
                    unpack(table["ids"], TOKEN_ID_DTYPE)[0], lengths_to_offsets(length)
                ),
            }
        )

    tokens_df = assign_blocks(
        tokenize(docs_df, tokenizer_path, eos_id),
        count_blocks(prepare_documents(docs_df), block_bytes),
    )
    return tokens_df.groupBy("block").applyInArrow(pack_block, PIECE_SCHEMA)


def assemble_sequences(pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its tier and its pieces' ``doc_ids`` and ``lengths``."""
    pad_bytes = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    group_cols = ["sequence_id", "tier", "step_id", "rank"]
    return (
        pieces_df.groupBy(*group_cols)
        .agg(sorted_pieces.alias("parts"))
        .select(
            *group_cols,
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            rpad(
                token_ids, (col("tier") * len(pad_bytes)).cast("int"), lit(pad_bytes)
            ).alias("ids"),
        )
    )
