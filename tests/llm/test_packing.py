"""Sequence packing tests: every token is packed exactly once, windows are full, and steps are load-balanced."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import jobs, packing
from patronage.llm.tokens import resolve_tokenizer_path

TIERS = (512, 1024, 2048)
TYPICAL_LENGTHS = (
    np.random.default_rng(2).lognormal(6.4, 1.0, 2500).astype(int) + 1
).tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 5000) | st.sampled_from([1, 512, 1025, 2047, 2048, 4096]))
)
def test_pieces_cover_documents_exactly_and_fill_all_but_last_window(lengths):
    windows = packing.pack_windows(lengths, TIERS)
    tokens_per_doc = [0] * len(lengths)
    pieces = [piece for window in windows for piece in window.pieces]
    for length, doc_index, start in sorted(pieces, key=lambda piece: piece.start):
        assert start == tokens_per_doc[doc_index] and length > 0
        tokens_per_doc[doc_index] += length
    padding = [
        window.tier - sum(piece.length for piece in window.pieces) for window in windows
    ]
    assert (
        tokens_per_doc == lengths
        and not any(padding[:-1])
        and min(padding, default=0) >= 0
    )


def test_short_documents_fill_long_windows_and_few_are_split():
    windows = packing.pack_windows(TYPICAL_LENGTHS, TIERS)
    piece_counts = Counter(
        piece.document for window in windows for piece in window.pieces
    )
    num_oversplit_docs = sum(
        count > -(-TYPICAL_LENGTHS[doc_index] // 2048)
        for doc_index, count in piece_counts.items()
    )
    assert {window.tier for window in windows} == set(
        TIERS
    ) and num_oversplit_docs < 0.1 * len(TYPICAL_LENGTHS)
    assert all(
        window.tier == 512 or window.pieces[0].length > window.tier / 2
        for window in windows
    )
    assert any(
        window.tier == 2048 and window.pieces[-1].length <= 512 for window in windows
    )


def test_ranks_in_a_step_have_same_tier_and_balanced_costs():
    windows = packing.pack_windows(TYPICAL_LENGTHS, TIERS)
    steps = defaultdict(lambda: defaultdict(list))
    for step, rank, window in packing.balance_steps(windows, 8, 2048):
        steps[step][rank].append(window)
    cost_with_idle_time = 0
    for ranks in steps.values():
        assert len({window.tier for batch in ranks.values() for window in batch}) == 1
        assert all(
            sum(window.tier for window in batch) <= 2048 for batch in ranks.values()
        )
        cost_with_idle_time += 8 * max(
            sum(window.attention_cost for window in batch) for batch in ranks.values()
        )
    assert sum(
        len(batch) for ranks in steps.values() for batch in ranks.values()
    ) == len(windows)
    assert sum(window.attention_cost for window in windows) > 0.98 * cost_with_idle_time


def test_packs_edge_case_rows(spark, odd_corpus, odd_ids):
    pieces = jobs.packed_pieces(spark, odd_corpus).collect()
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in sorted(pieces):
        token_ids = np.array([*odd_ids[piece.doc_id], 1], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in odd_ids.items()
    }
    assert (
        sum(length not in TIERS for length in tokens_per_sequence.values()) <= 1
        and max(tokens_per_sequence.values()) == 2048
    )


def test_assembled_sequences_match_pieces_across_multiple_blocks(odd_docs, odd_ids):
    pieces_df = packing.pack_documents(
        odd_docs,
        resolve_tokenizer_path(jobs.TOKENIZER),
        1,
        (64, 256),
        2,
        block_bytes=40_000,
    )
    starts = {
        (piece.sequence_id, piece.offset): piece.start for piece in pieces_df.collect()
    }
    for sequence in packing.assemble_sequences(pieces_df, pad_id=9).collect():
        expected = []
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            start = starts.pop((sequence.sequence_id, len(expected)))
            expected += [*odd_ids[doc_id], 1][start : start + length]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected + [9] * (
            sequence.tier - len(expected)
        )
    assert not starts


def test_empty_input(no_docs):
    assert (
        packing.pack_documents(
            no_docs, resolve_tokenizer_path(jobs.TOKENIZER), 1
        ).collect()
        == []
    )
