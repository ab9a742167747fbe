"""Length-limited canonical Huffman codes, encoded in independently decodable blocks."""

from functools import cached_property

import numpy as np

from patronage.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from patronage.llm.words import sliding_uint64_windows

# Bounds the decoding table, which has one entry for every bit pattern as long as the longest codeword.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0.

    Among ids with equal counts, a smaller id never gets a shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} different ids need other codes than of {max_bits} bits (1 to {MAX_CODE_BITS})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = np.empty(0, np.int64)
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given code lengths, for blocks of up to ``block_ids`` ids.

    Each document is byte-aligned and starts a new block. A checkpoint is the bit offset at which a block starts.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths, self.block_ids = lengths, block_ids
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._patterns = 1 << (self._longest - lengths[self._ids].astype(np.int64))

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword of each id, left-aligned in 64 bits."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._ids] = lengths_to_offsets(self._patterns)[:-1].view(
            np.uint64
        ) << (64 - self._longest)
        return codewords

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The decoding table, mapping each bit pattern to the id and length of its leading codeword."""
        ids = np.repeat(self._ids.astype(np.uint32), self._patterns)
        return ids, self.lengths[ids]

    def blocks_of(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks per document, given the number of ids in each."""
        return -(-counts // self.block_ids)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty documents, returning the bytes, their byte offsets and document-relative checkpoints."""
        counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        doc_starts = unpadded_offsets[offsets]
        byte_offsets = lengths_to_offsets((np.diff(doc_starts) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - doc_starts)[:-1], counts
        )

        # A codeword spans at most two adjacent 32-bit words. Codewords never overlap, so a sum acts as a bitwise OR.
        word_idx = bit_offsets >> 5
        run_starts = find_run_offsets(word_idx)[:-1]
        word_pairs = np.add.reduceat(
            self._words[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        buffer = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        buffer[word_idx[run_starts]] = word_pairs >> 32
        buffer[word_idx[run_starts] + 1] |= word_pairs & 0xFFFFFFFF

        block_counts = self.blocks_of(counts)
        block_starts = np.repeat(
            offsets[:-1], block_counts
        ) + self.block_ids * concat_ranges(0, block_counts)
        checkpoints = unpadded_offsets[block_starts] - np.repeat(
            doc_starts[:-1], block_counts
        )
        return (
            buffer.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self, encoded: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode documents of ``counts`` ids each. Vectorized across blocks, with one table lookup per step."""
        block_counts = self.blocks_of(counts)
        remaining = np.repeat(counts, block_counts) - self.block_ids * concat_ranges(
            0, block_counts
        )
        # Pad the input because a partial block reads past its end. The extra ids are discarded.
        padding = np.zeros(self.block_ids * MAX_CODE_BITS // 8, np.uint8)
        windows = sliding_uint64_windows(np.concatenate([encoded, padding]))
        (id_table, length_table), bit_offsets = self._table, checkpoints.astype(
            np.int64
        )
        ids = np.empty((self.block_ids, len(bit_offsets)), np.uint32)
        for step in range(self.block_ids):
            pattern = (
                windows[bit_offsets >> 3]
                << (bit_offsets & 7).view(np.uint64)
                >> (64 - self._longest)
            ).view(np.int64)
            ids[step] = id_table[pattern]
            bit_offsets += length_table[pattern]
        return ids.T[np.arange(self.block_ids) < remaining[:, None]]
