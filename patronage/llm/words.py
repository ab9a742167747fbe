"""Split a batch of texts into words, represented as offsets into their UTF-8 bytes."""

import numpy as np
import pyarrow as pa
import xxhash

from patronage.llm.arrays import splitmix64, lengths_to_offsets, pack, unpack

# Lookup tables marking which byte values are part of a word. Bytes of non-ASCII characters always are.
NON_WHITESPACE_MASK = bytes(not bytes([value]).isspace() for value in range(256))
LETTER_MASK = bytes(value > 127 or bytes([value]).isalpha() for value in range(256))
ALPHANUMERIC_MASK = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

SPACE = ord(" ")
_LONG_WORD_BYTES = 32


def sliding_uint64_windows(content: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), ">u8", padded, strides=(1,))


class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_mask: bytes = NON_WHITESPACE_MASK
    ):
        self.content, self.text_offsets = unpack(texts)
        self._in_word = np.frombuffer(self.content.tobytes().translate(word_mask), bool)
        is_continuation = np.zeros(len(self.content) + 1, bool)
        is_continuation[1:-1] = self._in_word[1:] & self._in_word[:-1]
        is_continuation[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(self._in_word & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return pack(
            self.content[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all words, each followed by one space, with per-word offsets."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        joined = np.full(offsets[-1], SPACE, np.uint8)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        joined[in_word] = self.content[self._in_word]
        return joined, offsets

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed eight bytes at a time."""
        windows = sliding_uint64_windows(self.content)
        lengths = self.ends - self.starts

        def read_chunk(
            word_indices: np.ndarray | slice, byte_offset: int
        ) -> np.ndarray:
            excess_bits = 8 * np.maximum(byte_offset + 8 - lengths[word_indices], 0)
            return windows[self.starts[word_indices] + byte_offset] >> excess_bits.view(
                np.uint64
            )

        hashes = splitmix64(
            splitmix64(lengths.view(np.uint64)) ^ read_chunk(slice(None), 0)
        )
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_words = np.flatnonzero(lengths > byte_offset)
            hashes[remaining_words] = splitmix64(
                hashes[remaining_words] ^ read_chunk(remaining_words, byte_offset)
            )
        for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.content[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes
