"""Tokenize whole documents using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from patronage.llm.arrays import MEGABYTE, lengths_to_offsets, pack, iter_chunks, unpack
from patronage.llm.corpus import prepare_documents
from patronage.llm.words import TokenizedTexts

# Token ids are packed into binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

_CACHE_BYTES = 48 * MEGABYTE
_CHUNK_BYTES = 3 * MEGABYTE
# A word of Latin-1 letters, which Unicode normalization never composes together, plus an optional period or comma.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_PLAIN_LETTERS = "".join(filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
_WHITESPACE_PROBE_TEXT = " It's  two\twords,\n\nor 34 more ?\r\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Tokenizer wrapper that produces the same ids as encoding each full text directly.

    A tokenizer that discards whitespace encodes each word independently, so its ids are stored in a size-limited
    per-word cache that avoids most calls. If it also preprocesses plain words character by character, cache misses
    on those words go straight to its model, which is three times as fast. Both properties are probed at
    construction; any other tokenizer falls back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        ignores_whitespace = self._ids(_WHITESPACE_PROBE_TEXT) == list(
            chain(*map(self._ids, _WHITESPACE_PROBE_TEXT.split()))
        )
        self.by_word = ignores_whitespace and all(
            token.content.split() == [token.content] for token in added_tokens
        )
        self._spelling = {
            ord(letter): self._prepared(letter) for letter in _PLAIN_LETTERS
        }
        self._endings = {suffix: self._ids(suffix) for suffix in ("", ".", ",")}
        probes = [
            *_PLAIN_LETTERS,
            *(_PLAIN_LETTERS + suffix for suffix in self._endings),
        ]
        fast_path_matches = all(
            self._plain_ids(word) == self._ids(word) for word in probes
        )
        self.by_letter = fast_path_matches and all(
            token.content.strip(f"{_PLAIN_LETTERS}.,") for token in added_tokens
        )
        self._known = pa.table(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        if not self.by_word:
            encoded = [
                np.array(self._ids(text), TOKEN_ID_DTYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([len(ids) for ids in encoded])
            )
        words = TokenizedTexts(texts)
        dict_array = words.values().dictionary_encode()
        ids, word_offsets = unpack(
            self._ids_of_words(dict_array.dictionary).take(dict_array.indices),
            TOKEN_ID_DTYPE,
        )
        return ids, word_offsets[words.offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _plain_ids(self, word: str) -> list[int]:
        if match := _PLAIN_WORD_PATTERN.fullmatch(word):
            tokens = self._model.tokenize(match[1].translate(self._spelling))
            return [token.id for token in tokens] + self._endings[match[2]]
        return self._ids(word)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table(
            {
                "word": cache_misses,
                "ids": self._tokenize(cache_misses.cast(pa.string()).to_pylist()),
            }
        )
        if self._known.nbytes < _CACHE_BYTES and len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _tokenize(self, words: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for word_token_ids in map(
            self._plain_ids if self.by_letter else self._ids, words
        ):
            ids += word_token_ids
            offsets.append(len(ids))
        return pack(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` (the full text's token ids followed by ``eos_id``) per document.

    The tokenizer file is read on the driver and shipped with the tasks, so executors need no local copy. A null or
    empty text produces only ``eos_id``. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
            ids, offsets = _get_worker_encoder(definition).encode(batch["text"])
            counts = np.diff(offsets) + 1
            ids_with_eos = pack(
                np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(counts)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counts, "ids": ids_with_eos}
            )

    return prepare_documents(docs).mapInArrow(
        encode_partition, "doc_id bigint, n_tokens bigint, ids binary"
    )
