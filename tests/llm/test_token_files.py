"""Test tokenization, Huffman codes against exhaustive search, and token file round trips."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import jobs
from patronage.llm.arrays import lengths_to_offsets
from patronage.llm.huffman import HuffmanCode, compute_code_lengths
from patronage.llm.token_files import TokenFile, read_token_files, write_token_files
from patronage.llm.tokens import Encoder, tokenize, resolve_tokenizer_path
from tests.llm.samples import collect_by_key


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_preserves_token_ids(name, by_word):
    definition = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    assert (encoder.by_word and encoder.by_letter) == by_word

    @settings(deadline=None, max_examples=200, database=None, derandomize=True)
    @given(
        st.lists(
            st.text() | st.text("thEénÀßÿ×µ., ") | st.text(" \n ́aAΣ's1.<|>"),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match_tokenizer()


@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 100], [5, 5, 5, 5, 5], [1, 2, 3, 5, 8, 13], [9, 1]]
)
@pytest.mark.parametrize("max_bits", [3, 4, 6])
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits)
    codes = (
        code
        for code in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in code) <= 1
    )
    assert lengths[1:] @ counts == min(np.dot(code, counts) for code in codes)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )


def test_code_words_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_ids=2)
    encoded, offsets, checkpoints = code.encode(
        np.array([1, 4, 0, 3, 4]), np.array([0, 4, 5])
    )
    assert encoded.tolist() == [0b0_10_110_11, 0b1_0000000, 0b10_000000]
    assert (offsets.tolist(), checkpoints.tolist()) == ([0, 2, 3], [0, 3, 0])
    assert code.decode(encoded, np.array([3]), np.array([2])).tolist() == [0, 3]
    with pytest.raises(ValueError, match="5 different ids"):
        compute_code_lengths(np.ones(5, int), 2)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 40), min_size=1), min_size=1), st.integers(1, 9)
)
def test_block_encoding_round_trip(documents, block_size):
    ids = np.concatenate(documents)
    counts = np.array([len(document) for document in documents])
    code = HuffmanCode(
        compute_code_lengths(np.bincount(ids) * 2 ** np.arange(ids.max() + 1), 24),
        block_size,
    )
    encoded, offsets, checkpoints = code.encode(ids, lengths_to_offsets(counts))
    checkpoints += np.repeat(8 * offsets[:-1], code.blocks_of(counts))
    assert code.decode(encoded, checkpoints, counts).tolist() == ids.tolist()


def test_token_file_index_on_edge_cases(spark, odd_corpus, odd_ids):
    ids_with_eos = {
        doc_id: np.array([*ids, 2], "<u4") for doc_id, ids in odd_ids.items()
    }
    starts = accumulate(map(len, ids_with_eos.values()), initial=0)
    expected = {
        doc_id: (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_with_eos.items(), starts)
    }
    assert collect_by_key(jobs.token_file_index(spark, odd_corpus)) == expected


def test_files_roll_over_in_id_order_and_allow_random_access(
    spark, odd_docs, odd_ids, tmp_path, many_partitions
):
    folder = tmp_path / "token files"
    tokens_df = tokenize(odd_docs, resolve_tokenizer_path(jobs.TOKENIZER), 7)
    shards = write_token_files(
        tokens_df, str(folder), shard_bytes=1500, max_bits=11, block_ids=16
    )
    assert len(shards) > 3 and sum(shard["tokens"] for shard in shards) == sum(
        len(ids) + 1 for ids in odd_ids.values()
    )
    tokens_by_doc = {}
    for shard in shards:
        with pa.OSFile(str(folder / shard["file"])) as file:
            token_file = TokenFile(file)
            assert token_file.code.lengths.max() == 11
            tokens_by_doc |= {
                doc_id: token_file.read(i, i + 1).tolist()
                for i, doc_id in enumerate(token_file.doc_ids)
            }
    assert list(tokens_by_doc.items()) == [
        (doc_id, [*ids, 7]) for doc_id, ids in odd_ids.items()
    ]
    starts = dict(
        read_token_files(spark, str(folder)).select("doc_id", "start").collect()
    )
    assert starts == dict(
        zip(tokens_by_doc, accumulate(map(len, tokens_by_doc.values()), initial=0))
    )
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, str(folder))


def test_empty_table(spark, no_docs, tmp_path):
    assert (
        write_token_files(
            tokenize(no_docs, resolve_tokenizer_path(jobs.TOKENIZER), 2), str(tmp_path)
        )
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
