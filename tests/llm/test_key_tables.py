"""Test that key counts and sums do not depend on the number of shards and buckets."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from patronage.llm.corpus import prepare_documents
from patronage.llm.key_tables import (
    BLOCK_BYTES,
    BLOCKS_PER_SHARD,
    count_keys,
    plan_shards_and_buckets,
    sum_key_values,
)
from patronage.llm.ppm import byte_grams
from patronage.operators.columns import create_local_df
from tests.llm.samples import collect_by_key

BYTE_BIGRAMS = partial(byte_grams, order=1)


@pytest.fixture(scope="module")
def odd_keys(odd_texts) -> dict[int, list[int]]:
    return {
        doc_id: BYTE_BIGRAMS(pa.array([text]))[0].tolist()
        for doc_id, text in odd_texts.items()
    }


def test_bucket_fan_in_is_bounded():
    num_blocks = 100 * 2**40 // BLOCK_BYTES
    num_shards, num_buckets = plan_shards_and_buckets(num_blocks)
    assert (
        num_blocks / num_shards <= BLOCKS_PER_SHARD and num_buckets < BLOCKS_PER_SHARD
    )


def test_minimum_bucket_count_applies_to_single_block():
    assert plan_shards_and_buckets(1, fewest_buckets=5000) == (1, 5003)


def test_counts_are_aggregated_across_shards(odd_docs, odd_keys, many_partitions):
    counts = collect_by_key(
        count_keys(
            prepare_documents(odd_docs), BYTE_BIGRAMS, block_bytes=8000, lane_blocks=5
        )
    )
    assert dict(counts.values()) == Counter(
        key for keys in odd_keys.values() for key in keys
    )


def test_every_shard_finds_all_lookup_entries(spark, odd_docs, odd_keys):
    values = {
        key: float(key % 97) for keys in odd_keys.values() for key in keys if key % 5
    }
    lookup_df = create_local_df(spark, values.items(), "key bigint, value double")
    sums = collect_by_key(
        sum_key_values(
            prepare_documents(odd_docs),
            BYTE_BIGRAMS,
            lookup_df,
            8000,
            lane_blocks=5,
            bucket_entries=20,
        )
    )
    assert sums == {
        doc_id: (
            doc_id,
            len(keys),
            sum(values.get(key, 0) for key in keys),
            [key for key in keys if key not in values],
        )
        for doc_id, keys in odd_keys.items()
    }
