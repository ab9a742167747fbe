"""Test SimHash clustering and connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from patronage.llm import jobs, simhash
from patronage.llm.components import connected_components
from patronage.operators.columns import create_local_df
from tests.llm.samples import (
    collect_by_key,
    lower,
    find_connected_components,
    split_words,
)


def reference_simhash(text: str) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def cluster_by_hamming_distance(
    hashes: dict[int, int], distance: int
) -> dict[int, int]:
    pairs = combinations(hashes, 2)
    return find_connected_components(
        hashes,
        [(a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= distance],
    )


def test_groups_match_reference_for_edge_case_rows(spark, odd_corpus, odd_texts):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in odd_texts.items()}
    groups = cluster_by_hamming_distance(hashes, 3)
    assert collect_by_key(jobs.simhash_groups(spark, odd_corpus)) == {
        k: (k, f"{hashes[k]:016x}", groups[k]) for k in hashes
    }
    assert len(set(groups.values())) < len(set(hashes.values())) < len(hashes)


def test_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_every_combination_of_differing_bits(distance):
    masks = simhash.build_covering_masks(distance)
    assert len(masks) == 2 ** (distance + 1) - 1
    assert all((mask % 2**64).bit_count() >= 32 for mask in masks)
    for positions in combinations(range(64), distance):
        differing_bits = sum(1 << position for position in positions)
        assert any(not differing_bits & mask for mask in masks)


def test_oversized_buckets_are_split_without_losing_edges(spark):
    rng = random.Random(4)
    base_hash = rng.getrandbits(64)
    flippable_bits = [63, *rng.sample(range(63), 19)]
    hashes = {
        doc_id: base_hash
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, doc_id % 9))
        for doc_id in range(400)
    }
    signed_hashes = [
        (doc_id, (value + 2**63) % 2**64 - 2**63) for doc_id, value in hashes.items()
    ]
    result_df = simhash.cluster_fingerprints(
        create_local_df(spark, signed_hashes, "doc_id bigint, fingerprint bigint"),
        bucket_size=12,
    )
    expected = cluster_by_hamming_distance(hashes, 3)
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected
    assert 20 < len(set(expected.values())) < 300


def test_components_of_path_and_star_graphs_spanning_many_tasks(spark, many_partitions):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:119], nodes[1:120]),
        *((999, node) for node in nodes[120:250]),
        (nodes[260], nodes[260]),
    ]
    edges_df = create_local_df(spark, edges * 2, "a bigint, b bigint")
    expected = {
        node: root
        for node, root in find_connected_components([*nodes, 999], edges).items()
        if node != root
    }
    assert (
        dict(collect_by_key(connected_components(edges_df, links_per_task=60)).values())
        == expected
    )
