"""Test SpotSigs signatures against plain word chains, and clustering against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from patronage.llm import jobs, spotsigs
from patronage.llm.spotsigs import (
    STOPWORDS,
    SpotSigs,
    fingerprint_documents,
    jaccard_similarity,
    cluster_by_similarity,
)
from patronage.operators.columns import create_local_df
from tests.llm.samples import (
    expected_texts_by_id,
    make_documents_df,
    collect_by_key,
    edge_case_rows,
    prose,
    find_connected_components,
)


def reference_signatures(
    text: str, distance: int = 1, chain_length: int = 2, max_gap: int = 2
) -> set[tuple]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    signatures = set()
    last_anchor = 0
    for i, word in enumerate(words):
        last_anchor = i if word in STOPWORDS else last_anchor
        if i == last_anchor or i - last_anchor > max_gap:
            following = [
                token for token in words[i + 1 : i + 60] if token not in STOPWORDS
            ]
            signatures.add((word, *following[::distance][:chain_length]))
    return signatures


def likeness(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize("settings", [(), (2, 3, 16)])
def test_signature_overlap_matches_reference_on_edge_cases(
    odd_docs, odd_texts, settings
):
    result = collect_by_key(
        fingerprint_documents(odd_docs, SpotSigs(STOPWORDS, *settings))
    )
    chains = {
        doc_id: reference_signatures(text, *settings)
        for doc_id, text in odd_texts.items()
    }
    assert {doc_id: len(row.signatures) for doc_id, row in result.items()} == {
        doc_id: len(chains[doc_id]) for doc_id in chains
    }
    for left, right in combinations(chains, 2):
        assert len({*result[left].signatures} & {*result[right].signatures}) == len(
            chains[left] & chains[right]
        )
    for row in result.values():
        assert row.fingerprint == "".join(
            f"{signature:012x}" for signature in sorted(row.signatures)
        )


def test_jaccard_similarity_applies_length_filter(spark):
    rows = [([1, 2, 3], [2, 3, 4]), ([], []), ([1], [1, 2, 3]), ([], [1])]
    pairs_df = create_local_df(spark, rows, "a array<bigint>, b array<bigint>")
    result = pairs_df.select(
        jaccard_similarity("a", "b"), jaccard_similarity("a", "b", at_least=0.5)
    ).collect()
    assert result == [(0.5, 0.5), (1.0, 1.0), (1 / 3, None), (0.0, None)]


@pytest.mark.parametrize("threshold", [0.8, 0.45])
def test_clusters_match_all_pairs_comparison(spark, threshold):
    rng, rows = random.Random(6), edge_case_rows()
    for doc_id in rng.sample(range(1000, 2000), 150):
        words = prose(100 + doc_id % 4, 200).split()
        start = rng.randrange(40)
        rows.append((doc_id, " ".join(words[start : start + rng.randrange(70, 150)])))
    chains = {
        doc_id: reference_signatures(text)
        for doc_id, text in expected_texts_by_id(rows).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(chains, 2)
        if likeness(chains[a], chains[b]) >= threshold
    ]
    result = cluster_by_similarity(
        fingerprint_documents(make_documents_df(spark, rows)), threshold
    )
    assert dict(collect_by_key(result).values()) == find_connected_components(
        chains, edges
    )
    assert len(edges) > 100


def test_changing_any_word_changes_fingerprint(spark):
    words = [f"word{i}" if i not in (4, 9, 10, 35) else "the" for i in range(45)]
    edited = [
        " ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(len(words))
    ]
    rows = list(enumerate([" ".join(words), *edited]))
    assert fingerprint_documents(make_documents_df(spark, rows)).select(
        "fingerprint"
    ).distinct().count() == len(rows)


def test_job_clusters_near_duplicates_but_not_clean_short_or_junk_texts(
    spark, tmp_path
):
    originals = [prose(seed, 60) for seed in range(300, 340)]
    near_duplicates = []
    for words in map(str.split, originals):
        near_duplicates.append(" ".join([*words[:30], "replaced", *words[31:]]))
    clean = [f"{prose(seed, 60)}\n{prose(340, 30)}" for seed in range(341, 351)]
    short = [
        "one",
        "the one",
        "the other",
        *(f"It was a cold dark winter {suffix}" for suffix in ("day", "sea road")),
    ]
    # Synthetic junk text: menus, symbols and numbers.
    junk = [
        *(
            " | ".join(["home", *(f"item{menu}x{i}" for i in range(8)), "contact"])
            for menu in range(5)
        ),
        *(prose(seed, 40).replace(" ", "### ") for seed in range(351, 356)),
        *(" ".join(map(str, range(start, start + 30))) for start in (0, 20, 40)),
        *(f"the {word} " * 30 for word in ("buy", "win")),
    ]
    texts = [*originals, *clean, *short, *junk]
    make_documents_df(
        spark, [*enumerate(texts), *enumerate(near_duplicates, 1000)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {doc_id: doc_id for doc_id in range(len(texts))} | {
        1000 + doc_id: doc_id for doc_id in range(len(near_duplicates))
    }
    assert (
        dict(collect_by_key(jobs.spot_signature_classes(spark, str(tmp_path))).values())
        == expected
    )


def test_empty_table(no_docs):
    assert cluster_by_similarity(fingerprint_documents(no_docs)).collect() == []


def test_indexes_only_candidate_sets_across_multiple_blocks(spark, monkeypatch):
    def spy_pruned_index(sets_df, threshold):
        indexed_nodes.extend(row.node for row in sets_df.collect())
        return original_pruned_index(sets_df, threshold)

    # All non-empty sets share signature 0. Sets 100 and 101 are exactly at the threshold, and 102 is just below it.
    sets = {
        doc_id: [0, *range(100 * doc_id, 100 * doc_id + 9)] for doc_id in range(1, 30)
    }
    sets |= {
        100: [*range(7)],
        101: [*range(10)],
        102: [*range(7), 20, 21, 22, 23],
        103: [*range(7)],
        104: [],
        105: [],
    }
    rows = [
        (doc_id, signatures, str(signatures)) for doc_id, signatures in sets.items()
    ]
    original_pruned_index = spotsigs._pruned_index
    indexed_nodes = []
    monkeypatch.setattr(spotsigs, "_pruned_index", spy_pruned_index)
    monkeypatch.setattr(spotsigs, "_BLOCK_SIGNATURES", 40)
    monkeypatch.setattr(spotsigs, "_LANE_BLOCKS", 4)
    result = cluster_by_similarity(
        create_local_df(
            spark, rows, "doc_id bigint, signatures array<bigint>, fingerprint string"
        )
    )
    assert dict(collect_by_key(result).values()) == {
        doc_id: doc_id for doc_id in sets
    } | {101: 100, 103: 100, 105: 104}
    assert sorted(indexed_nodes) == [100, 101]
