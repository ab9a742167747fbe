"""Test the inverted index and benchmark contamination search against a brute-force scan."""

import hashlib
import random
import re
from collections import Counter

from patronage.llm import jobs, phrase_index
from patronage.llm.phrase_index import PhraseIndex, find_contamination, extract_term_ids
from patronage.operators.columns import create_local_df
from tests.llm.samples import (
    make_documents_df,
    collect_by_key,
    lower,
    edge_case_rows,
    prose,
)
from tests.support import get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = prose(1, 60).split()
ITEMS = [
    (2, "-".join(PASSAGE[15:40])),
    (10, " ".join(PASSAGE[20:30]) + " then something unseen"),
    *[(11, "Again, AGAIN")] * 2,
    (12, "ONE"),
    (12, "tie of four"),
    (13, "école"),
    (14, "ÉcOle"),
    (15, " ".join([*PASSAGE[:5], "the", *PASSAGE[5:10]])),
    (16, None),
    (17, "$ ?!"),
    (None, "two words"),
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def test_contamination_report_for_edge_case_rows(spark, odd_texts, tmp_path):
    make_documents_df(spark, edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_df(spark, ITEMS, ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    items = [
        (str(item_id), tokenize(text))
        for item_id, text in ITEMS
        if item_id is not None and tokenize(text)
    ]
    ngrams = [
        (item_id, words[start : start + 10])
        for item_id, words in items
        for start in range(max(len(words) - 9, 1))
    ]
    expected = {}
    for doc_id, text in odd_texts.items():
        words, matched_positions, matched_items = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(ngram)] == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_items.add(item_id)
        digest = hashlib.sha256(",".join(sorted(matched_items)).encode()).hexdigest()
        expected[doc_id] = (
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_items),
            digest,
            bool(matched_positions),
        )
    assert (
        collect_by_key(jobs.benchmark_contamination(spark, str(tmp_path))) == expected
    )
    assert {row[3] for row in expected.values()} == {0, 1, 2}


def test_proximity_search_on_saved_index(spark, tmp_path, no_broadcast):
    rng = random.Random(2)
    texts = {
        doc_id: rng.choices("abcdef", [40, 20, 10, 6, 3, 1], k=rng.randrange(60))
        for doc_id in range(40)
    }
    phrases = dict(enumerate(["abc", "adab", "fa", "e", "cbabd", "az"]))
    term_counts = Counter(word for words in texts.values() for word in words)
    expected = []
    for phrase_id, phrase in phrases.items():
        anchor = min(range(len(phrase)), key=lambda offset: term_counts[phrase[offset]])
        for doc_id, words in texts.items():
            word_by_position = dict(enumerate(words))
            for start in (
                position - anchor
                for position, word in word_by_position.items()
                if word == phrase[anchor]
            ):
                windows = [
                    [
                        word_by_position.get(start + offset + shift)
                        for shift in (0, -1, 1)
                    ]
                    for offset in range(len(phrase))
                ]
                if all(term in window for term, window in zip(phrase, windows)):
                    expected.append(
                        (
                            phrase_id,
                            doc_id,
                            start,
                            all(
                                term == window[0]
                                for term, window in zip(phrase, windows)
                            ),
                        )
                    )

    PhraseIndex.build(
        make_documents_df(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        ),
        str(tmp_path / "ix"),
    )
    queries_df = create_local_df(
        spark,
        [(phrase_id, " ".join(phrase)) for phrase_id, phrase in phrases.items()],
        "phrase_id int, text string",
    )
    matches_df = PhraseIndex.open(spark, str(tmp_path / "ix")).search(
        queries_df.withColumn("terms", extract_term_ids("text")), slop=1
    )
    assert sorted(matches_df.collect()) == sorted(expected)
    assert {match[3] for match in expected} == {True, False}


def test_indexing_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = get_physical_plan(
        phrase_index._build_postings(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    )
    assert (
        not re.search("Exchange|Python|Arrow|Pandas", plan)
        and plan.count("split(") == 1
    )


def test_empty_inputs(spark, no_docs):
    assert (
        find_contamination(
            no_docs, create_local_df(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    uncontaminated_df = find_contamination(
        make_documents_df(spark, [(1, "one")]), create_local_df(spark, [], ITEM_SCHEMA)
    )
    assert uncontaminated_df.collect() == [(1, 1, [], [], False)]
