"""Test PPM and unigram scores against a symbol-by-symbol reference implementation."""

import math
import random
import string
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, shiftright

from patronage.llm import jobs
from patronage.llm.adaptive_ppm import compute_adaptive_scores
from patronage.llm.ppm import PpmModel, UnigramBaseline
from tests.llm.samples import (
    make_documents_df,
    collect_by_key,
    lower,
    prose,
    split_words,
)


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for ngram, count in Counter(self.steps(text)).items():
                self.learn(*ngram, count)

    def learn(self, context, symbol, count=1):
        for start in range(self.order + 1):
            self.seen[context[start:]][symbol] += count

    def steps(self, text):
        encoded = (
            b"\xff" * self.order + " ".join(split_words(lower(text))).encode() + b"\xff"
        )
        return [
            (encoded[end - self.order : end], encoded[end])
            for end in range(self.order, len(encoded))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.seen.get(context[start:]):
                denominator = sum(
                    count for other, count in counts.items() if other not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in Counter(self.steps(text)).items()
        )

    def score_while_learning(self, text):
        total = 0.0
        for ngram in self.steps(text):
            total += math.log10(self.probability(*ngram))
            self.learn(*ngram)
        return total


def test_scores_match_reference_for_edge_case_rows(spark, odd_corpus, odd_texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in odd_texts
    }
    tokens = {
        doc_id: [*split_words(lower(text)), None] for doc_id, text in odd_texts.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if not is_held_out[doc_id]
        for token in tokens[doc_id]
    )
    reference = ReferencePpm(
        [text for doc_id, text in odd_texts.items() if not is_held_out[doc_id]], 4
    )
    total = counts.total()
    result = collect_by_key(jobs.ppm_scores(spark, odd_corpus))
    assert result.keys() == odd_texts.keys() and any(is_held_out.values())
    for doc_id, row in result.items():
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens[doc_id]
        )
        assert row[1:5] == (
            is_held_out[doc_id],
            len(tokens[doc_id]),
            sum(token in counts for token in tokens[doc_id]),
            total,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(odd_texts[doc_id]))
        )


def test_escapes_exclude_symbols_and_probabilities_sum_to_one(
    spark, odd_docs, odd_texts, no_broadcast
):
    training_texts = [prose(seed, 40) for seed in range(50, 55)]
    model = PpmModel.train(
        make_documents_df(spark, list(enumerate(training_texts))),
        order=6,
        block_bytes=300,
    )
    result = collect_by_key(model.score(odd_docs, block_bytes=8000))
    reference = ReferencePpm(training_texts, 6)
    assert [result[doc_id].score for doc_id in odd_texts] == pytest.approx(
        [reference.score(text) for text in odd_texts.values()]
    )
    assert all(row.n_escaped for row in result.values())

    contexts = [
        int.from_bytes(context, "big") << 8
        for context in (b"of the", b"qqqqka", b"qqqqqq")
    ]
    ngrams_df = spark.range(256).select(
        explode(array(*(col("id") + context for context in contexts))).alias("gram")
    )
    totals_df = (
        model.log_probabilities(ngrams_df)
        .groupBy(shiftright("gram", 8))
        .agg(F.sum(10 ** col("value")))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1, 1, 1])


@pytest.mark.parametrize("order", [0, 4, 8])
def test_adaptive_scores_match_byte_by_byte_reference(odd_docs, odd_texts, order):
    result = collect_by_key(compute_adaptive_scores(odd_docs, order))
    expected = {
        doc_id: ReferencePpm([], order).score_while_learning(text)
        for doc_id, text in odd_texts.items()
    }
    assert {doc_id: row.score for doc_id, row in result.items()} == pytest.approx(
        expected, rel=1e-9
    )


def test_adaptive_code_length_distinguishes_repetition_prose_and_noise(spark, no_docs):
    noise = "".join(
        random.Random(1).choices(string.ascii_lowercase + string.digits, k=2000)
    )
    docs_df = make_documents_df(
        spark, list(enumerate(["again and again " * 120, prose(1, 400), noise, None]))
    )
    repetitive_bpb, prose_bpb, noise_bpb, empty_bpb = (
        row.bits_per_byte for row in sorted(compute_adaptive_scores(docs_df).collect())
    )
    assert (
        repetitive_bpb < 0.5
        and 1.5 < prose_bpb < 3
        and noise_bpb > 5
        and empty_bpb == pytest.approx(8)
    )
    assert compute_adaptive_scores(no_docs).collect() == []


def test_empty_inputs(spark, no_docs):
    model = PpmModel.train(no_docs)
    baseline = UnigramBaseline.train(no_docs)
    docs_df = make_documents_df(spark, [(1, "a b")])
    assert model.score(docs_df).first().bits_per_byte == pytest.approx(8)
    assert baseline.score(docs_df).collect() == [(1, 3, 0, 0.0)]
    assert model.score(no_docs).collect() == []
