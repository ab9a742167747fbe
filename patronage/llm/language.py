"""Bayesian language identification from a text's content, its declared language and other texts on the same site.

The posterior of a language is the product of the text likelihood, the likelihood of the declared language and a
hierarchical prior. The prior is refined from the corpus level through URL suffix and domain down to host, using the
other texts at each level. The text likelihood dominates for long texts; short texts rely more on the other evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from patronage.llm.arrays import (
    column_to_numpy,
    pack,
    iter_chunks,
    sum_segments,
    unpack,
)
from patronage.llm.corpus import (
    deduplicate_by_id,
    prepare_pages,
    prepare_session,
    stored,
)
from patronage.llm.words import LETTER_MASK, ALPHANUMERIC_MASK, TokenizedTexts
from patronage.operators.joins import lookup_join

UNDETERMINED = "und"
# A model takes 256 kB per language, so this caps the collected and broadcast data at 64 MB.
MAX_LANGUAGES = 256
# Country-code TLDs that have one dominant language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_NUM_BUCKETS = 1 << 16
_UNIFORM_LOG_PROB = -math.log(_NUM_BUCKETS)
# Probability mass spread uniformly over all trigrams, to allow for noise such as names and quotations.
_SMOOTHING_WEIGHT = 0.01
# Each letter appears in three trigrams, so multiplying their probabilities would count it three times.
_TRIGRAM_OVERLAP = 3
_LOWERCASE_TABLE = bytes(
    bytes([value]).lower()[0] * LETTER_MASK[value] for value in range(256)
)
_URL_LEVELS = ("suffix", "domain", "host")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into that array."""
    content, offsets = unpack(texts)
    letters = np.frombuffer(content.tobytes().translate(_LOWERCASE_TABLE), np.uint8)
    padded = np.insert(letters, offsets, 0).astype(np.uint32)
    centres = np.flatnonzero(padded[1:-1] > 0)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[centres]
    buckets = (trigrams * np.uint32(0x9E3779B1) >> 16).astype(np.intp)
    return buckets, np.searchsorted(centres, offsets + np.arange(len(offsets)))


def _smoothed_log_probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * counts / totals + _SMOOTHING_WEIGHT / _NUM_BUCKETS
    )


def parse_language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB``, or null if there is none."""
    return nullif(regexp_extract(lower(tag), r"^\s*([a-z]+)", 1), lit(""))


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Log probabilities of hashed letter trigrams for each of the ``languages``.

    ``bars`` holds each language's threshold: the log probability per trigram that its words should reach. It is the
    midpoint between the uniform baseline and the leave-one-out log probability of the language's training trigrams.
    """

    languages: Sequence[str]
    log_probabilities: np.ndarray
    bars: np.ndarray

    @classmethod
    def train(cls, labelled_df: DataFrame) -> TrigramLanguageModel:
        """Train on the trigram counts of all rows that have a ``text`` and a ``lang`` other than ``und``."""
        prepare_session(labelled_df.sparkSession)
        training_df = labelled_df.select(
            parse_language_code(col("lang")).alias("lang"), col("text").cast("string")
        )
        training_df = training_df.filter(
            isnotnull("text") & (col("lang") != UNDETERMINED)
        )

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in batch["lang"].unique():
                    chunks = iter_chunks(
                        [batch.filter(pc.equal(batch["lang"], language))], "text"
                    )
                    counts = sum(
                        np.bincount(
                            _hash_trigrams(chunk["text"])[0], minlength=_NUM_BUCKETS
                        )
                        for chunk in chunks
                    )
                    buckets = np.flatnonzero(counts)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(buckets)),
                            "bucket": buckets,
                            "n": counts[buckets],
                        }
                    )

        partial_counts_df = training_df.mapInArrow(
            count_trigrams, "lang string, bucket bigint, n bigint"
        )
        totals = stored(
            partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        languages = sorted(
            name
            for (name,) in totals.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        totals, counts = totals.toArrow(), np.zeros((len(languages), _NUM_BUCKETS))
        language_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[language_indices, column_to_numpy(totals, "bucket")] = column_to_numpy(
            totals, "n"
        )
        language_totals = counts.sum(axis=1, keepdims=True)
        held_out_log_probs = (
            counts
            / language_totals
            * _smoothed_log_probabilities(
                np.maximum(counts - 1, 0), np.maximum(language_totals - 1, 1)
            )
        ).sum(axis=1)
        return cls(
            languages,
            _smoothed_log_probabilities(counts, language_totals).astype(np.float32),
            (held_out_log_probs + _UNIFORM_LOG_PROB) / 2,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrigramLanguageModel:
        """Load a model written by :meth:`save`. Missing thresholds default to the uniform baseline."""
        table = spark.read.parquet(path).toArrow().sort_by("language")
        log_probs = unpack(table["log_probabilities"], "<f4")[0].reshape(
            -1, _NUM_BUCKETS
        )
        thresholds = (
            column_to_numpy(table, "bar")
            if "bar" in table.column_names
            else np.full(len(table), _UNIFORM_LOG_PROB)
        )
        return cls(table["language"].to_pylist(), log_probs, thresholds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, one row per language, for reuse on unlabelled corpora."""
        packed_log_probs = pack(
            self.log_probabilities.astype("<f4").ravel(),
            _NUM_BUCKETS * np.arange(len(self.languages) + 1),
        )
        table = pa.table(
            {
                "language": pa.array(self.languages, pa.string()),
                "log_probabilities": packed_log_probs,
            }
        )
        spark.createDataFrame(table.append_column("bar", pa.array(self.bars))).coalesce(
            1
        ).write.parquet(path)

    @property
    def hypotheses(self) -> list[str]:
        """The known languages, followed by ``und`` as a catch-all."""
        return [*self.languages, UNDETERMINED]

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a texts-by-hypotheses matrix of log likelihoods, and the number of letter bytes in each text.

        ``und`` uses a uniform trigram distribution, so a known language can outscore it on an unknown language in the
        same script. To correct for this, when a text's words fall short of the thresholds in total, ``und`` is scored
        above the best language by at least that shortfall.
        """
        buckets, offsets = _hash_trigrams(texts)
        known_scores = [
            sum_segments(log_probs[buckets], offsets, np.float64)
            for log_probs in self.log_probabilities
        ]
        unknown_scores = _UNIFORM_LOG_PROB * np.diff(offsets)
        if known_scores:
            shortfalls = self._shortfalls(texts, np.argmax(known_scores, axis=0))
            unknown_scores = np.where(
                shortfalls > 0,
                np.maximum(unknown_scores, np.max(known_scores, axis=0) + shortfalls),
                unknown_scores,
            )
        return np.column_stack(
            [*known_scores, unknown_scores]
        ) / _TRIGRAM_OVERLAP, np.diff(offsets)

    def _shortfalls(self, texts: pa.Array, best_indices: np.ndarray) -> np.ndarray:
        """Return how far each text's words score below the thresholds in total, given the index of its best language.

        A word can be scored against another language with a smoothing penalty, so that a mix of known languages passes.
        Words with digits and each text's worst word are ignored, as keys, checksums and names belong to no language.
        """
        words = TokenizedTexts(texts, ALPHANUMERIC_MASK)
        buckets, offsets = _hash_trigrams(words.values())
        letter_counts = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        shortfalls = np.full(len(words), np.inf)
        best_indices = best_indices[text_indices]
        for language_index, (log_probs, threshold) in enumerate(
            zip(self.log_probabilities, self.bars)
        ):
            word_scores = sum_segments(
                log_probs[buckets], offsets, np.float64
            ) + math.log(_SMOOTHING_WEIGHT) * (best_indices != language_index)
            shortfalls = np.minimum(shortfalls, threshold * letter_counts - word_scores)
        shortfalls[letter_counts < words.ends - words.starts] = 0
        max_shortfalls = np.zeros(len(texts))
        np.maximum.at(max_shortfalls, text_indices, shortfalls)
        return sum_segments(shortfalls, words.offsets, np.float64) - max_shortfalls


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of evidence.

    ``declared_odds`` is the likelihood ratio of a language being declared on a text in that language versus another.
    ``suffix_odds`` is the same ratio for a country-code TLD. ``smoothing`` is the pseudo-count of a level's prior at
    the next finer level. ``open_share`` of the prior is uniform, so that a host cannot override an unambiguous text.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 10.0
    smoothing: float = 5.0
    open_share: float = 0.01
    min_confidence: float = 0.5


def _likelihood_ratios(
    language: Column, hypotheses: Sequence[str], odds: float
) -> Column:
    return transform(
        lit(hypotheses),
        lambda hypothesis: when(hypothesis == language, float(odds)).otherwise(1.0),
    )


def _with_normalised_weights(
    df: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    """Add the weights as ``output_col``, normalised to sum to 1."""
    df = df.withColumn(output_col, weights).withColumn(
        "sum", aggregate(output_col, lit(0.0), lambda acc, x: acc + x)
    )
    return df.withColumn(
        output_col, transform(output_col, lambda weight: weight / col("sum"))
    ).drop("sum")


def _multiply_elementwise(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _with_url_levels(df: DataFrame) -> DataFrame:
    host = regexp_extract(
        lower(coalesce("address", lit(""))),
        r"^\s*(?:\w+:)?(?://)?(?:[^/@]*@)?([^/:?#]*)",
        1,
    )
    # Under a country-code TLD, labels such as co and org are part of the public suffix, not the site name.
    domain = regexp_extract(
        "host",
        r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+))$",
        1,
    )
    suffix = regexp_extract("host", r"\.([a-z][^.]*)$", 1)
    return (
        df.withColumn("host", host)
        .withColumns({"domain": domain, "suffix": suffix})
        .drop("address")
    )


def _with_priors(
    votes_df: DataFrame, hypotheses: Sequence[str], weights: EvidenceWeights
) -> DataFrame:
    """Add each row's ``prior``. Each level excludes the votes of the next finer level to avoid double counting."""

    def sum_votes(votes_col: str, output_col: str) -> Column:
        return array(
            *(zeroifnull(F.sum(col(votes_col)[i])) for i in range(len(hypotheses)))
        ).alias(output_col)

    def update_prior(df: DataFrame, votes_col: str, excluded_col: str) -> DataFrame:
        other_votes = zip_with(
            votes_col,
            excluded_col,
            lambda total, excluded: greatest(total - excluded, lit(0.0)),
        )
        return _with_normalised_weights(
            df,
            "prior",
            zip_with(
                other_votes, "prior", lambda n, prob: n + weights.smoothing * prob
            ),
        )

    hosts_df = stored(
        votes_df.groupBy(*_URL_LEVELS).agg(sum_votes("vote", "host_votes"))
    )
    domains_df = stored(
        hosts_df.groupBy("suffix", "domain").agg(
            sum_votes("host_votes", "domain_votes")
        )
    )
    suffixes_df = domains_df.groupBy("suffix").agg(
        sum_votes("domain_votes", "suffix_votes")
    )
    corpus_votes = domains_df.agg(sum_votes("domain_votes", "votes")).first().votes

    uniform_prior = [1 / len(hypotheses)] * len(hypotheses)
    suffixes_df = update_prior(
        suffixes_df.withColumns(
            {"votes": lit(corpus_votes), "prior": lit(uniform_prior)}
        ),
        "votes",
        "suffix_votes",
    )
    suffix_language = coalesce(
        *(
            when(col("suffix").isin(suffixes.split()), language)
            for language, suffixes in COUNTRY_SUFFIXES.items()
        )
    )
    suffixes_df = _with_normalised_weights(
        suffixes_df,
        "prior",
        _multiply_elementwise(
            "prior",
            _likelihood_ratios(suffix_language, hypotheses, weights.suffix_odds),
        ),
    )
    domains_df = update_prior(
        lookup_join(domains_df, suffixes_df.drop("votes"), ["suffix"]),
        "suffix_votes",
        "domain_votes",
    )
    hosts_df = update_prior(
        lookup_join(hosts_df, domains_df.drop("suffix_votes"), ["suffix", "domain"]),
        "domain_votes",
        "host_votes",
    )
    return update_prior(
        lookup_join(votes_df, hosts_df.select("host", "host_votes", "prior"), ["host"]),
        "host_votes",
        "vote",
    )


def identify_languages(
    evidence_df: DataFrame,
    key_col: str,
    model: TrigramLanguageModel,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Return the key, ``language``, ``confidence``, ``accepted`` and ``text_language`` for each row.

    ``evidence_df`` has ``key_col``, ``text``, ``declared`` and ``address`` (a URL or source name), as produced by
    :func:`build_page_evidence` and :func:`build_document_evidence`. ``text_language`` is predicted from the text alone.

    A text that matches no known language or has no letters (including null and empty) is ``und`` and not accepted;
    without letters its confidence is 0. Null or unknown declared languages are ignored, and rows without an address
    are grouped as one host. Long texts are not truncated, and ties go to the language that sorts first. Rows with a
    null key are dropped, keys are deduplicated, and empty input returns no rows.
    """
    spark = evidence_df.sparkSession
    hypotheses = model.hypotheses
    prepare_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    input_df = evidence_df.select(
        col(key_col).cast("bigint").alias("id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        parse_language_code(col("declared").cast("string")).alias("declared"),
        col("address").cast("string"),
    )

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            log_likelihoods, letter_counts = broadcast_model.value.log_likelihoods(
                chunk["text"]
            )
            relative_likelihoods = np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            )
            likelihood = pa.ListArray.from_arrays(
                log_likelihoods.shape[1] * np.arange(len(log_likelihoods) + 1),
                relative_likelihoods.ravel(),
            )
            output_batch = chunk.drop_columns("text").append_column(
                "letters", pa.array(letter_counts)
            )
            yield output_batch.append_column("likelihood", likelihood)

    schema = "id bigint, declared string, address string, letters bigint, likelihood array<double>"
    scored_df = _with_url_levels(
        deduplicate_by_id(input_df, "id").mapInArrow(score_texts, schema)
    )
    row_likelihood = _multiply_elementwise(
        "likelihood",
        _likelihood_ratios(col("declared"), hypotheses, weights.declared_odds),
    )
    votes_df = stored(_with_normalised_weights(scored_df, "vote", row_likelihood))
    prior = transform(
        "prior",
        lambda prob: (1 - weights.open_share) * prob
        + weights.open_share / len(hypotheses),
    )
    posterior_df = _with_normalised_weights(
        _with_priors(votes_df, hypotheses, weights),
        "posterior",
        _multiply_elementwise("vote", prior),
    )

    def pick_best_language(scores_col: str) -> Column:
        best_position = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(
            col("letters") > 0, element_at(lit(hypotheses), best_position)
        ).otherwise(UNDETERMINED)

    confidence = when(col("letters") > 0, array_max("posterior")).otherwise(0.0)
    accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= weights.min_confidence
    )
    return posterior_df.withColumns(
        {"language": pick_best_language("posterior"), "confidence": confidence}
    ).select(
        col("id").alias(key_col),
        "language",
        "confidence",
        accepted.alias("accepted"),
        pick_best_language("likelihood").alias("text_language"),
    )


def build_document_evidence(docs_df: DataFrame) -> DataFrame:
    """Build evidence rows from documents, with no declared language and ``source`` used as the host."""
    return docs_df.select(
        "doc_id",
        "text",
        lit(None).cast("string").alias("declared"),
        col("source").alias("address"),
    )


def build_page_evidence(pages_df: DataFrame) -> DataFrame:
    """Build evidence rows from each page's visible text, the language declared in its markup, and its URL."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    declaration_patterns = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
        r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
    )
    declared = coalesce(
        *(
            nullif(regexp_extract("html", pattern, 1), lit(""))
            for pattern in declaration_patterns
        )
    )
    return prepare_pages(pages_df).select(
        "page_id",
        regexp_replace("html", markup_pattern, " ").alias("text"),
        declared.alias("declared"),
        col("url").alias("address"),
    )
