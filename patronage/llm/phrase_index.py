"""A positional inverted index over a corpus, with phrase search for detecting benchmark contamination.

Uses only native DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from patronage.llm.corpus import scratch_tables, stored, prepare_documents, write_table
from patronage.operators.joins import lookup_join, prefilter_by_keys
from patronage.sources.files import checkpoint

# All ASCII characters except letters and digits.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel appended to each document, so that its posting list holds the document lengths. It never equals a word.
_END_MARKER = "$"
_CANDIDATE_KEY = ["phrase_id", "doc_id", "start"]


def _words(text_col: str) -> Column:
    return array_remove(split(text_col, _SEPARATOR_PATTERN), "")


def _hash_term(word: Column) -> Column:
    """Hash a word to a 64-bit id, lowercasing only A-Z. ``lower`` is much faster, but also alters non-ASCII letters."""
    ascii_lowered = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(
        when(length(word) == octet_length(word), lower(word)).otherwise(ascii_lowered)
    )


def extract_term_ids(text_col: str) -> Column:
    """Return the term ids of a text column's words, i.e. its runs of ASCII letters, digits and non-ASCII characters."""
    return transform(_words(text_col), _hash_term)


def _build_postings(docs_df: DataFrame) -> DataFrame:
    exploded_words = posexplode(array_append(_words("text"), _END_MARKER)).alias(
        "position", "word"
    )
    words_df = prepare_documents(docs_df).select("doc_id", exploded_words)
    return words_df.select(
        _hash_term(col("word")).alias("term"), "doc_id", "position"
    ).sortWithinPartitions("term")


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index whose ``postings`` hold ``term``, ``doc_id`` and ``position`` for every word in the corpus.

    Each file holds the posting lists for one partition of the documents, sorted by term. Building the index
    therefore needs no shuffle, and the posting list of a very common word is spread across all files.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs_df: DataFrame, path: str) -> PhraseIndex:
        """Index the documents and write the postings to a new directory."""
        return cls(write_table(_build_postings(docs_df), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Open an existing index."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        end_markers_df = self.postings.filter(
            col("term") == _hash_term(lit(_END_MARKER))
        )
        return end_markers_df.select(
            "doc_id", col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases_df: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of the phrases, which need a unique ``phrase_id`` and ``terms`` from :func:`extract_term_ids`.

        A match has ``phrase_id``, ``doc_id``, the ``start`` implied by the phrase's rarest term, and an ``exact`` flag.
        Every other term lies within ``slop`` words of its expected position. Phrases without terms match nothing.

        The rarest term's posting list generates candidate starts, and the second rarest filters out nearly all of
        them. The longer posting lists of the other terms are then needed only for the remaining documents.
        """
        plans_df = self._rarest_first(phrases_df)
        anchors_df = plans_df.select("phrase_id", inline(F.slice("places", 1, 1)))
        candidates_df = lookup_join(
            self.postings, anchors_df, ["term"], "inner"
        ).select(
            "phrase_id",
            "doc_id",
            (col("position") - col("offset")).alias("start"),
            lit(True).alias("exact"),
        )
        candidates_df = stored(
            _intersect_postings(
                candidates_df, plans_df, F.slice("places", 2, 1), self.postings, slop
            )
        )
        candidate_postings_df = prefilter_by_keys(
            self.postings, checkpoint(candidates_df.select("doc_id").distinct())
        )
        return stored(
            _intersect_postings(
                candidates_df,
                plans_df,
                F.slice("places", 3, size("places")),
                candidate_postings_df,
                slop,
            )
        )

    def _rarest_first(self, phrases_df: DataFrame) -> DataFrame:
        """Collect each phrase's terms and offsets as ``places``, rarest first, dropping phrases with unindexed terms."""
        phrase_terms_df = phrases_df.select(
            "phrase_id", posexplode("terms").alias("offset", "term")
        )
        term_postings_df = prefilter_by_keys(
            self.postings, checkpoint(phrase_terms_df.select("term").distinct())
        )
        frequencies_df = term_postings_df.groupBy("term").agg(
            count("*").alias("frequency")
        )
        return stored(
            lookup_join(phrase_terms_df, frequencies_df, ["term"])
            .groupBy("phrase_id")
            .agg(
                sort_array(collect_list(struct("frequency", "offset", "term"))).alias(
                    "places"
                )
            )
            .filter(isnotnull(col("places")[0].frequency))
        )


def _intersect_postings(
    candidates_df: DataFrame,
    plans_df: DataFrame,
    required_terms: Column,
    postings_df: DataFrame,
    slop: int,
) -> DataFrame:
    """Keep the candidates where every required term has a posting within ``slop`` words of its expected position."""
    # If a phrase is too short to have any of these terms, recheck its rarest term, which always matches.
    required_terms = when(size(required_terms) > 0, required_terms).otherwise(
        F.slice("places", 1, 1)
    )
    required_df = plans_df.select("phrase_id", required_terms.alias("at"))
    terms_df = checkpoint(
        required_df.select(explode("at.term").alias("term")).distinct()
    )
    expected_df = (
        lookup_join(candidates_df, required_df, ["phrase_id"], "inner")
        .select(*_CANDIDATE_KEY, "exact", size("at").alias("needed"), inline("at"))
        .withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
        .withColumn("position", col("start") + col("offset") + col("shift"))
    )
    return (
        expected_df.join(
            prefilter_by_keys(postings_df, terms_df),
            ["doc_id", "position", "term"],
            "left_semi",
        )
        .groupBy(*_CANDIDATE_KEY, "exact", "needed")
        .agg(
            size(collect_set("offset")).alias("found"),
            count_if(col("shift") == 0).alias("in_place"),
        )
        .filter("found = needed")
        .select(*_CANDIDATE_KEY, expr("exact AND in_place = needed AS exact"))
    )


def build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``terms`` and ``phrase_id`` per distinct sliding window of each item; a short item yields one."""
    items_df = benchmark_df.filter(isnotnull("item_id")).select(
        "item_id", extract_term_ids("text").alias("terms")
    )
    window_starts = explode(
        sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    )
    window_terms = F.slice("terms", "first", window_words)
    windows_df = items_df.withColumn("first", window_starts).select(
        "item_id", window_terms.alias("terms")
    )
    return (
        windows_df.filter(size("terms") > 0)
        .distinct()
        .withColumn("phrase_id", xxhash64("terms"))
    )


def find_contamination_in_index(
    index: PhraseIndex, benchmark_df: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Like :func:`find_contamination`, but using a prebuilt index that can be reused across benchmarks."""
    if window_words < 1 or slop < 0:
        raise ValueError("a window has at least one word, and slop is not negative")
    windows_df = stored(build_benchmark_windows(benchmark_df, window_words))
    matches_df = index.search(windows_df.select("phrase_id", "terms").distinct(), slop)
    phrase_metadata_df = windows_df.groupBy("phrase_id").agg(
        F.max(size("terms")).alias("length"), collect_set("item_id").alias("item_ids")
    )
    hits_df = (
        lookup_join(matches_df, phrase_metadata_df, ["phrase_id"], "inner")
        .withColumn("words", sequence("start", col("start") + col("length") - 1))
        .groupBy("doc_id")
        .agg(
            *(
                array_distinct(flatten(collect_set(name))).alias(name)
                for name in ("words", "item_ids")
            )
        )
    )
    hit_words = F.filter(
        coalesce("words", array()), lambda word: word.between(0, col("n_words") - 1)
    )
    return (
        index.lengths()
        .join(hits_df, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            sort_array(hit_words).alias("hit_words"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            isnotnull("words").alias("contaminated"),
        )
    )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` for each document.

    ``hit_words`` are the word positions covered by any match of a ``window_words``-word window from a benchmark item
    (``item_id``, ``text``), and ``item_ids`` are the matched items. ``slop`` also allows matches whose words are
    shifted by up to that many positions. Overlapping matches all count, as do all items that share a window.

    Null and empty texts have no words, and long texts are not truncated. Rows with a null id are dropped. Documents
    are deduplicated by ``doc_id``; an item with several rows contributes the windows of all of them. An empty
    benchmark produces no hits, and an empty corpus returns no rows.
    """
    with scratch_tables(docs_df.sparkSession) as write_scratch_table:
        return stored(
            find_contamination_in_index(
                PhraseIndex(write_scratch_table(_build_postings(docs_df))),
                benchmark_df,
                window_words,
                slop,
            )
        )
