"""Document scoring with prediction by partial matching (PPM), plus a unigram baseline.

Both models split a text into words, lowercase A-Z, and append an end-of-text marker. They are stored as tables in
the shared folder and grow with the training corpus. See Cleary and Witten (1984) and, for the escape probability
estimate, Moffat (1990).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    log10,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from patronage.llm.arrays import lengths_to_offsets, concat_ranges
from patronage.llm.corpus import scratch_tables, stored, prepare_documents, write_table
from patronage.llm.key_tables import BLOCK_BYTES, count_keys, sum_key_values
from patronage.llm.words import TokenizedTexts, sliding_uint64_windows
from patronage.operators.joins import lookup_join
from patronage.sources import files

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before the first byte.
BOUNDARY_SYMBOL = 0xFF
ALPHABET_SIZE = 256
# A context and its symbol must fit in one positive 64-bit integer.
MAX_ORDER = 6

_END_OF_TEXT = 0
_TRIE_TABLES = ("nodes", "contexts")
_SETTINGS_FILE = "settings.json"


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the space-joined words, and the offsets of each text's n-grams.

    Each byte, including the end-of-text marker, is packed into one integer with the ``order`` bytes before it.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    joined, word_offsets = words.joined()
    offsets = word_offsets[words.offsets]
    is_empty = words.counts == 0
    joined[offsets[1:][~is_empty] - 1] = BOUNDARY_SYMBOL
    padded = np.insert(
        joined, np.repeat(offsets[:-1], order + is_empty), BOUNDARY_SYMBOL
    )
    counts = np.diff(offsets) + is_empty
    cross_text_indices = concat_ranges(
        lengths_to_offsets(counts + order)[1:] - order, np.full(len(counts), order)
    )
    grams = sliding_uint64_windows(padded) >> 8 * (7 - order)
    return np.delete(grams, cross_text_indices).view(np.int64), lengths_to_offsets(
        counts
    )


def _last_bytes(count_expr: str) -> Column:
    return expr(f"gram & (shiftleft(1L, 8 * ({count_expr})) - 1)")


def _explode_orders(grams: DataFrame, order: int) -> DataFrame:
    """Explode each ``gram`` into one row per order from 0 to ``order``, with the trie ``node`` of that suffix."""
    orders = explode(sequence(lit(0), lit(order)))
    return grams.withColumn("order", orders).withColumn(
        "node", _last_bytes("order + 1")
    )


def _with_context(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("context", shiftright("node", 8))


@dataclass(frozen=True)
class PpmModel:
    """A byte-level PPM model whose context trie is stored as two tables.

    ``nodes`` holds the ``count`` of each symbol after each context of each ``order``. ``contexts`` holds each
    context's ``total`` count, its number of distinct ``symbols``, and the combined count of those symbols in the
    next shorter context, which is ``excluded`` from that context after an escape.
    """

    order: int
    nodes: DataFrame
    contexts: DataFrame

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, block_bytes: int = BLOCK_BYTES
    ) -> PpmModel:
        """Train a model by counting every context of up to ``order`` bytes in the documents."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be 0 to {MAX_ORDER}")
        leaves = count_keys(
            prepare_documents(docs), partial(byte_grams, order=order), block_bytes
        ).toDF("gram", "count")
        nodes = stored(
            _explode_orders(leaves, order)
            .groupBy("order", "node")
            .agg(F.sum("count").alias("count"))
        )
        # A node is the suffix of at most 256 others, so this join has no hot key.
        suffix_counts = nodes.select(col("order") + 1, "node", "count").toDF(
            "order", "suffix", "shorter_count"
        )
        contexts = (
            _with_context(nodes)
            .withColumnRenamed("node", "gram")
            .withColumn("suffix", _last_bytes("order"))
            .join(suffix_counts, ["order", "suffix"], "left")
            .groupBy("order", "context")
            .agg(
                F.sum("count").alias("total"),
                count("*").alias("symbols"),
                F.sum(coalesce("shorter_count", lit(1))).alias("excluded"),
            )
        )
        return cls(order, nodes, stored(contexts))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PpmModel:
        """Load a model written by :meth:`save`."""
        settings = files.read_json(spark, files.join_path(folder, _SETTINGS_FILE))
        if settings is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        return cls(
            settings["order"],
            *(
                spark.read.parquet(files.join_path(folder, name))
                for name in _TRIE_TABLES
            ),
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder. It cannot be loaded until both of its tables are written."""
        for name in _TRIE_TABLES:
            write_table(getattr(self, name), files.join_path(folder, name))
        files.write_json_atomic(
            self.nodes.sparkSession,
            files.join_path(folder, _SETTINGS_FILE),
            {"order": self.order},
        )

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Return the log10 probability of each distinct ``gram``'s last byte given its context, as ``value``.

        A context weights each observed symbol by its count, and the escape by the number of distinct symbols. After
        an escape, the model backs off to the next shorter context and excludes those symbols. An escape from the
        empty context falls back to a uniform distribution over bytes.
        """
        levels = _with_context(_explode_orders(grams, self.order))
        for table, join_keys in (
            (self.nodes, ["order", "node"]),
            (self.contexts, ["order", "context"]),
        ):
            levels = lookup_join(
                levels,
                table.join(
                    levels.select(*join_keys).distinct(), join_keys, "left_semi"
                ),
                join_keys,
            )
        context_stats = when(
            isnotnull("total"), struct("order", "count", "total", "symbols", "excluded")
        )

        def make_fraction(numerator: Column, denominator: Column) -> Column:
            return struct(
                numerator.cast("double").alias("weight"),
                denominator.cast("double").alias("out_of"),
            )

        def extend_context(lower_order: Column, level: Column) -> Column:
            backoff_weight = level.symbols * try_divide(
                lower_order.weight, lower_order.out_of - level.excluded
            )
            return make_fraction(
                coalesce(level["count"], backoff_weight), level.total + level.symbols
            )

        log_prob = aggregate(
            sort_array(collect_list(context_stats)),
            make_fraction(lit(1), lit(ALPHABET_SIZE)),
            extend_context,
            lambda fraction: log10(fraction.weight / fraction.out_of),
        )
        return levels.groupBy("gram").agg(log_prob.alias("value"))

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score each document with the PPM model.

        Returns ``doc_id``, ``score`` (log10 probability), ``n_symbols``, ``n_escaped`` and ``bits_per_byte``. Most
        bytes were observed after their longest context and need a single lookup. Only the rest back off to
        shorter contexts.

        A null or empty text is scored as just the end-of-text marker, and long texts are not truncated. A model
        trained on no rows gives eight bits per byte. Rows with a null id are dropped, duplicate ids are
        deduplicated, and empty input returns no rows.
        """
        leaves = _with_context(self.nodes).filter(col("order") == self.order)
        leaf_stats = leaves.join(self.contexts, ["order", "context"])
        known_log_probs = leaf_stats.select(
            col("node").alias("key"), expr("log10(count / (total + symbols)) AS value")
        )
        with scratch_tables(docs.sparkSession) as scratch:
            sums = scratch(
                sum_key_values(
                    prepare_documents(docs),
                    partial(byte_grams, order=self.order),
                    known_log_probs,
                    block_bytes,
                )
            )
            unseen_grams = sums.select("doc_id", explode("missing").alias("gram"))
            unseen_log_probs = self.log_probabilities(
                scratch(unseen_grams.select("gram").distinct())
            )
            escape_scores = (
                lookup_join(unseen_grams, unseen_log_probs, ["gram"])
                .groupBy("doc_id")
                .agg(F.sum("value").alias("escapes"))
            )
            score = col("total") + zeroifnull("escapes")
            return stored(
                sums.withColumn("n_escaped", size("missing").cast("bigint"))
                .join(escape_scores, "doc_id", "left")
                .select(
                    "doc_id",
                    score.alias("score"),
                    col("n_keys").alias("n_symbols"),
                    "n_escaped",
                    (-score / math.log10(2) / col("n_keys")).alias("bits_per_byte"),
                )
            )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(texts))
    return np.insert(
        words.hashes().view(np.int64), words.offsets[1:], _END_OF_TEXT
    ), lengths_to_offsets(words.counts + 1)


@dataclass(frozen=True)
class UnigramBaseline:
    """A unigram model for measuring how much context helps. ``counts`` holds token counts keyed by 64-bit hash."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> UnigramBaseline:
        """Train a model by counting every word and end-of-text marker in the documents."""
        counts = stored(count_keys(prepare_documents(docs), _hash_tokens, block_bytes))
        return cls(counts, *counts.agg(zeroifnull(F.sum("count")), count("*")).first())

    def score(
        self, docs: DataFrame, smoothing: float = 0.1, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability) for each document.

        ``smoothing`` is added to every count, including that of one extra token representing all out-of-vocabulary
        words. Edge cases are handled as in :meth:`PpmModel.score`.
        """
        denominator = self.tokens + smoothing * (self.distinct + 1)
        log_probs = self.counts.select(
            "key", log10((col("count") + smoothing) / denominator).alias("value")
        )
        n_unknown = size("missing")
        return stored(
            sum_key_values(
                prepare_documents(docs), _hash_tokens, log_probs, block_bytes
            ).select(
                "doc_id",
                col("n_keys").alias("n_tokens"),
                (col("n_keys") - n_unknown).alias("n_known"),
                (col("total") + n_unknown * math.log10(smoothing / denominator)).alias(
                    "base_score"
                ),
            )
        )
