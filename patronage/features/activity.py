"""Basic per-card aggregates and activity features for exploratory analysis and small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    log1p,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from patronage.domain import HISTORICAL, NEW, TRANSACTION_LEVELS, DISTINCT_COUNT_COLUMNS
from patronage.features.cleaning import raw_amount
from patronage.functions.coding import one_hot_encode

# Amounts have six decimal places. Rounding sums to the same precision removes floating-point error
# caused by summation order, so equal totals compare equal.
AMOUNT_DECIMALS = 6
ACTIVITY_FEATURES = ("log_history", "log_new", "declined_share")

# 4,096 registers give a standard error of 1.6%; low-cardinality sets are stored as short exact lists.
_HLL_LG_CONFIG_K = 12


def aggregate_category_totals(transactions: DataFrame) -> DataFrame:
    """Sum raw installments and amounts per card, and count each card's purchases per category level."""
    indicators = one_hot_encode({"category_1": ("N", "Y"), **TRANSACTION_LEVELS})
    return transactions.groupBy("card_id").agg(
        zeroifnull(F.sum("installments")).alias("installments"),
        zeroifnull(F.sum(raw_amount())).alias("purchase_amount"),
        *(F.sum(indicator).alias(name) for name, indicator in indicators.items()),
    )


def summarize_spend(transactions: DataFrame) -> DataFrame:
    """Compute each card's purchase count and the sum (``spend``), mean, stddev, min and max of its raw amounts."""
    amount = raw_amount()
    return transactions.groupBy("card_id").agg(
        count("*").alias("purchases"),
        F.round(zeroifnull(F.sum(amount)), AMOUNT_DECIMALS).alias("spend"),
        avg(amount).alias("mean"),
        stddev_samp(amount).alias("std"),
        F.min(amount).alias("min"),
        F.max(amount).alias("max"),
    )


def estimate_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Compute each card's purchase count and approximate distinct counts of locations, sectors and merchants.

    HyperLogLog sketches have bounded size, so even the most active card needs only a few kilobytes of state.
    """

    def estimate_cardinality(column: str):
        # Hash the values first because the sketch ignores empty strings.
        hashed = when(isnotnull(column), xxhash64(column))
        sketch = hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)
        # An unmerged sketch's estimate depends on insertion order. A self-union makes it order-independent.
        return hll_sketch_estimate(hll_union(sketch, sketch)).alias(f"{column}_nunique")

    return transactions.groupBy("card_id").agg(
        count("*").alias("purchases"),
        *map(estimate_cardinality, DISTINCT_COUNT_COLUMNS),
    )


def with_activity(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``history_rows``, ``new_rows``, ``declined_share`` and ``last_purchase`` to each card.

    ``declined_share`` is the fraction of historical purchases that were declined, and ``last_purchase`` is the
    timestamp of the latest historical purchase, declined or not. Both are null for cards with no history.
    """
    is_historical = col("period") == HISTORICAL
    declined_count = count_if(is_historical & (col("authorized_flag") == "N"))
    activity = transactions.groupBy("card_id").agg(
        count_if(is_historical).alias("history_rows"),
        count_if(col("period") == NEW).alias("new_rows"),
        try_divide(declined_count, count_if(is_historical)).alias("declined_share"),
        F.max(when(is_historical, col("purchase_date"))).alias("last_purchase"),
    )
    return cards.join(activity, "card_id", "left").fillna(
        0, ["history_rows", "new_rows"]
    )


def with_activity_features(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add three non-null features: the ``log1p`` transaction count of each period, and the decline rate."""
    return with_activity(cards, transactions).select(
        *cards.columns,
        log1p("history_rows").alias("log_history"),
        log1p("new_rows").alias("log_new"),
        zeroifnull("declined_share").alias("declined_share"),
    )
