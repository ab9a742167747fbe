"""Jobs that each build one feature block, reading only the inputs that block needs."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.domain import (
    CARD_KEY,
    CARD_LEVELS,
    DEFAULT_AS_OF,
    TRANSACTION_CATEGORIES,
)
from patronage.features import (
    activity,
    cards,
    cleaning,
    derived,
    merchants,
    periods,
    pooled,
)
from patronage.features.tables import STATE, PeriodState
from patronage.functions.dates import epoch_seconds
from patronage.operators import aggregate
from patronage.operators.columns import alias_expressions, nullify_non_finite, to_long
from patronage.sources.files import checkpoint
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace

MERCHANT_SALES_SPEC: aggregate.AggregationSpec = {
    "card_id": ("size", "nunique"),
    "purchase_amount": ("sum", "mean", "min", "max", "var", "std", "skew"),
    "installments": ("mean", "max"),
    "category_3": ("mode",),
    "purchase_date": ("min", "max", "ptp"),
}


def card_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Target-encode card categoricals by their rare-card rate in training, and add tenure and interactions.

    Writes the 22 features for both card sets, along with the fitted fill values and encodings.
    """
    reader = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output).section(
        "card_features", reader.signature("train_cards")
    )
    encoder = cards.CardEncoder.learn(
        reader.read("train_cards"), workspace.section(STATE)
    )
    return workspace.write(
        "table",
        encoder.features(reader.cards(), as_of).drop(cards.FIRST_ACTIVE_MONTH_COLUMN),
        ["card_set"],
    )


def card_one_hot(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    vocabulary: Mapping[str, Sequence] = CARD_LEVELS,
) -> DataFrame:
    """One-hot encode card categoricals with a vocabulary shared by both card sets, and add tenure in months."""
    return cards.one_hot_encode_cards(
        Tables(spark, data_dir).cards().drop("target"), as_of, vocabulary
    )


def card_date_profile(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build 31 weekday, hour, week, holiday and recency features per card and period."""
    return periods.build_date_features(Tables(spark, data_dir).transactions(), as_of)


def card_category_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features per card and period from the typical purchase amounts of the categories the card buys in."""
    cleaned = cleaning.fit_and_clean_periods(
        Tables(spark, data_dir).periods(), TRANSACTION_CATEGORIES
    )
    return periods.build_category_context_features(
        cleaned, periods.fit_category_statistics(cleaned)
    )


def card_spend_profile(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build 41 purchase amount, frequency and diversity features per card and period."""
    cleaned = cleaning.fit_and_clean_periods(
        Tables(spark, data_dir).periods(), ["merchant_id", "installments"]
    )
    return periods.build_spend_features(cleaned, as_of)


def transaction_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate each period's raw transactions into 80 date, category and spend features per card.

    Writes one wide table per period, along with the fill values and category statistics needed for scoring.
    Returns one row per period, card and feature, with dates as Unix epoch seconds.
    """
    reader = Tables(spark, data_dir)
    input_signature = reader.signature("historical_transactions", "new_transactions")
    workspace = Workspace.open(spark, output).section(
        "transaction_features", input_signature
    )
    state = PeriodState.learn(reader.periods(), workspace.section(STATE))
    wide_df = workspace.write(
        "table", state.features(reader.periods(), as_of), ["period"]
    )
    numeric_df = wide_df.withColumns(
        {name: epoch_seconds(col(name)) for name in periods.DATE_VALUED_FEATURES}
    )
    return nullify_non_finite(
        to_long(numeric_df, periods.PERIOD_KEY, periods.PERIOD_FEATURES)
    )


def card_lifecycle(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each card's purchase span, frequency, recency and time from activation to purchase, per period."""
    reader = Tables(spark, data_dir)
    imputed_cards = cards.impute_cards(
        reader.cards(),
        cards.fit_card_fill_values(
            reader.read("train_cards"), [cards.FIRST_ACTIVE_MONTH_COLUMN]
        ),
    )
    period_stats = derived.with_period_statistics(
        imputed_cards, reader.transactions(), derived.LIFECYCLE_INPUTS, as_of
    )
    return period_stats.select(
        *CARD_KEY, *alias_expressions(derived.build_lifecycle_features(as_of))
    )


def cross_period_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each card's new and historical periods using 21 sums and 4 ratios."""
    reader = Tables(spark, data_dir)
    cleaned = cleaning.fit_and_clean_periods(reader.periods(), ["installments"])
    period_stats = derived.with_period_statistics(
        reader.cards(), cleaned, derived.COMPARISON_INPUTS, as_of
    )
    return period_stats.select(
        *CARD_KEY, *alias_expressions(derived.build_period_comparison_features())
    )


def customer_value(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each card's customer value per period from recency, frequency and monetary value (RFM)."""
    reader = Tables(spark, data_dir)
    capped = reader.transactions().withColumn(
        "purchase_amount", cleaning.capped_amount()
    )
    period_stats = derived.with_period_statistics(
        reader.cards(), capped, derived.CUSTOMER_VALUE_INPUTS, as_of
    )
    return period_stats.select(
        *CARD_KEY, *alias_expressions(derived.build_customer_value_features())
    )


def card_calendar_mix(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each card's purchase counts and proportions by weekday, month, time of day and holiday."""
    return pooled.calendar_mix(
        cleaning.drop_outlier_amount(Tables(spark, data_dir).transactions()), as_of
    )


def card_transaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's category mix, distinct location and merchant counts, and raw amount statistics."""
    return pooled.transaction_mix(
        cleaning.drop_outlier_amount(Tables(spark, data_dir).transactions())
    )


def _pooled_visit_counts(reader: Tables) -> DataFrame:
    return checkpoint(
        merchants.count_visits(cleaning.drop_outlier_amount(reader.transactions()))
    )


def card_merchant_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 28 statistics per card of its merchants' numeric measures and sales trends, imputing missing values."""
    reader = Tables(spark, data_dir)
    visits = _pooled_visit_counts(reader)
    merchants_df = reader.read("merchants")
    fill_values = merchants.learn_pair_fills(visits, merchants_df, merchants.MEASURES)
    return merchants.merchant_measures(visits, merchants_df, fill_values)


def card_merchant_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 115 merchant group, flag, grade and activity features, returned as one row per card and feature."""
    reader = Tables(spark, data_dir)
    visits = _pooled_visit_counts(reader)
    merchants_df = reader.read("merchants")
    fill_values = merchants.learn_pair_fills(
        visits, merchants_df, merchants.CODED_ATTRIBUTES
    )
    wide_df = merchants.merchant_indicators(visits, merchants_df, fill_values)
    return to_long(wide_df, ["card_id"], wide_df.columns[1:])


def approx_card_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's distinct locations, merchant categories and merchants, with one small shuffle."""
    return activity.estimate_distinct_counts(Tables(spark, data_dir).transactions())


def aggregate_by_spec(
    spark: SparkSession,
    data_dir: str,
    key: str = "merchant_id",
    spec: aggregate.AggregationSpec = MERCHANT_SALES_SPEC,
) -> DataFrame:
    """Aggregate raw historical transactions by ``key`` according to ``spec``; per merchant by default."""
    history = Tables(spark, data_dir).read("historical_transactions")
    return aggregate.aggregate_by_spec(nullify_non_finite(history), [key], spec)
