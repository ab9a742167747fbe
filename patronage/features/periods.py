"""The 80 features computed per card and period, in three groups: date, category context and spend.

The functions take cleaned transactions with a ``period`` column and process both periods in one query plan.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from patronage.concurrency import map_concurrently_to_dict
from patronage.domain import (
    PERIODS,
    TRANSACTION_CATEGORIES,
    TRANSACTION_FLAGS,
    DISTINCT_COUNT_COLUMNS,
)
from patronage.features.cleaning import (
    with_amount_features,
    with_calendar_features,
    with_price,
)
from patronage.functions import aggregates
from patronage.functions.dates import days_until
from patronage.operators.aggregate import (
    AggregationSpec,
    Statistic,
    aggregate_by_spec,
    output_names,
)
from patronage.operators.columns import (
    align_columns,
    alias_expressions,
    filter_not_null,
)
from patronage.operators.joins import lookup_join, materialize
from patronage.session import CODEGEN_MAX_FIELDS_SETTING, apply_default_setting
from patronage.sources.files import checkpoint

PERIOD_KEY = ("period", "card_id")

# These variants of the standard aggregates share state, which keeps the aggregation buffer for all 80 features small.
_MEAN = ("mean", aggregates.mean_per_row)
_NUNIQUE = ("nunique", aggregates.count_small_codes)
_MIN = ("min", aggregates.lowest_small_code)
_MAX = ("max", aggregates.highest_small_code)
_CONTEXT_STATISTICS = ("mean", "min", "max", "sum")

DATE_SPEC: AggregationSpec = {
    "is_weekend": ("sum", _MEAN),
    "purchase_on_holiday": ("sum", _MEAN),
    "weekday": (_NUNIQUE, "sum", _MEAN),
    "purchase_hour": (_NUNIQUE, _MEAN, _MIN, _MAX),
    "week_of_year": (_NUNIQUE, _MEAN, _MIN, _MAX),
    "month_diff": ("sum", _MEAN, "min", "max", "var", "skew"),
    "purchase_day": (_NUNIQUE, "sum", _MIN),
    "purchase_date": ("min", "max"),
    "purchase_month": ("sum", _MEAN, _NUNIQUE),
}
SPEND_SPEC: AggregationSpec = {
    **dict.fromkeys(TRANSACTION_FLAGS, ("sum", "mean")),
    "card_id": ("size",),
    **dict.fromkeys(DISTINCT_COUNT_COLUMNS, ("nunique",)),
    "month_lag": ("sum", _MEAN, "min", "max", "var"),
    **dict.fromkeys(
        ("duration", "amount_month_ratio"), ("mean", "min", "max", "var", "skew")
    ),
    **dict.fromkeys(
        ("installments", "purchase_amount"), ("sum", "mean", "min", "max", "var")
    ),
    "price": ("sum", "mean", "min", "max", "var", "skew"),
}

# Feature names for each group. The feature table and feature pruning depend on this order.
DATE_FEATURES = (
    *output_names(DATE_SPEC),
    "purchase_date_max_diff_now",
    "purchase_date_min_diff_now",
)
CONTEXT_FEATURES = tuple(
    output_names(dict.fromkeys(TRANSACTION_CATEGORIES, _CONTEXT_STATISTICS))
)
SPEND_FEATURES = tuple(output_names(SPEND_SPEC))
PERIOD_FEATURES = (*DATE_FEATURES, *CONTEXT_FEATURES, *SPEND_FEATURES)
DATE_VALUED_FEATURES = ("purchase_date_min", "purchase_date_max")


def _context_mean(category: str, statistic: str) -> Statistic:
    """Build the mean of a category statistic. Mean, min and max are null on the same rows, so they share a count."""
    count_column = f"{category}_sum" if statistic == "sum" else f"{category}_mean"
    return "mean", lambda column: f"try_divide(sum({column}), count({count_column}))"


_CONTEXT_SPEC: AggregationSpec = {
    f"{category}_{statistic}": [_context_mean(category, statistic)]
    for category in TRANSACTION_CATEGORIES
    for statistic in _CONTEXT_STATISTICS
}
_CONTEXT_NAMES = dict(zip(output_names(_CONTEXT_SPEC), CONTEXT_FEATURES, strict=True))


def category_amounts(cleaned_df: DataFrame) -> DataFrame:
    """Compute the count, min, max and sum of amounts per period and category combination in a single pass."""
    statistics = {
        name: f"{name}(purchase_amount)" for name in ("count", "min", "max", "sum")
    }
    return cleaned_df.groupBy("period", *TRANSACTION_CATEGORIES).agg(
        *alias_expressions(statistics)
    )


def compute_category_statistics(amounts_df: DataFrame) -> dict[str, DataFrame]:
    """Compute each category's mean, min, max and sum per period and level from materialized ``category_amounts``."""
    merge_exprs = (
        "try_divide(sum(sum), sum(count))",
        "min(min)",
        "max(max)",
        aggregates.total("sum"),
    )

    def aggregate_category(category: str) -> DataFrame:
        statistics = dict(
            zip(output_names({category: _CONTEXT_STATISTICS}), merge_exprs, strict=True)
        )
        return materialize(
            filter_not_null(amounts_df, [category])
            .groupBy("period", category)
            .agg(*alias_expressions(statistics))
        )

    return map_concurrently_to_dict(
        amounts_df.sparkSession, aggregate_category, TRANSACTION_CATEGORIES
    )


def fit_category_statistics(cleaned_df: DataFrame) -> dict[str, DataFrame]:
    """Eagerly compute and materialize the statistics of both category columns for use as lookup tables."""
    return compute_category_statistics(checkpoint(category_amounts(cleaned_df)))


def with_category_context(
    cleaned_df: DataFrame, statistics: Mapping[str, DataFrame]
) -> DataFrame:
    """Join the category statistics to each transaction.

    A window partitioned by category would shuffle all rows into a few partitions; joining the
    precomputed statistics avoids that shuffle.
    """
    input_columns = cleaned_df.columns
    for category, lookup_df in statistics.items():
        cleaned_df = lookup_join(cleaned_df, lookup_df, ["period", category])
    return cleaned_df.select(*input_columns, *CONTEXT_FEATURES)


def split_by_period(df: DataFrame) -> dict[str, DataFrame]:
    """Split ``df`` into one DataFrame per period, dropping the ``period`` column."""
    return {
        period: df.filter(col("period") == period).drop("period") for period in PERIODS
    }


def roll_up(
    cleaned_df: DataFrame,
    spec: AggregationSpec,
    as_of: dt.date,
    keys: Sequence[str] = PERIOD_KEY,
    statistics: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Aggregate transaction columns, calendar features or amount features by ``keys`` (default: period and card).

    If category ``statistics`` are given, ``spec`` may also reference their columns. If ``price`` is needed but
    missing from the input, it is derived after any shuffle to reduce the amount of data shuffled.
    """

    def add_derived_columns(df: DataFrame) -> DataFrame:
        df = with_price(df) if "price" in spec and "price" not in df.columns else df
        df = with_category_context(df, statistics) if statistics else df
        return with_amount_features(with_calendar_features(df), as_of).withColumn(
            "purchase_date", to_date("purchase_date")
        )

    return aggregate_by_spec(cleaned_df, keys, spec, derive=add_derived_columns)


def _build_recency_features(as_of: dt.date) -> dict[str, Column]:
    date_columns = ("purchase_date_max", "purchase_date_min")
    return {
        f"{column}_diff_now": days_until(col(column), as_of) for column in date_columns
    }


def build_date_features(transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Build the 31 weekday, hour, week, holiday and recency features. The input does not need to be cleaned."""
    return roll_up(transactions, DATE_SPEC, as_of).withColumns(
        _build_recency_features(as_of)
    )


def build_category_context_features(
    cleaned_df: DataFrame, statistics: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the 8 category context features by averaging the category statistics over each card's purchases."""
    enriched_df = with_category_context(cleaned_df, statistics)
    return aggregate_by_spec(enriched_df, PERIOD_KEY, _CONTEXT_SPEC).withColumnsRenamed(
        _CONTEXT_NAMES
    )


def build_spend_features(cleaned_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Build the 41 purchase amount, frequency and diversity features."""
    return roll_up(cleaned_df, SPEND_SPEC, as_of)


def period_features(
    cleaned_df: DataFrame, statistics: Mapping[str, DataFrame], as_of: dt.date
) -> DataFrame:
    """Build all three feature groups with one scan, one shuffle of narrow rows and one aggregation."""
    apply_default_setting(cleaned_df.sparkSession, CODEGEN_MAX_FIELDS_SETTING)
    features = roll_up(
        cleaned_df,
        {**DATE_SPEC, **_CONTEXT_SPEC, **SPEND_SPEC},
        as_of,
        statistics=statistics,
    )
    features = features.withColumnsRenamed(_CONTEXT_NAMES).withColumns(
        _build_recency_features(as_of)
    )
    return align_columns(features, [*PERIOD_KEY, *PERIOD_FEATURES])
