"""Features derived from a card's two periods: lifecycle, period comparisons and customer lifetime value.

They are column expressions over the DataFrame returned by ``join_period_features``.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, try_divide

from patronage.domain import HISTORICAL, NEW, PERIODS
from patronage.features.cards import FIRST_ACTIVE_MONTH_COLUMN
from patronage.features.periods import CONTEXT_FEATURES, split_by_period, roll_up
from patronage.functions.dates import days_until
from patronage.operators.aggregate import AggregationSpec
from patronage.operators.joins import left_join_blocks

_PERIOD_PREFIXES = {HISTORICAL: "", NEW: "new_"}

# Maps each comparison feature, in output column order, to its per-period source feature.
_COMPARISONS = {
    "card_id_total": "card_id_size",
    "card_id_ratio": "card_id_size",
    "purchase_amount_total": "purchase_amount_sum",
    "purchase_amount_mean": "purchase_amount_mean",
    "purchase_amount_max": "purchase_amount_max",
    "purchase_amount_min": "purchase_amount_min",
    "purchase_amount_ratio": "purchase_amount_sum",
    "month_diff_mean": "month_diff_mean",
    "month_diff_ratio": "month_diff_mean",
    "month_lag_mean": "month_lag_mean",
    "month_lag_max": "month_lag_max",
    "month_lag_min": "month_lag_min",
    "category_1_mean": "category_1_mean",
    "category_1_sum": "category_1_sum",
    "installments_mean": "installments_mean",
    "installments_total": "installments_sum",
    "installments_ratio": "installments_sum",
    "installments_max": "installments_max",
    "installments_min": "installments_min",
    "duration_mean": "duration_mean",
    "duration_max": "duration_max",
    "duration_min": "duration_min",
    "amount_month_ratio_mean": "amount_month_ratio_mean",
    "amount_month_ratio_min": "amount_month_ratio_min",
    "amount_month_ratio_max": "amount_month_ratio_max",
}

# Per-period aggregates required by each feature group, for jobs that build only one group.
LIFECYCLE_INPUTS: AggregationSpec = {
    "card_id": ("size",),
    "purchase_date": ("min", "max"),
}
CUSTOMER_VALUE_INPUTS: AggregationSpec = {
    "card_id": ("size",),
    "purchase_amount": ("sum",),
    "month_diff": ("mean",),
}
COMPARISON_INPUTS: AggregationSpec = {
    "card_id": ("size",),
    "month_diff": ("mean",),
    "category_1": ("sum", "mean"),
    **dict.fromkeys(("purchase_amount", "installments"), ("sum", "mean", "min", "max")),
    **dict.fromkeys(
        ("month_lag", "duration", "amount_month_ratio"), ("mean", "min", "max")
    ),
}


def period_column_name(period: str, feature: str) -> str:
    """Return the column name of a period's feature in the wide table that contains both periods."""
    return _PERIOD_PREFIXES[period] + (
        feature if feature in CONTEXT_FEATURES else f"transactions_{feature}"
    )


def join_period_features(
    cards: DataFrame, features_by_period: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each period's features to the cards. Features are null for a period with no purchases."""
    prefixed_dfs = (
        df.toDF(
            *(
                name if name == "card_id" else period_column_name(period, name)
                for name in df.columns
            )
        )
        for period, df in features_by_period.items()
    )
    return left_join_blocks(cards, ["card_id"], *prefixed_dfs)


def with_period_statistics(
    cards: DataFrame, transactions: DataFrame, spec: AggregationSpec, as_of: dt.date
) -> DataFrame:
    """Add the aggregates in ``spec`` to each card, per period. Each join reuses its aggregation's partitioning."""
    period_dfs = split_by_period(transactions)
    return join_period_features(
        cards,
        {
            period: roll_up(df, spec, as_of, ["card_id"])
            for period, df in period_dfs.items()
        },
    )


def build_lifecycle_features(as_of: dt.date) -> dict[str, Column]:
    """Build per-period purchase span, days per purchase, recency, and days from activation to first/last purchase."""

    def build_for_period(period: str) -> dict[str, Column]:
        first_date, last_date, purchase_count = (
            col(period_column_name(period, feature))
            for feature in ("purchase_date_min", "purchase_date_max", "card_id_size")
        )
        return {
            "purchase_date_diff": datediff(last_date, first_date),
            "purchase_date_average": datediff(last_date, first_date) / purchase_count,
            "purchase_date_diff_now": days_until(last_date, as_of),
            "purchase_date_diff_now_min": days_until(first_date, as_of),
            "first_buy": datediff(first_date, FIRST_ACTIVE_MONTH_COLUMN),
            "last_buy": datediff(last_date, FIRST_ACTIVE_MONTH_COLUMN),
        }

    features_by_period = {period: build_for_period(period) for period in PERIODS}
    return {
        _PERIOD_PREFIXES[period] + name: features_by_period[period][name]
        for name in features_by_period[NEW]
        for period in PERIODS
    }


def build_period_comparison_features() -> dict[str, Column]:
    """Build cross-period features: ``new / historical`` for names ending in ``_ratio``, else ``new + historical``."""
    features = {}
    for name, source_feature in _COMPARISONS.items():
        historical_col, new_col = (
            period_column_name(period, source_feature) for period in PERIODS
        )
        # The leading 0L widens integer sums to bigint without affecting doubles.
        ratio_sql = f"try_divide({new_col}, {historical_col})"
        sum_sql = f"0L + {new_col} + {historical_col}"
        features[name] = expr(ratio_sql if name.endswith("_ratio") else sum_sql)
    return features


def build_customer_value_features() -> dict[str, Column]:
    """Build per-period customer lifetime value (CLV): purchase count * total spend / mean purchase age in months."""
    features = {}
    for period in PERIODS:
        purchase_count, total_spend, mean_age_months = (
            col(period_column_name(period, feature))
            for feature in ("card_id_size", "purchase_amount_sum", "month_diff_mean")
        )
        features[f"{_PERIOD_PREFIXES[period]}clv"] = try_divide(
            purchase_count * total_spend, mean_age_months
        )
    return features
