"""Row-level transaction transforms: cleaning, unioning periods and deriving inputs for per-card aggregations."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    hour,
    month,
    quarter,
    try_divide,
    weekday,
    weekofyear,
    year,
)

from patronage.concurrency import map_concurrently_to_dict
from patronage.domain import (
    AMOUNT_CAP,
    HOLIDAYS,
    INSTALLMENT_EPSILON,
    TRANSACTION_FLAGS,
    UNKNOWN_INSTALLMENTS,
)
from patronage.functions import dates
from patronage.functions.coding import yes_no
from patronage.functions.numeric import clip_upper, finite, nullify_sentinels
from patronage.operators.columns import nullify_non_finite, union_labelled
from patronage.operators.impute import FillValues, fill_nulls, compute_modes

IMPUTED_COLUMNS = ("merchant_id", "category_2", "category_3", "installments")


def raw_amount() -> Column:
    """Return the purchase amount, or null if it is not finite."""
    return finite(col("purchase_amount"))


def capped_amount() -> Column:
    """Return the finite purchase amount, clipped at ``AMOUNT_CAP`` to limit its long upper tail."""
    return clip_upper(raw_amount(), AMOUNT_CAP)


def known_installments() -> Column:
    """Return the installment count, with the sentinel values for "unknown" replaced by null."""
    return nullify_sentinels(col("installments"), UNKNOWN_INSTALLMENTS)


def _nullify_invalid_values(transactions: DataFrame) -> DataFrame:
    return nullify_non_finite(transactions).withColumn(
        "installments", known_installments()
    )


def fit_fill_values(
    transactions: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS
) -> FillValues:
    """Compute the mode of each column to impute, ignoring null and invalid values."""
    return compute_modes(_nullify_invalid_values(transactions), columns)


def fit_period_fill_values(
    period_dfs: Mapping[str, DataFrame], columns: Sequence[str] = IMPUTED_COLUMNS
) -> dict[str, FillValues]:
    """Compute fill values separately for each period."""
    spark = next(iter(period_dfs.values())).sparkSession
    return map_concurrently_to_dict(
        spark, lambda period: fit_fill_values(period_dfs[period], columns), period_dfs
    )


def clean_transactions(
    transactions: DataFrame,
    fill_values: FillValues,
    epsilon: float = INSTALLMENT_EPSILON,
) -> DataFrame:
    """Impute missing values, cap amounts, encode flags as 0/1 and add ``price``, the amount per installment.

    No rows are dropped. This is a projection, so it works on both batch and streaming DataFrames.
    """
    flags = {name: yes_no(col(name)) for name in TRANSACTION_FLAGS}
    imputed_df = fill_nulls(_nullify_invalid_values(transactions), fill_values)
    capped_df = imputed_df.withColumns(
        {"purchase_amount": clip_upper(col("purchase_amount"), AMOUNT_CAP), **flags}
    )
    return with_price(capped_df, epsilon)


def with_price(
    transactions: DataFrame, epsilon: float = INSTALLMENT_EPSILON
) -> DataFrame:
    """Add ``price``, the amount per installment."""
    return transactions.withColumn(
        "price", try_divide("purchase_amount", col("installments") + epsilon)
    )


def clean_periods(
    period_dfs: Mapping[str, DataFrame], fill_values: Mapping[str, FillValues]
) -> DataFrame:
    """Clean each period with its own fill values and union the results, adding a ``period`` column."""
    return union_labelled(
        "period",
        {
            period: clean_transactions(df, fill_values[period])
            for period, df in period_dfs.items()
        },
    )


def fit_and_clean_periods(
    period_dfs: Mapping[str, DataFrame], imputed_columns: Sequence[str]
) -> DataFrame:
    """Fit fill values and clean the periods in one step, imputing only the columns the caller needs."""
    return clean_periods(
        period_dfs, fit_period_fill_values(period_dfs, imputed_columns)
    )


def with_amount_features(transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Add each purchase's age in months, and its amount multiplied and divided by that age."""
    age_months = dates.month_diff(col("purchase_date"), col("month_lag"), as_of)
    return transactions.withColumn("month_diff", age_months).withColumns(
        {
            "duration": col("purchase_amount") * col("month_diff"),
            "amount_month_ratio": try_divide("purchase_amount", "month_diff"),
        }
    )


def with_calendar_features(
    transactions: DataFrame, holidays: Sequence[dt.date] = HOLIDAYS
) -> DataFrame:
    """Add date parts and calendar flags derived from ``purchase_date``. Spark prunes any that are unused."""
    purchase_ts = col("purchase_date")
    return transactions.withColumns(
        {
            "purchase_year": year(purchase_ts),
            "purchase_quarter": quarter(purchase_ts),
            "purchase_month": month(purchase_ts),
            "month_name": dates.month_name(purchase_ts),
            "purchase_day": dayofmonth(purchase_ts),
            "purchase_hour": hour(purchase_ts),
            "week_of_year": weekofyear(purchase_ts),
            "weekday": weekday(purchase_ts),
            "is_weekend": dates.weekend_flag(purchase_ts),
            "is_long_weekend": dates.weekend_flag(purchase_ts, dates.LONG_WEEKEND),
            "day_part": dates.day_part(purchase_ts),
            "month_phase": dates.month_phase(purchase_ts),
            "purchase_on_holiday": dates.holiday_flag(purchase_ts, holidays),
        }
    )


def drop_outlier_amount(
    transactions: DataFrame, amount: float | None = None
) -> DataFrame:
    """Drop rows whose amount equals the outlier ``amount``, by default the largest finite one. Nulls are kept."""
    df = nullify_non_finite(transactions)
    if amount is None:
        amount = df.agg(F.max("purchase_amount")).first()[0]
    return (
        df if amount is None else df.filter(~col("purchase_amount").eqNullSafe(amount))
    )
