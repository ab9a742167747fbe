"""Jobs that return one row per transaction or merchant: cleaning, pooling, labelling and enrichment."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from patronage.concurrency import map_concurrently_to_dict
from patronage.domain import DEFAULT_AS_OF, TRANSACTION_CATEGORIES
from patronage.features import cleaning, merchants, periods
from patronage.operators.columns import dedupe_columns, nullify_non_finite
from patronage.operators.encoding import fit_vocabulary, one_hot_columns
from patronage.operators.impute import fill_nulls
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace

_PURCHASE_COLUMNS = ("period", "card_id", "purchase_date")


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each period's transactions: impute nulls, cap amounts, map flags and add a price per installment.

    Each period is imputed with its own modes, which are saved alongside the cleaned table.
    """
    raw_periods = Tables(spark, data_dir).periods()
    workspace = Workspace.open(spark, output)
    fill_values = cleaning.fit_period_fill_values(raw_periods)
    workspace.save("transaction_fills", fill_values)
    return workspace.write(
        "cleaned_transactions",
        cleaning.clean_periods(raw_periods, fill_values),
        ["period"],
    )


def pool_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the union of both periods as one table, dropping the rows with the outlier maximum amount."""
    pooled_df = cleaning.drop_outlier_amount(Tables(spark, data_dir).transactions())
    return Workspace.open(spark, output).write("pooled_transactions", pooled_df)


def encode_observed_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = TRANSACTION_CATEGORIES,
) -> DataFrame:
    """One-hot encode ``columns`` using the levels observed in the pooled transactions.

    The written table has one column per level. The ordered ``vocabulary`` is saved alongside it, so that
    ``one_hot_columns`` can apply the same encoding to another table. Returns the indicators as one array column.
    """
    pooled_df = cleaning.drop_outlier_amount(Tables(spark, data_dir).transactions())
    workspace = Workspace.open(spark, output).section("observed_levels")
    vocabulary = map_concurrently_to_dict(
        spark, lambda column: fit_vocabulary(pooled_df, column), columns
    )
    workspace.save("vocabulary", vocabulary)
    df = dedupe_columns(pooled_df.select(*_PURCHASE_COLUMNS, *columns))
    indicators = one_hot_columns(vocabulary)
    encoded_df = workspace.write("table", df.withColumns(indicators))
    return encoded_df.select(
        *df.columns, array(*indicators).cast("array<int>").alias("indicators")
    )


def transaction_amount_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Add the product and the ratio of each transaction's capped amount and its age in months."""
    capped_amount = cleaning.capped_amount().alias("purchase_amount")
    df = (
        Tables(spark, data_dir)
        .transactions()
        .select(*_PURCHASE_COLUMNS, "month_lag", capped_amount)
    )
    return cleaning.with_amount_features(df, as_of)


def transaction_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, weekend and holiday flags, and time of day to every transaction."""
    return cleaning.with_calendar_features(
        Tables(spark, data_dir).transactions().select(*_PURCHASE_COLUMNS)
    )


def category_amount_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean, minimum, maximum and total amount of each transaction's two categories."""
    cleaned_df = cleaning.fit_and_clean_periods(
        Tables(spark, data_dir).periods(), TRANSACTION_CATEGORIES
    )
    df = cleaned_df.select(
        *_PURCHASE_COLUMNS, *TRANSACTION_CATEGORIES, "purchase_amount"
    )
    return periods.with_category_context(df, periods.fit_category_statistics(df))


def enrich_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join merchant attributes to every transaction and write the result.

    Duplicate merchant IDs fan out their transactions in the join; ``key_integrity_report`` counts the extra rows.
    """
    tables = Tables(spark, data_dir)
    transactions_df = tables.transactions().select(
        "period", "card_id", "merchant_id", "purchase_date"
    )
    enriched_df = merchants.enrich(transactions_df, tables.read("merchants"))
    return Workspace.open(spark, output).write("enriched_transactions", enriched_df)


def impute_merchants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing values in the merchants table: the mean for trend columns, the mode for the rest.

    The fill values are saved as ``merchant_fills``, so that ``fill_nulls`` can apply them to another table.
    """
    merchants_df = Tables(spark, data_dir).read("merchants")
    fill_values = merchants.learn_listing_fills(
        merchants_df, merchants_df.drop("merchant_id").columns
    )
    Workspace.open(spark, output).save("merchant_fills", fill_values)
    return fill_nulls(nullify_non_finite(merchants_df), fill_values)
