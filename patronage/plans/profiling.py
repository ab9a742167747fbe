"""Jobs that profile the source tables: columns, missing values, keys, frequencies and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
    year,
    zeroifnull,
)

from patronage.domain import (
    CARD_CATEGORICAL_COLUMNS,
    MERCHANT_ACTIVITY,
    MERCHANT_RANGE_COLUMNS,
    MERCHANT_LEVELS,
    MERCHANT_NUMERICALS,
    MERCHANT_TRENDS,
    PERIODS,
)
from patronage.features.cards import is_rare
from patronage.features.cleaning import raw_amount
from patronage.operators import distributions, profile
from patronage.operators.columns import (
    create_local_df,
    to_long,
    union_all,
    union_labelled,
)
from patronage.operators.quantiles import percentiles
from patronage.sources.tables import Tables

UPPER_PERCENTILES = tuple(range(90, 101))
POOLED = "pooled"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: its type, value count and range."""
    sources = Tables(spark, data_dir).sources()
    return union_labelled(
        "table_name", {name: profile.table_profile(df) for name, df in sources.items()}
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source columns that contain nulls, NaN or infinities, with a count of each."""
    sources = Tables(spark, data_dir).sources()
    return union_labelled(
        "table_name", {name: profile.missing_report(df) for name, df in sources.items()}
    )


def _run_key_checks(
    sources: dict[str, DataFrame], key: str, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Count rows per key and table, then return the number of violating keys and affected rows for each check."""
    keys_by_source = {
        name: df.select(key).dropna()
        for name, df in sources.items()
        if key in df.columns
    }
    counts_per_key = (
        union_labelled("source", keys_by_source)
        .groupBy(key)
        .agg(*(count_if(col("source") == name).alias(name) for name in keys_by_source))
    )
    return profile.aggregate_to_rows(
        counts_per_key,
        (
            {
                "check_name": name,
                "key_count": count_if(is_violation),
                "row_count": zeroifnull(F.sum(when(is_violation, affected_rows))),
            }
            for name, (is_violation, affected_rows) in checks.items()
        ),
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the card and merchant join keys for duplicates, orphaned IDs and cards without transactions.

    No joins are needed: every check is derived from the row counts per key and table.
    """
    sources = Tables(spark, data_dir).sources()
    history_count = col("historical_transactions")
    new_count = col("new_transactions")
    train_count = col("train_cards")
    scoring_count = col("scoring_cards")
    merchant_count = col("merchants")
    transaction_count = history_count + new_count
    card_count = train_count + scoring_count
    merchant_checks = {
        "repeated_merchants": (merchant_count > 1, merchant_count),
        "multiplied_transactions": (
            (merchant_count > 1) & (transaction_count > 0),
            transaction_count * (merchant_count - 1),
        ),
        "unlisted_merchants": (merchant_count == 0, transaction_count),
    }
    card_checks = {
        "unlisted_cards": (card_count == 0, transaction_count),
        "cards_in_both_sets": ((train_count > 0) & (scoring_count > 0), card_count),
        "cards_without_history": ((card_count > 0) & (history_count == 0), card_count),
        "cards_without_new": ((card_count > 0) & (new_count == 0), card_count),
    }
    return union_all(
        _run_key_checks(sources, "merchant_id", merchant_checks),
        _run_key_checks(sources, "card_id", card_checks),
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each value occurs in the categorical columns of transactions, merchants and cards."""
    tables = Tables(spark, data_dir)
    transaction_columns = [
        "authorized_flag",
        "installments",
        "category_1",
        "category_2",
        "category_3",
        "purchase_year",
    ]
    merchant_columns = [
        "category_1",
        "category_2",
        "category_4",
        *MERCHANT_RANGE_COLUMNS,
        *MERCHANT_ACTIVITY,
    ]
    counts = {
        f"{period}_transactions": profile.value_counts(
            df.withColumn("purchase_year", year("purchase_date")), transaction_columns
        )
        for period, df in tables.periods().items()
    }
    counts["merchants"] = profile.value_counts(
        tables.read("merchants"), merchant_columns
    )
    counts["train_cards"] = profile.value_counts(
        tables.read("train_cards"), ["first_active_month"]
    )
    return union_labelled("table_name", counts)


def headline_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentages of rare cards, authorized transactions and always-active merchants."""
    tables = Tables(spark, data_dir)
    is_authorized = col("authorized_flag") == "Y"
    column_by_months = {max(MERCHANT_LEVELS[name]): name for name in MERCHANT_ACTIVITY}
    always_active = {
        f"merchants_active_{months}": col(name) == months
        for months, name in column_by_months.items()
    }
    return union_all(
        profile.condition_percentages(
            tables.read("train_cards"), {"rare_cards": is_rare()}
        ),
        *(
            profile.condition_percentages(df, {f"authorized_{name}": is_authorized})
            for name, df in tables.periods().items()
        ),
        profile.condition_percentages(tables.read("merchants"), always_active),
    )


def rare_cohort_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category frequencies between rare cards and all other cards, with each category's rare-card rate."""
    train_df = Tables(spark, data_dir).read("train_cards")
    return profile.cohort_frequencies(
        train_df, CARD_CATEGORICAL_COLUMNS, is_rare()
    ).withColumnsRenamed(
        {
            "all_rows": "all_cards",
            "cohort_rows": "rare_cards",
            "other_rows": "other_cards",
            "cohort_rate": "rare_rate",
            "share_of_cohort": "share_of_rare",
        }
    )


def amount_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = UPPER_PERCENTILES
) -> DataFrame:
    """Compute the exact upper percentiles of purchase amounts, per period and pooled, to detect outliers."""
    source_labels = explode(array("period", lit(POOLED)))
    amounts = (
        Tables(spark, data_dir)
        .transactions()
        .select(source_labels.alias("source"), raw_amount().alias("amount"))
    )
    requested_pairs = [
        (source, percent) for source in (*PERIODS, POOLED) for percent in percents
    ]
    return (
        create_local_df(spark, requested_pairs, "source string, percent int")
        .join(
            percentiles(amounts, "amount", percents, ["source"]),
            ["source", "percent"],
            "left",
        )
        .withColumnRenamed("value", "amount")
    )


def approx_amount_percentiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = UPPER_PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate the upper percentiles of purchase amounts in a single pass, with a bounded rank error.

    Each estimate is an observed amount with a relative rank error of at most ``rank_error``. The 100th
    percentile is the exact maximum.
    """
    amounts = {
        period: when(col("period") == period, raw_amount()) for period in PERIODS
    }
    fractions = lit([percent / 100 for percent in percents])
    aggregates = (
        {
            "source": source,
            "value_count": count(amount),
            "largest": F.max(amount),
            "estimates": percentile_approx(amount, fractions, round(1 / rank_error)),
        }
        for source, amount in {**amounts, POOLED: raw_amount()}.items()
    )
    amount = when(col("percent") == 100, col("largest")).otherwise(
        get("estimates", "index")
    )
    return (
        profile.aggregate_to_rows(Tables(spark, data_dir).transactions(), aggregates)
        .select("*", posexplode(lit(list(percents))).alias("index", "percent"))
        .select("source", "percent", "value_count", amount.alias("amount"))
    )


def value_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute equal-width histograms of each period's raw purchase amounts and of the loyalty score."""
    tables = Tables(spark, data_dir)
    series = {
        f"{period}_amount": df.select(col("purchase_amount").alias("value"))
        for period, df in tables.periods().items()
    }
    series["target"] = tables.read("train_cards").select(col("target").alias("value"))
    return distributions.histogram(
        union_labelled("series", series), "series", "value", bins
    )


def kernel_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Compute kernel density estimates of the loyalty score and of the numeric merchant measures."""
    tables = Tables(spark, data_dir)
    long_df = union_all(
        to_long(tables.read("train_cards"), [], ["target"], "series"),
        to_long(
            tables.read("merchants"),
            [],
            [*MERCHANT_NUMERICALS, *MERCHANT_TRENDS],
            "series",
        ),
    )
    return distributions.kernel_density(long_df, "series", "value", points)
