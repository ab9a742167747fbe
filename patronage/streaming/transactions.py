"""Streaming jobs that clean and aggregate transactions as their files arrive.

Each job processes any new files and returns its output table. Rerunning with the same ``output`` resumes from
the checkpoint. Late-arriving purchases are always counted, so there is no watermark: state holds one row per
day, per card, and per (card, merchant) pair.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    to_date,
    var_samp,
    zeroifnull,
)

from patronage.domain import AMOUNT_CAP
from patronage.features.cleaning import (
    capped_amount,
    clean_transactions,
    known_installments,
    fit_fill_values,
    raw_amount,
)
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace
from patronage.streaming import sinks


def card_spend(transactions_df: DataFrame) -> DataFrame:
    """Compute each card's running frequency, spend, recency and exact distinct merchant count.

    Structured Streaming has no exact distinct count, and a per-card set would grow without bound for a hot
    card. Instead, (card, merchant) pairs are deduplicated, which partitions the state by *both* columns,
    and the aggregation counts the resulting rows.
    """
    purchases_df = transactions_df.select(
        "card_id",
        "authorized_flag",
        "purchase_date",
        capped_amount().alias("amount"),
        lit(True).alias("purchase"),
    )
    distinct_pairs_df = (
        transactions_df.select("card_id", "merchant_id").dropna().dropDuplicates()
    )
    return (
        purchases_df.unionByName(distinct_pairs_df, allowMissingColumns=True)
        .groupBy("card_id")
        .agg(
            count("purchase").alias("purchases"),
            count_if(col("authorized_flag") == "Y").alias("authorized"),
            count("merchant_id").alias("merchants"),
            zeroifnull(F.sum("amount")).alias("amount_sum"),
            avg("amount").alias("amount_mean"),
            F.min("amount").alias("amount_min"),
            F.max("amount").alias("amount_max"),
            var_samp("amount").alias("amount_var"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )


def daily_quality(transactions_df: DataFrame) -> DataFrame:
    """Compute the authorization rate and counts of missing or extreme values per purchase day."""
    authorized_count = count_if(col("authorized_flag") == "Y")
    return transactions_df.groupBy(to_date("purchase_date").alias("purchase_day")).agg(
        count("*").alias("purchases"),
        authorized_count.alias("authorized"),
        (100.0 * authorized_count / count("*")).alias("authorized_percent"),
        count_if(isnull("merchant_id")).alias("missing_merchant"),
        count_if(known_installments().isNull()).alias("unknown_installments"),
        count_if(raw_amount().isNull()).alias("missing_amount"),
        count_if(raw_amount() > AMOUNT_CAP).alias("over_cap"),
    )


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean new transactions as they arrive, using fill values fitted once on the historical transactions."""
    reader = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output).section("cleaned_stream")
    fill_values = workspace.remember(
        "transaction_fills",
        lambda: fit_fill_values(reader.read("historical_transactions")),
    )
    cleaned_df = clean_transactions(
        reader.stream("new_transactions", files_per_batch), fill_values
    )
    sinks.run_available_now(sinks.append_rows(cleaned_df, workspace))
    return sinks.read_appended_rows(workspace, cleaned_df.schema)


def stream_card_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each card's frequency, spend, recency and distinct merchant count as transactions arrive."""
    workspace = Workspace.open(spark, output).section("card_spend_stream")
    spend_df = card_spend(
        Tables(spark, data_dir).stream("historical_transactions", files_per_batch)
    )
    sinks.run_available_now(sinks.upsert_stream(spend_df, ["card_id"], workspace))
    return sinks.get_snapshot_table(workspace, spend_df.schema, ["card_id"]).read()


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the authorization rate and data quality metrics per purchase day as transactions arrive."""
    workspace = Workspace.open(spark, output).section("daily_quality_stream")
    quality_df = daily_quality(
        Tables(spark, data_dir).stream("historical_transactions", files_per_batch)
    )
    sinks.run_available_now(
        sinks.upsert_stream(quality_df, ["purchase_day"], workspace)
    )
    return sinks.get_snapshot_table(
        workspace, quality_df.schema, ["purchase_day"]
    ).read()
