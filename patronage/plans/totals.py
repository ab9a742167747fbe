"""A persisted table of per-card totals, updated incrementally from batches of transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    to_date,
    trunc,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from patronage.domain import HISTORICAL, NEW
from patronage.features.cleaning import raw_amount
from patronage.operators.columns import alias_expressions, union_all
from patronage.sources.snapshots import SnapshotTable
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace

_SCHEMA = (
    "card_id string, history_rows bigint, new_rows bigint, installments bigint, purchase_amount double, "
    "first_purchase timestamp_ntz, last_purchase timestamp_ntz"
)
_MERGE_AGGREGATES = {
    **{
        name: f"sum({name})"
        for name in ("history_rows", "new_rows", "installments", "purchase_amount")
    },
    "first_purchase": "min(first_purchase)",
    "last_purchase": "max(last_purchase)",
}


def _totals_aggregates(period: str) -> list[Column]:
    return [
        count_if(lit(period == HISTORICAL)).alias("history_rows"),
        count_if(lit(period == NEW)).alias("new_rows"),
        zeroifnull(F.sum("installments")).alias("installments"),
        zeroifnull(F.sum(raw_amount())).alias("purchase_amount"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    ]


def _merge_totals(*totals: DataFrame) -> DataFrame:
    return (
        union_all(*totals).groupBy("card_id").agg(*alias_expressions(_MERGE_AGGREGATES))
    )


def totals_table(workspace: Workspace) -> SnapshotTable:
    """Return the totals table. Its ``update`` upserts a batch, adding to existing cards and inserting new ones."""
    return SnapshotTable(
        workspace.spark,
        workspace.path("card_totals"),
        StructType.fromDDL(_SCHEMA),
        _merge_totals,
    )


def history_batch(tables: Tables, workspace: Workspace) -> dict[str, DataFrame]:
    """Return the materialized historical card totals, keyed by a batch ID that changes when the history does."""
    workspace = workspace.section(
        "history", tables.signature("historical_transactions")
    )
    by_card = tables.read("historical_transactions").groupBy("card_id")
    return {
        f"history {workspace.fingerprint[:16]}": workspace.stage(
            "totals", lambda: by_card.agg(*_totals_aggregates(HISTORICAL))
        )
    }


def monthly_batches(tables: Tables, workspace: Workspace) -> dict[str, DataFrame]:
    """Return the card totals for each calendar month of new transactions, computed in a single pass.

    A batch ID is the month's start date plus a checksum of its rows, so inserting, deleting or updating a row
    produces a new ID, while redelivering the same data does not.
    """
    month_start = trunc(to_date("purchase_date"), "month").alias("month")
    row_hash = xxhash64(
        "card_id", "purchase_date", zeroifnull("installments"), zeroifnull(raw_amount())
    )
    digest = F.sum(row_hash.cast("decimal(20)")).alias("digest")
    by_card_month = tables.read("new_transactions").groupBy("card_id", month_start)
    totals = workspace.section("batches", tables.signature("new_transactions")).stage(
        "monthly_totals",
        lambda: by_card_month.agg(*_totals_aggregates(NEW), digest),
        ["month"],
    )
    return {
        f"{month} {checksum}": totals.filter(col("month") == month).drop(
            "month", "digest"
        )
        for month, checksum in sorted(totals.groupBy("month").sum("digest").collect())
    }


def upsert_card_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the historical per-card totals, then upsert each calendar month of new transactions.

    Batches already applied to ``output`` are skipped, so a rerun resumes an interrupted run without rereading
    the history. If an applied month has changed, e.g. due to late-arriving rows, the table is rebuilt from the
    stored historical and monthly totals.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, output)
    table = totals_table(workspace)
    batches = history_batch(tables, workspace) | monthly_batches(tables, workspace)
    if set(table.applied_batches()) - batches.keys():
        table.replace(list(batches), _merge_totals(*batches.values()))
    for batch_id, totals in batches.items():
        table.update(batch_id, totals)
    table.compact()
    return table.read()
