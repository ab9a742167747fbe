"""Incremental refresh of the stored model features from late-arriving deliveries, without refitting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from patronage.domain import CARD_KEY, DEFAULT_AS_OF, HISTORICAL, NEW
from patronage.features.periods import split_by_period
from patronage.features.tables import STATE, FeatureState, build_model_features
from patronage.operators.columns import to_long, union_all
from patronage.operators.joins import prefilter_by_keys
from patronage.sources.deliveries import DeliveryStore
from patronage.sources.files import checkpoint
from patronage.sources.snapshots import SnapshotTable, upsert_by
from patronage.sources.tables import Tables
from patronage.sources.workspace import Workspace


class RefreshedFeatures:
    """The 221-feature table with all deliveries applied, and the number of rows they added per card.

    Each batch ID is the number of delivery store loads it includes. The table is tied to its initial feature
    state: if the source tables change, a new table is created and all stored deliveries are replayed into it.
    """

    def __init__(
        self, tables: Tables, workspace: Workspace, as_of: dt.date = DEFAULT_AS_OF
    ):
        base_table = build_model_features(tables, workspace, as_of).stored()
        self._tables = tables
        self._features = base_table.features
        self._state = FeatureState.load(base_table.work.section(STATE))
        self.deliveries = DeliveryStore(workspace.section("deliveries"))
        initial_df = base_table.rows.withColumn("added_rows", lit(0).cast("bigint"))
        table_path = workspace.path(
            "refreshed_features", base_table.work.fingerprint[:16]
        )
        self.table = SnapshotTable(
            workspace.spark, table_path, initial_df.schema, upsert_by(CARD_KEY)
        )
        self.table.update("0", initial_df)

    def deliver(self, delivered_files: DataFrame) -> None:
        """Ingest new files, then recompute and upsert the features of the cards in their accepted lines."""
        self.deliveries.load(delivered_files)
        applied_loads = int(self.table.applied_batches()[-1])
        total_loads = self.deliveries.load_count()
        if applied_loads < total_loads:
            affected_card_ids = checkpoint(
                self.deliveries.accepted(first_load=applied_loads)
                .select("card_id")
                .distinct()
            )
            self.table.update(str(total_loads), self._features_of(affected_card_ids))

    def to_long(self) -> DataFrame:
        """Return the table in long format, one row per card and feature."""
        long_df = to_long(self.table.read(), [*CARD_KEY, "added_rows"], self._features)
        return long_df.select(*CARD_KEY, "feature", "value", "added_rows")

    def _features_of(self, card_ids: DataFrame) -> DataFrame:
        period = when(col("month_lag") <= 0, HISTORICAL).otherwise(NEW)
        added_df = self.deliveries.accepted().withColumn("period", period)
        transactions = prefilter_by_keys(
            union_all(self._tables.transactions(), added_df), card_ids
        )
        period_features = checkpoint(
            self._state.periods.features(
                split_by_period(transactions), self._state.as_of
            )
        )
        cards = self._tables.cards().join(card_ids, "card_id", "left_semi")
        added_counts = added_df.groupBy("card_id").agg(count("*").alias("added_rows"))
        return self._state.features(cards, period_features).join(
            added_counts, "card_id"
        )


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply late-arriving CSV deliveries to the stored model features, using only the state fitted at training.

    Saved models therefore remain valid. Files already ingested into ``output`` are skipped, malformed lines are
    quarantined with a reason, and only cards with new lines are recomputed. An interrupted run leaves the last
    complete table intact, and the next run finishes the refresh.
    """
    tables = Tables(spark, data_dir)
    features = RefreshedFeatures(tables, Workspace.open(spark, output), as_of)
    features.deliver(tables.read("transaction_files"))
    return features.to_long()
