"""Streaming sinks that write each micro-batch exactly once, even across restarts.

Each sink returns a writer with no trigger set. Pass it to ``run_available_now`` to process the files available
so far, or set another trigger and call ``start`` to keep it running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from patronage.operators.columns import create_local_df
from patronage.sources import files
from patronage.sources.snapshots import SnapshotTable, upsert_by
from patronage.sources.workspace import Workspace

TABLE_NAME = "table"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _checkpointed_writer(
    stream_df: DataFrame, workspace: Workspace
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", workspace.path("checkpoint")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(stream_df: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Append the stream's rows to the workspace's Parquet table."""
    return (
        _checkpointed_writer(stream_df, workspace)
        .format("parquet")
        .option("path", workspace.path(TABLE_NAME))
    )


def append_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Append ``transform(batch_df)`` for each micro-batch as its own partition, so replays are idempotent."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        workspace.section(TABLE_NAME).stage(
            f"batch={batch_id}", lambda: transform(batch_df)
        )

    return _checkpointed_writer(stream_df, workspace).foreachBatch(write_batch)


def read_appended_rows(workspace: Workspace, schema: StructType) -> DataFrame:
    """Read the rows written so far by ``append_rows`` or ``append_batches``."""
    if not files.exists(workspace.spark, workspace.path(TABLE_NAME)):
        return create_local_df(workspace.spark, [], schema)
    return (
        workspace.spark.read.schema(schema)
        .parquet(workspace.path(TABLE_NAME))
        .select(*schema.names)
    )


def get_snapshot_table(
    workspace: Workspace, schema: StructType, keys: Sequence[str]
) -> SnapshotTable:
    """Return the table maintained by ``upsert_stream``, as of its last committed batch."""
    return SnapshotTable(
        workspace.spark, workspace.path(TABLE_NAME), schema, upsert_by(keys)
    )


def upsert_stream(
    aggregates_df: DataFrame, keys: Sequence[str], workspace: Workspace
) -> DataStreamWriter:
    """Upsert each micro-batch's updated rows into a table that holds the latest row per key.

    Streaming state may not fit in memory, so RocksDB is used unless the session already sets a state store.
    """
    if workspace.spark.conf.get(STATE_STORE_SETTING, None) is None:
        workspace.spark.conf.set(STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    table = get_snapshot_table(workspace, aggregates_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the state store, so materialize it exactly once, even on replay.
        table.update(str(batch_id), files.checkpoint(batch_df))

    return (
        _checkpointed_writer(aggregates_df, workspace)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
