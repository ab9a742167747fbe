"""A Parquet table that is updated incrementally, with idempotent commits keyed by batch ID."""

from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.operators.columns import conform_to_schema, create_local_df
from patronage.sources import files
from patronage.sources.workspace import parquet_options

# The delta is compacted into the base once it reaches this fraction of the base's size.
_COMPACTION_RATIO = 0.25
# File name suffix of a full-table overwrite commit. Batch IDs are URL-encoded, so they cannot collide with it.
_OVERWRITE_SUFFIX = "-=all.json"


def upsert_by(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that upserts rows by key, replacing existing rows with their updates."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(keys), "left_anti"
    ).unionByName(updates_df)


class SnapshotTable:
    """A merge-on-read table of all applied batches. ``merge_fn(older, newer)`` is any associative merge by key.

    The table consists of a large base part and, between compactions, one small delta part, so a small batch
    does not trigger a full rewrite. An update writes a new part and then a small commit file that records
    the batch ID and the current parts. A failure before the commit leaves the table unchanged, and a
    committed batch is never applied twice.

    Only one writer at a time is supported. A writer deletes its own obsolete parts, delayed by one commit
    to protect concurrent readers, and never deletes parts from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self.spark = spark
        self.folder = path
        self.schema = schema
        self.merge = merge_fn
        self._log = files.join_path(path, "commits")
        self._commits = [
            name
            for name in files.list_names(spark, self._log)
            if name.endswith(".json")
        ]
        self._parts = (
            self._read_commit(self._commits[-1])["parts"] if self._commits else []
        )
        self._own_parts: dict[str, files.ScratchFolder] = {}

    def applied_batches(self) -> list[str]:
        """Return the IDs of the batches in the table, oldest first."""
        batch_ids = []
        for commit_file in reversed(self._commits):
            if commit_file.endswith(_OVERWRITE_SUFFIX):
                batch_ids += reversed(self._read_commit(commit_file)["batches"])
                break
            batch_ids.append(
                unquote(commit_file.removesuffix(".json").partition("-")[2])
            )
        return [batch_id for batch_id in reversed(batch_ids) if batch_id]

    def read(self) -> DataFrame:
        """Return the table as of the latest commit, or an empty DataFrame if there are no commits."""
        if not self._parts:
            return create_local_df(self.spark, [], self.schema)
        return reduce(self.merge, map(self._scan, self._parts))

    def update(self, batch_id: str, rows: DataFrame) -> bool:
        """Merge a batch with one row per key. Skip it and return False if it was already applied."""
        if batch_id in self.applied_batches():
            return False
        base_parts = self._parts[:1]
        delta_parts = self._parts[1:]
        new_part = self._write(
            self.merge(self._scan(*delta_parts), rows) if delta_parts else rows
        )
        self._commit(f"-{quote(batch_id, safe='')}.json", [*base_parts, new_part])
        if base_parts and self._size(self._parts[1]) >= _COMPACTION_RATIO * self._size(
            self._parts[0]
        ):
            self.compact()
        return True

    def replace(self, batch_ids: Sequence[str], rows: DataFrame) -> None:
        """Overwrite the table in a single commit with ``rows``, the merged result of the given batches."""
        self._commit(_OVERWRITE_SUFFIX, [self._write(rows)], batches=list(batch_ids))

    def compact(self) -> None:
        """Compact the delta into the base, so that reads are a plain scan with no merge."""
        if len(self._parts) > 1:
            self._commit("-.json", [self._write(self.read())])

    def _scan(self, part: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            files.join_path(self.folder, part)
        )

    def _size(self, part: str) -> int:
        return files.size_in_bytes(self.spark, files.join_path(self.folder, part))

    def _write(self, rows: DataFrame) -> str:
        part_dir = files.ScratchFolder(self.spark, self.folder, "part")
        rows = conform_to_schema(rows, self.schema)
        rows.write.options(**parquet_options(rows)).parquet(part_dir.path)
        self._own_parts[part_dir.name] = part_dir
        return part_dir.name

    def _read_commit(self, commit_file: str) -> dict:
        return files.read_json(self.spark, files.join_path(self._log, commit_file))

    def _commit(self, suffix: str, parts: list[str], **metadata: list[str]) -> None:
        commit_file = f"{len(self._commits):010d}{suffix}"
        files.write_json_atomic(
            self.spark,
            files.join_path(self._log, commit_file),
            {"parts": parts, **metadata},
        )
        retained_parts = {*self._parts, *parts}
        self._commits.append(commit_file)
        self._parts = parts
        for obsolete_part in self._own_parts.keys() - retained_parts:
            self._own_parts.pop(obsolete_part).remove()
