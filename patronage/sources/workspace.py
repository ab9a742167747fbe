"""Manage a job's output directory: named tables, restartable stages, fitted values and reports."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.operators.columns import align_columns
from patronage.session import MAX_FILE_WRITERS_SETTING, apply_default_setting
from patronage.sources import files

log = logging.getLogger(__name__)

_OWNER_FILE = "_workspace.json"
_STAGE_MARKER_FILE = "_stage.json"
# Tables with at least this many columns hold computed features. Dictionary encoding saves little space on
# them, and maintaining a dictionary per column makes writes several times slower.
_WIDE_TABLE_COLUMNS = 50


def parquet_options(df: DataFrame) -> dict[str, Any]:
    """Return the Parquet compression and encoding options for writing a DataFrame."""
    return {
        "compression": "zstd",
        "parquet.enable.dictionary": len(df.columns) < _WIDE_TABLE_COLUMNS,
    }


@dataclass(frozen=True)
class Workspace:
    """An output directory in which each result is stored with a fingerprint of its inputs and settings.

    ``stage`` and ``remember`` reuse a result only if it is complete and its ``fingerprint`` matches the
    current one. A restarted job therefore skips completed stages and never reads stale results.
    """

    spark: SparkSession
    root: str
    fingerprint: str = ""

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> Workspace:
        """Open a workspace at ``output_dir``, or create one under the shared checkpoint directory.

        Reruns overwrite earlier results, so ``output_dir`` must be empty or an existing workspace.
        """
        output_dir = str(
            output_dir
            or files.join_path(
                files.get_checkpoint_dir(spark), f"job-{uuid.uuid4().hex}"
            )
        )
        entries = files.list_names(spark, output_dir)
        if not entries:
            files.write_json(
                spark,
                files.join_path(output_dir, _OWNER_FILE),
                {"written_by": "patronage"},
            )
        elif _OWNER_FILE not in entries:
            raise FileExistsError(
                f"{output_dir} holds other files; give an empty folder or an earlier job's output"
            )
        log.info("results go to %s", output_dir)
        return cls(spark, output_dir)

    def section(self, name: str, *dependencies: Any) -> Workspace:
        """Return a child workspace whose fingerprint combines this one's with the given dependencies."""
        payload = json.dumps([self.fingerprint, *dependencies], default=repr)
        return Workspace(
            self.spark, self.path(name), hashlib.sha256(payload.encode()).hexdigest()
        )

    def path(self, *names: str) -> str:
        return files.join_path(self.root, *names)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table, overwriting any existing one of that name, and read it back."""
        if partition_by:
            apply_default_setting(self.spark, MAX_FILE_WRITERS_SETTING)
        options = {"partitionOverwriteMode": "static", **parquet_options(df)}
        df.write.options(**options).parquet(
            self.path(name), "overwrite", list(partition_by) or None
        )
        marker = {"fingerprint": self.fingerprint, "schema": df.schema.jsonValue()}
        files.write_json(self.spark, self.path(name, _STAGE_MARKER_FILE), marker)
        return self._scan(name, df.schema)

    def read(self, name: str) -> DataFrame:
        """Read a table that was fully written by ``write``."""
        marker = files.read_json(self.spark, self.path(name, _STAGE_MARKER_FILE))
        if marker is None:
            raise FileNotFoundError(f"no finished table at {self.path(name)}")
        return self._scan(name, StructType.fromJson(marker["schema"]))

    def finished(self, name: str) -> bool:
        """Return whether the table is complete and was built from the current inputs and settings."""
        marker = files.read_json(self.spark, self.path(name, _STAGE_MARKER_FILE))
        return marker is not None and marker["fingerprint"] == self.fingerprint

    def stage(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the named table, building and writing it first if it is missing, incomplete or stale."""
        if self.finished(name):
            log.info("reusing %s", self.path(name))
            return self.read(name)
        if files.exists(self.spark, self.path(name, _STAGE_MARKER_FILE)):
            # Invalidate the old table first, because the build may save models that must match the table.
            files.write_json(self.spark, self.path(name, _STAGE_MARKER_FILE), None)
        return self.write(name, build_fn(), partition_by)

    def save(self, name: str, value: Any) -> None:
        """Save a small value, such as fill values or a feature list, as ``NAME.json``."""
        document = {"fingerprint": self.fingerprint, "value": value}
        files.write_json(self.spark, self.path(f"{name}.json"), document)

    def load(self, name: str) -> Any:
        """Load a value written by ``save``."""
        document = files.read_json(self.spark, self.path(f"{name}.json"))
        if document is None:
            raise FileNotFoundError(f"nothing is saved at {self.path(name)}.json")
        return document["value"]

    def remember(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Return the cached value, computing and saving it first if it is missing or stale."""
        document = files.read_json(self.spark, self.path(f"{name}.json"))
        if document is None or document["fingerprint"] != self.fingerprint:
            self.save(name, compute_fn())
        return self.load(name)

    def report(self, metrics_fn: Callable[[], Mapping[str, Any]]) -> None:
        """Log a job's summary metrics and save them to ``report.json``, unless the report is up to date."""

        def compute_and_log_metrics() -> Mapping[str, Any]:
            metrics = metrics_fn()
            log.info("%s: %s", self.root, metrics)
            return metrics

        self.remember("report", compute_and_log_metrics)

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else align_columns(df, schema.names)
