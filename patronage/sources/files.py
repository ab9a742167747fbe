"""Checkpoint helpers and small-file operations built on the Hadoop FileSystem API."""

import hashlib
import json
import re
import tempfile
import threading
import uuid
import weakref
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="patronage-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame once in the checkpoint directory, so that it survives executor loss."""
    if df not in _checkpoints:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
    return df


class RollingCheckpoint:
    """Checkpoints the state of an iterative computation, retaining only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession):
        get_checkpoint_dir(spark)
        self._spark, self._written = spark, None

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a new checkpoint, and delete the previous one only after the write succeeds."""
        checkpointed_df = df.checkpoint()
        self.remove()
        self._written = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed_df

    def remove(self) -> None:
        """Delete the latest checkpoint. DataFrames derived from it can no longer be computed."""
        if self._written is not None:
            fs, hadoop_path = _locate(self._spark, self._written)
            fs.delete(hadoop_path, True)
            self._written = None


def join_path(directory: str, *names: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def signature(spark: SparkSession, path: str) -> list:
    """Fingerprint a path by hashing the path, size and mtime of every file under it. Any rewrite changes it."""
    fs, hadoop_path = _locate(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    file_metadata = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        file_metadata.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return [
        path,
        hashlib.sha256(json.dumps(sorted(file_metadata)).encode()).hexdigest(),
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file. Dates and other non-JSON types are serialized as strings."""
    write_bytes(spark, path, json.dumps(value, indent=1, default=str).encode())


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a JSON file by renaming a temporary file. Fails if the path already exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = f"{path}.draft"
    write_json(spark, temp_path, value)
    if fs.exists(hadoop_path) or not fs.rename(
        _locate(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another process")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or malformed, as after an interrupted write."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


class ScratchFolder:
    """A scratch directory with a unique random name. No other writer uses it, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join_path(parent_dir, self.name)
        self._system, self._location = _locate(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)
