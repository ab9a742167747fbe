"""Shared helpers for corpus operators: input normalization, document blocks and intermediate tables."""

import io
import math
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from patronage.operators.columns import quoted
from patronage.sources import files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_session_setup_lock = threading.Lock()
_prepared_sessions = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they do not need it installed.

    Also lowers the Arrow batch size unless the session already sets one. At Spark's default of 64 MB, the JVM and
    Python copies of each batch consume much of an executor's memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "8m")

    def add_to_archive(directory, prefix: str) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_to_archive(entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    with _session_setup_lock:
        if spark.sparkContext in _prepared_sessions:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            add_to_archive(resources.files("patronage"), "patronage")
        path = files.join_path(
            files.get_checkpoint_dir(spark), f"patronage-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualified_uri(spark, path))
        _prepared_sessions.add(spark.sparkContext)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_col`` value.

    The id column is checked first, so full rows are only shuffled when there are duplicates.
    """
    df = df.filter(isnotnull(id_col))
    if df.agg(count(id_col) == count_distinct(id_col)).first()[0]:
        return df
    row = struct(*map(quoted, df.columns))
    return (
        df.groupBy(id_col)
        .agg(max_by(row, struct(content_col, to_json(row))).alias("row"))
        .select("row.*")
    )


def prepare_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text`` and apply the normalization shared by all corpus operators.

    Null text becomes an empty string. Rows with a null id cannot be referenced and are dropped. Duplicate ids keep
    the lexicographically greatest text. Other columns are only read if listed in ``extra_cols``.
    """
    prepare_session(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)
    )


def prepare_pages(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url`` and ``html``, normalized as in :func:`prepare_documents`. A null url stays null."""
    prepare_session(pages.sparkSession)
    html = coalesce(col("html").cast("string"), lit(""))
    normalized = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), html.alias("html")
    )
    return deduplicate_by_id(normalized, "page_id", "html")


def count_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, at least one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def count_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of ``block_bytes`` needed to hold the documents' text."""
    return count_partitions(
        docs.agg(F.sum(octet_length("text") + 1)).first()[0], block_bytes
    )


def assign_blocks(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Assign documents to blocks by hashing their id, which avoids skew from large sources and duplicate groups."""
    return docs.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. The write's shuffle files are cleaned up immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_temp_folder(spark: SparkSession, prefix: str) -> files.ScratchFolder:
    """Return a new temporary folder under the shared checkpoint directory."""
    return files.ScratchFolder(spark, files.get_checkpoint_dir(spark), prefix)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory, so it survives executor loss."""
    return write_table(df, create_temp_folder(df.sparkSession, "table").path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`stored` whose tables are deleted when the ``with`` block exits."""
    folder = create_temp_folder(spark, "scratch")
    try:
        yield lambda df: write_table(df, files.join_path(folder.path, uuid.uuid4().hex))
    finally:
        folder.remove()
