"""Write rows in key order to shard files of a target size, tolerating task retries and failures.

Each task writes to a temporary file and then renames it to include its content digest, so two attempts never
conflict. A folder is committed once its manifest exists, and readers open only the files listed in the manifest.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from patronage.llm.corpus import prepare_session
from patronage.operators.columns import create_local_df
from patronage.operators.ordering import running_totals
from patronage.sources import files

MANIFEST_FILE = "manifest.json"

Shard = dict[str, Any]
Serialiser = Callable[[int, Iterator[pa.RecordBatch]], Iterable]


def plan_shards(
    sizes: DataFrame, key: str, shard_bytes: int, *aggregations: Column
) -> list[Shard]:
    """Return one entry per shard, in key order, given rows with a unique key and a ``size`` in bytes.

    A new shard begins at the first row that starts at or after a multiple of ``shard_bytes``, so shard boundaries
    depend only on the rows and not on their partitioning. Each entry holds the key range, the ``rows`` count and
    the ``aggregations``.
    """
    with_offsets = running_totals(sizes, [key], {"end": col("size")})
    shards = with_offsets.groupBy(
        expr(f"(end - size) div {shard_bytes}").alias("multiple")
    ).agg(
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        count("*").alias("rows"),
        *aggregations,
    )
    return [row.asDict() for row in sorted(shards.drop("multiple").collect())]


def make_shard_lookup(shards: list[Shard]) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps keys to shard ids. Its closure holds eight bytes per shard."""
    first_keys = np.array([shard["first_key"] for shard in shards], np.int64)
    return lambda keys: (np.searchsorted(first_keys, keys, side="right") - 1).astype(
        np.int32
    )


def require_no_committed_output(spark: SparkSession, folder: str) -> None:
    """Raise if the folder contains committed output. A folder left by an interrupted run can be written again."""
    if files.exists(spark, files.join_path(folder, MANIFEST_FILE)):
        raise FileExistsError(f"{folder} already holds finished files")


def _commit_file(
    folder_uri: str, shard_id: int, extension: str, chunks: Iterable
) -> Shard:
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            digest.update(chunk)
            stream.write(chunk)
        size = stream.tell()
    name = f"shard-{shard_id:06d}-{digest.hexdigest()[:16]}.{extension}"
    if filesystem.get_file_info(f"{folder}/{name}").is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, f"{folder}/{name}")
    return {
        "shard": shard_id,
        "file": name,
        "bytes": size,
        "sha256": digest.hexdigest(),
    }


def write_shards(
    df: DataFrame,
    order: list[Column | str],
    shards: list[Shard],
    folder: str,
    extension: str,
    serialise: Serialiser,
) -> list[Shard]:
    """Write the planned shards followed by the manifest, and return the manifest entries.

    ``df`` must hold each row's shard id in the ``shard`` column. One task per shard streams its sorted rows through
    ``serialise``, which takes the shard id and the record batches and yields the file's bytes.
    """
    spark = df.sparkSession
    folder_uri = files.qualified_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            shard_id = first_batch["shard"][0].as_py()
            chunks = serialise(shard_id, chain([first_batch], batches))
            yield pa.RecordBatch.from_pylist(
                [_commit_file(folder_uri, shard_id, extension, chunks)]
            )

    sorted_df = df.repartitionById(max(len(shards), 1), "shard").sortWithinPartitions(
        *order
    )
    written_files = sorted(
        sorted_df.mapInArrow(
            write_partition, "shard bigint, file string, bytes bigint, sha256 string"
        ).collect()
    )
    entries = [
        file.asDict() | shard for file, shard in zip(written_files, shards, strict=True)
    ]
    files.write_json_atomic(
        spark,
        files.join_path(folder, MANIFEST_FILE),
        {"format": extension, "shards": entries},
    )
    return entries


def read_manifest(spark: SparkSession, folder: str) -> list[Shard]:
    """Return the manifest entries of a committed folder, in key order."""
    manifest = files.read_json(spark, files.join_path(folder, MANIFEST_FILE))
    if manifest is None:
        raise FileNotFoundError(f"{folder} holds no finished files")
    return manifest["shards"]


def read_shards(
    spark: SparkSession,
    folder: str,
    shards: list[Shard],
    parse: Callable[[pa.NativeFile, Shard], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read the given shards into a DataFrame using ``parse``, with one task per file."""
    prepare_session(spark)
    folder_uri = files.qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(folder_uri)
        for shard in (
            json.loads(entry)
            for batch in batches
            for entry in batch["entry"].to_pylist()
        ):
            with filesystem.open_input_file(f"{path}/{shard['file']}") as file:
                if file.size() != shard["bytes"]:
                    raise ValueError(
                        f"{shard['file']} has {file.size()} bytes, but {shard['bytes']} were written"
                    )
                yield from parse(file, shard)

    entries_df = create_local_df(
        spark, enumerate(map(json.dumps, shards)), "task int, entry string"
    )
    return entries_df.repartitionById(max(len(shards), 1), "task").mapInArrow(
        read_partition, schema
    )
