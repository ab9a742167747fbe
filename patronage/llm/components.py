"""Scalable connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from patronage.llm.arrays import column_to_numpy
from patronage.llm.corpus import count_partitions, prepare_session
from patronage.operators.columns import explode_records
from patronage.operators.joins import lookup_join
from patronage.sources.files import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a star forest that links each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, root = endpoints[: len(src)], endpoints[len(src) :], np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Repartition the edges by node and contract them to stars within each partition."""

    def to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        return compute_star_edges(
            column_to_numpy(table, "node"), column_to_numpy(table, "root")
        ).cast(table.schema)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                star_edges = to_star_edges(buffer)
                # Carry the last node over, since it may have more edges in the next batch.
                is_last_node = (
                    column_to_numpy(star_edges, "node") == batch["node"][-1].as_py()
                )
                yield star_edges.filter(~is_last_node)
                buffer = [star_edges.filter(is_last_node)]
        if buffer:
            yield to_star_edges(buffer)

    num_partitions = count_partitions(edges.count(), links_per_task)
    sorted_edges = (
        edges.repartition("node").sortWithinPartitions("node").coalesce(num_partitions)
    )
    return checkpoint(sorted_edges.mapInArrow(contract_partition, EDGE_SCHEMA))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has more than one root and that no root has a root of its own."""
    roles = edges.select(
        explode_records(
            [{"id": col("node"), "is_root": 0}, {"id": col("root"), "is_root": 1}]
        )
    )
    star_counts = roles.groupBy("id").agg(
        (F.sum(1 - col("is_root")) + F.max("is_root")).alias("parts")
    )
    return star_counts.filter(col("parts") > 1).count() == 0


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two id columns; direction and duplicates are ignored. The algorithm alternates partition-local
    contraction with pointer jumping, which halves path lengths. Every step is checkpointed.
    """
    prepare_session(edges.sparkSession)
    endpoints = [col(name).cast("bigint") for name in edges.columns]
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).filter("node != root")
    while True:
        edges = _contract_edges(checkpoint(edges), links_per_task)
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        edges = lookup_join(edges, parents, ["root"]).select(
            "node", coalesce("parent", "root").alias("root")
        )


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest node in the component of ``node_col``. An isolated node gets its own id."""
    roots = connected_components(edges).toDF(node_col, output_col)
    return lookup_join(df, roots, [node_col]).withColumn(
        output_col, coalesce(output_col, node_col)
    )
