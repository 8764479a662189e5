"""Distributed connected components over an edge list.

Each task contracts its local edges into stars. Between contractions, the large-star and small-star
operations of Kiveris et al. (2014) merge components across partitions. The number of rounds is
polylogarithmic in the size of the largest component, and no component has to fit in a single task.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tierwise.operators.joins import join_dimension
from tierwise.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one edge from each node to its component's minimum node.

    The minimum node of a component has no row of its own.
    """
    edges = materialize(edges)
    num_partitions = max(ceil(edges.count() / links_per_task), 1)
    contract = partial(_contract_partition, links_per_task)
    while True:
        edges = materialize(
            edges.coalesce(num_partitions).mapInArrow(contract, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))


def contract_edge_batches(
    batches: Iterable[Edges], buffer_size: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract an edge stream into stars, buffering about ``buffer_size`` edges at a time."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch[0])
        if num_edges >= buffer_size:
            yield pa.record_batch(
                list(contract_to_stars(*np.hstack(buffer))), names=["node", "parent"]
            )
            buffer, num_edges = [], 0
    if num_edges:
        yield pa.record_batch(
            list(contract_to_stars(*np.hstack(buffer))), names=["node", "parent"]
        )


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> Edges:
    """Connect each node directly to the minimum node reachable through the given edges."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_partition(
    buffer_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_batches = (
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )
    return contract_edge_batches(edge_batches, buffer_size)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (id, has_parent)"
    )
    node_stats = endpoints.groupBy("id").agg(
        bool_or("has_parent").alias("has_parent"), count("*")
    )
    return (
        node_stats.toDF("id", "has_parent", "links")
        .filter("has_parent and links > 1")
        .isEmpty()
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_dimension(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = join_dimension(edges, _find_min_parents(edges), ["node"], "inner")
    node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("least").alias("parent")).distinct()
