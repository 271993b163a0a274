"""Connected components of a graph with 64-bit integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.session import materialize

# Edges always point from the larger node ID to the smaller one.
EDGE_SCHEMA = "node long, root long"
MAX_EDGES_IN_MEMORY = 1_000_000


def contract_edges(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x n edge array into stars that link each node to its component's minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "root": edges[1]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` must match ``EDGE_SCHEMA``. Each iteration hooks a node's roots to the smallest one,
    repoints every edge to its root's parent (pointer jumping), and contracts the edges within each
    partition. This halves path lengths. Rows are never grouped by root, so even very large
    components stay distributed across tasks. Each iteration is materialised.
    """
    while True:
        forest = materialize(_hook_to_min_root(edges), "components")
        parents = forest.filter("is_parent").selectExpr(
            "node AS root", "root AS parent"
        )
        if (
            forest.filter("NOT is_parent").isEmpty()
            and forest.join(parents, "root").isEmpty()
        ):
            return forest.select("node", "root")
        with_parents = forest.join(parents, "root", "left")
        edges = with_parents.select("node", F.coalesce("parent", "root").alias("root"))
        edges = edges.mapInArrow(_contract_partition, EDGE_SCHEMA)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        edge_buffer.append(
            np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        )
        num_buffered += batch.num_rows
        if num_buffered >= MAX_EDGES_IN_MEMORY:
            yield to_edge_batch(contract_edges(np.hstack(edge_buffer)))
            edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield to_edge_batch(contract_edges(np.hstack(edge_buffer)))


def _hook_to_min_root(edges: DataFrame) -> DataFrame:
    """Make each node's smallest root its parent, and point its other roots to that parent."""
    distinct_edges = edges.repartition("node").distinct()
    with_min_root = distinct_edges.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    )
    is_parent = F.col("root") == F.col("least")
    return with_min_root.select(
        F.when(is_parent, F.col("node")).otherwise(F.col("root")).alias("node"),
        F.col("least").alias("root"),
        is_parent.alias("is_parent"),
    )
