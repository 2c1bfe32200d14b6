"""Connected components of a distributed graph."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from smeltery.storage.scratch import materialize_lookup, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `component`, identified by the smallest reachable node (the root).

    `edges` must have two long columns. Root nodes are omitted from the result.

    Each iteration contracts edges within partitions of bounded size, then runs one large-star and
    one small-star step (Kiveris et al., 2014). No step increases the edge count, the neighbours of
    high-degree nodes are combined before the shuffle, and the number of iterations is logarithmic
    in the component size.
    """
    edges = materialize(edges.toDF("node", "component"))
    while edge_count := edges.count():
        partitioned_df = edges.repartition(math.ceil(edge_count / edges_per_task))
        edges = materialize(
            partitioned_df.mapInArrow(_contract_partition, "node long, component long")
        )
        if edge_count <= edges_per_task or _is_star_forest(edges):
            break
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself if unmatched."""
    joined_df = df.join(components, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def compute_spanning_edges(edges: np.ndarray) -> list[np.ndarray]:
    """Return the non-root nodes of a 2 x N edge array, and the root (smallest node) of each."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = nodes != nodes[parent]
    return [nodes[is_non_root], nodes[parent][is_non_root]]


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        yield pa.record_batch(
            compute_spanning_edges(np.hstack(edge_arrays)), names=["node", "component"]
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    min_neighbours_df = _get_min_neighbours(edges).withColumnRenamed(
        "node", "component"
    )
    joined_df = edges.join(min_neighbours_df, "component", "left")
    return joined_df.select(
        "node", coalesce("smallest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined_df = edges.join(_get_min_neighbours(edges), "node")
    is_smallest = col("component") == col("smallest")
    source_node = when(is_smallest, col("node")).otherwise(col("component"))
    return joined_df.select(
        source_node.alias("node"), col("smallest").alias("component")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Assumes edges point from larger to smaller nodes."""
    return materialize_lookup(
        edges.groupBy("node").agg(F.min("component").alias("smallest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints_df = edges.select(
        posexplode(array("component", "node")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.filter("points = 1 AND edges > 1").isEmpty()
