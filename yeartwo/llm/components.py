"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from yeartwo.llm.batches import rebatch
from yeartwo.llm.frames import skew_join_groups
from yeartwo.session import checkpoint, pin_partitions

EDGES_PER_TASK = 1 << 20


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node id in its component.

    ``edges`` has two columns of node ids. The number of iterations is logarithmic in the longest path,
    the edge count never grows, and the edges of high-degree nodes are distributed across tasks.
    """
    edges = _contract_local_edges(checkpoint(edges), links_per_task)
    while True:
        # Checkpointing preserves Spark's size estimate, which every join multiplies until query planning stalls.
        edges = pin_partitions(
            checkpoint(edges.filter(col("node") != col("root")).distinct())
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges)))


def _contract_local_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Contract each batch of edges into stars. Nearby rows often share a component, so this saves iterations."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in rebatch(
            (np.column_stack(batch.columns) for batch in batches), links_per_task
        ):
            nodes, endpoints = np.unique(pairs, return_inverse=True)
            roots = np.arange(len(nodes))
            endpoints = endpoints.reshape(pairs.shape)
            while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
                np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    return edges.coalesce(math.ceil(edges.count() / links_per_task) or 1).mapInArrow(
        contract, "node long, root long"
    )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute per node (as ``root``) its degree, count of smaller neighbours, and minimum neighbour or own id."""
    endpoints = edges.select(
        explode(array("node", "root")).alias("end"), col("root").alias("smaller")
    )
    return endpoints.groupBy(col("end").alias("root")).agg(
        count("*").alias("degree"),
        count_if(col("smaller") < col("end")).alias("downward"),
        F.min("smaller").alias("lowest"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _aggregate_neighbourhoods(edges)
        .filter((col("downward") > 0) & (col("degree") > 1))
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join_groups(
        edges, _aggregate_neighbourhoods(edges), "root", "degree", spread_by="node"
    )
    return joined.select("node", col("lowest").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("degree")
    )
    joined = skew_join_groups(edges, min_neighbours, "node", "degree", spread_by="root")
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))
