"""Connected components over an edge list, using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from pricewright.llm.batches import chunk_by_weight
from pricewright.operators.skew import salted_join
from pricewright.sources.scratch import Store

EDGES_PER_TASK = 1_000_000


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Contract each component to a star in which all other nodes point to the smallest node."""
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"child": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def _contract_partitions(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Contract bounded chunks of edges locally, like a map-side combiner, to reduce the number of shuffle rounds."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_weight(batches, len, links_per_task):
            yield _contract_to_stars(pa.Table.from_batches(chunk))

    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    return edges.coalesce(num_partitions).mapInArrow(
        contract, "child long, parent long"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("child", "parent")).alias("is_parent", "node")
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum(1 - col("is_parent")) + F.max("is_parent")).alias("ties")
    )
    return role_counts.filter(col("ties") > 1).count() == 0


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("child").agg(F.min("parent")).toDF(join_key, "lowest")
    )
    return salted_join(edges, min_neighbours, [join_key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return _with_min_neighbour(edges, "parent").select(
        "child", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return (
        _with_min_neighbour(edges, "child")
        .select(new_child, "lowest")
        .toDF("child", "parent")
        .distinct()
    )


def connected_components(
    input_edges: DataFrame, store: Store, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the component's smallest id) for every non-root node.

    ``input_edges`` must be materialized and have two non-null id columns, in either order. Each iteration is also
    materialized, so losing an executor only requires rerunning its own tasks.
    """
    edges = store(_contract_partitions(input_edges, links_per_task))
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
        edges = store(_contract_partitions(edges, links_per_task))
    return edges.toDF("doc_id", "component_id")
