"""Connected components of an undirected graph."""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.operators.joins import lookup_join
from textwarden.scratch import materialise

# Parent pointers for this many nodes use about 50 MB per task.
_NODES_PER_TASK = 400_000


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run union-find over bounded chunks of materialised edges.

    Each node is linked to the smallest node it is connected to within the chunk.
    """
    max_nodes = _NODES_PER_TASK

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for first_batch in batches:
            parents = {}
            for batch in chain([first_batch], batches):
                for edge in zip(
                    batch["child"].to_pylist(), batch["parent"].to_pylist()
                ):
                    min_root, max_root = sorted(map(find_root, edge))
                    parents[max_root] = min_root
                if len(parents) >= max_nodes:
                    break
            children = [node for node in parents if parents[node] != node]
            yield pa.record_batch(
                [children, list(map(find_root, children))], first_batch.schema
            )

    num_partitions = 2 * edges.count() // max_nodes + 1
    return edges.coalesce(num_partitions).mapInArrow(contract_partition, edges.schema)


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    return lookup_join(edges, grandparents, ["parent"]).select(
        "child", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and reattach its other parents to that parent."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, _min_parents(edges), ["child"])
    return joined.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _min_labels(edges: DataFrame) -> DataFrame:
    """Return each node's smallest label and whether it is the node's only label.

    Each edge labels both of its endpoints with the parent.
    """
    endpoints = edges.select(
        F.explode(F.array("child", "parent")).alias("node"), "parent"
    )
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("component"),
        (F.min("parent") == F.max("parent")).alias("settled"),
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The iteration count is logarithmic in chain length, the edge count never
    grows, and memory per task is bounded. Contracting bounded chunks of edges in each task acts as
    a partial aggregation and reduces the number of iterations.
    """
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("child"),
        F.least(src_col, dst_col).alias("parent"),
    ).where(F.col("child") != F.col("parent"))
    while True:
        edges = materialise(_contract_edges(materialise(edges)))
        labels = _min_labels(edges)
        if labels.where(~F.col("settled")).isEmpty():
            return labels.drop("settled")
        edges = _small_star(_large_star(edges))
