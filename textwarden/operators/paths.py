"""Shortest path lengths in many directed graphs at once.

Edges have the columns ``graph``, ``origin`` and ``target``. Nodes are strings, and a null
``origin`` represents the graph's source node.
"""

from collections import defaultdict, deque
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.operators.joins import lookup_join
from textwarden.scratch import materialise

# Maximum edge count for a graph to be searched in memory by a single task.
MAX_EDGES_IN_TASK = 100_000


def _search_in_tasks(edges: DataFrame) -> DataFrame:
    @F.arrow_udf("map<string,bigint>")
    def breadth_first_search(graphs: pa.Array) -> pa.Array:
        results = []
        for graph_edges in graphs.to_pylist():
            adjacency = defaultdict(list)
            for edge in graph_edges:
                adjacency[edge["origin"]].append(edge["target"])
            hops, queue = {}, deque([(None, 0)])
            while queue:
                node, distance = queue.popleft()
                for target in adjacency[node]:
                    if target not in hops:
                        hops[target] = distance + 1
                        queue.append((target, distance + 1))
            results.append(list(hops.items()))
        return pa.array(results, pa.map_(pa.string(), pa.int64()))

    graphs = edges.groupBy("graph").agg(
        F.collect_list(F.struct("origin", "target")).alias("links")
    )
    return graphs.select(
        "graph", F.explode(breadth_first_search("links")).alias("node", "hops")
    )


def _iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until the row count and total hops stop changing.

    Any change that ``step`` makes must affect at least one of these two metrics.
    """
    previous_stats = None
    while True:
        df = materialise(step(df))
        current_stats = df.agg(
            F.count("*"), F.sum(F.col("hops").cast("decimal(38)"))
        ).first()
        if current_stats == previous_stats:
            return df
        previous_stats = current_stats


def _shortcut_edges(edges: DataFrame, max_hops: int) -> DataFrame:
    """Apply pointer jumping: extend each edge back past its origin if the origin has in-degree 1.

    This preserves distances, halves chain lengths and merges reconverging branches into one edge.
    Self-loops, edges longer than ``max_hops`` (an upper bound on any shortest path) and edges from
    non-source nodes with no incoming edges are dropped.
    """
    incoming = edges.groupBy("graph", "target").agg(
        (F.count("*") == 1).alias("single"),
        F.first("origin").alias("via"),
        F.first("hops").alias("lead"),
    )
    joined = lookup_join(
        edges, incoming.withColumnRenamed("target", "origin"), ["graph", "origin"]
    )
    has_one_parent = F.col("single")
    extended = joined.where(
        F.col("origin").isNull() | has_one_parent.isNotNull()
    ).select(
        "graph",
        F.when(has_one_parent, F.col("via")).otherwise(F.col("origin")).alias("origin"),
        "target",
        (F.col("hops") + F.when(has_one_parent, F.col("lead")).otherwise(0)).alias(
            "hops"
        ),
    )
    is_valid = ~F.col("origin").eqNullSafe(F.col("target")) & (
        F.col("hops") <= max_hops
    )
    parallel_edges = extended.where(is_valid).groupBy("graph", "origin", "target")
    return parallel_edges.agg(F.min("hops").alias("hops"))


def _search_by_joins(edges: DataFrame, max_hops: int) -> DataFrame:
    weighted = edges.distinct().withColumn("hops", F.lit(1).cast("long"))
    shortcuts = _iterate_until_converged(
        weighted, lambda df: _shortcut_edges(df, max_hops)
    )

    # Nearly all edges now start at the source. Relaxation handles cycles with multiple entry points.
    def relax_edges(distances: DataFrame) -> DataFrame:
        origins = distances.withColumnsRenamed({"target": "origin", "hops": "lead"})
        candidates = shortcuts.join(origins, ["graph", "origin"]).select(
            "graph", "target", (F.col("lead") + F.col("hops")).alias("hops")
        )
        return (
            distances.union(candidates)
            .groupBy("graph", "target")
            .agg(F.min("hops").alias("hops"))
        )

    initial_distances = shortcuts.where(F.col("origin").isNull()).select(
        "graph", "target", "hops"
    )
    return _iterate_until_converged(initial_distances, relax_edges).withColumnRenamed(
        "target", "node"
    )


def hop_counts(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return the minimum ``hops`` from the source to each reachable ``node``, per ``graph``.

    Edges are counted per graph first. Small graphs are searched within a task after one shuffle.
    Larger graphs stay distributed, using joins that halve chain lengths on each iteration.
    ``edges`` is read several times, so it should be cheap to compute.
    """
    large_graphs = (
        edges.groupBy("graph").count().where(F.col("count") > max_edges_in_task)
    )
    max_hops = large_graphs.agg(F.max("count")).first()[0]
    if max_hops is None:
        return _search_in_tasks(edges)
    small_graph_hops = _search_in_tasks(
        lookup_join(edges, large_graphs, ["graph"], "left_anti")
    )
    large_graph_hops = _search_by_joins(
        lookup_join(edges, large_graphs, ["graph"], "left_semi"), max_hops
    )
    return small_graph_hops.unionByName(large_graph_hops)
