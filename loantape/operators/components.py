"""Connected components of nodes that share keys.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of the longest
path, the number of edges never grows, and no task holds a whole component.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.operators.skew import join_hot_keys
from loantape.session import get_core_count
from loantape.sources.scratch import materialize, materialized

_EDGES_PER_FILE = 1_000_000


def connected_components_by_key(
    memberships: DataFrame, node: str, key: str
) -> DataFrame:
    """Map each non-root node to `root`, the smallest node in its component.

    Nodes are connected if they share a `key`. Each is linked only to the smallest node with that
    key, so a key with n nodes produces n - 1 edges instead of all pairs.
    """
    min_nodes = memberships.groupBy(key).agg(F.min(node).alias("low"))
    edges = join_hot_keys(memberships, min_nodes, key).select(node, "low").distinct()
    return connected_components_from_edges(edges, node, "low")


def connected_components_from_edges(
    edge_list: DataFrame, node: str, neighbor: str
) -> DataFrame:
    """Like `connected_components_by_key`, but for a list of (`node`, `neighbor`) edges."""
    oriented_edges = edge_list.filter(F.col(node) != F.col(neighbor)).select(
        F.greatest(node, neighbor).alias("high"), F.least(node, neighbor).alias("low")
    )
    with ExitStack() as stack:
        edges = stack.enter_context(materialized(oriented_edges, "edges"))
        while edge_count := _count_edges_unless_converged(edges):
            # There are often far fewer edges than the session's partition count is tuned for.
            num_files = max(
                get_core_count(edge_list.sparkSession), edge_count // _EDGES_PER_FILE
            )
            contracted = _small_star(_large_star(edges)).coalesce(num_files)
            # Delete the previous iteration's table as soon as the next one is written.
            with stack.pop_all():
                edges = stack.enter_context(materialized(contracted, "edges"))
        return materialize(edges.toDF(node, "root"), "roots")


def _count_edges_unless_converged(edges: DataFrame) -> int:
    """Return the edge count, or 0 if the edges form stars (every `high` node has degree 1)."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("highs"), F.count("*").alias("ends")
    )
    is_internal = (F.col("highs") > 0) & (F.col("ends") > 1)
    return degrees.agg(
        F.when(F.bool_or(is_internal), F.sum("highs")).otherwise(0)
    ).first()[0]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's smallest neighbor, if it is smaller."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    with_parents = join_hot_keys(edges, parents, "low", "left")
    return with_parents.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    high = F.when(F.col("low") != F.col("parent"), F.col("low")).otherwise(
        F.col("high")
    )
    relinked = join_hot_keys(edges, parents, "high").select(high, "parent")
    return relinked.toDF("high", "low").distinct()
