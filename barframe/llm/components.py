"""Distributed connected components for graphs of any size and topology.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, and even a long chain converges in a
few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barframe.llm.groups import with_group_aggregates
from barframe.sources.scratch import materialise


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges ``(node, root)`` with ``node > root``.

    Returns one row per node, excluding that minimum. ``edges_df`` is read more than once.
    """
    while not _is_star_forest(edges_df):
        edges_df = materialise(
            _small_star(materialise(_large_star(edges_df), "stars")), "stars"
        )
    return edges_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root, counting each root as its own root."""
    assignments_df = edges_df.union(edges_df.selectExpr("root AS node", "root"))
    nodes_df = assignments_df.groupBy("node").agg(
        expr("min(root) < max(root) AS is_torn")
    )
    return nodes_df.filter("is_torn").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_neighbour(edges_df.union(edges_df.select("root", "node")))
    larger_neighbours_df = neighbours_df.filter("root > node")
    return larger_neighbours_df.selectExpr(
        "root AS node", "least(node, smallest) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours_df = _with_min_neighbour(edges_df)
    relinked_df = neighbours_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return relinked_df.distinct()


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, "node", [F.min("root").alias("smallest")], col("root")
    )
