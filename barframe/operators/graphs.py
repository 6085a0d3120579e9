"""Connected components of a graph that is already partitioned into disjoint subgraphs."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barframe.shipping import register_pickle_by_value
from barframe.sources.scratch import materialise

register_pickle_by_value(__name__)

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, named after the smallest node in it.

    ``edges`` has string endpoint columns ``a`` and ``b`` and an ``island`` key that identifies a
    disjoint subgraph, such as a peer group. It is read more than once. The graph is contracted
    until every subgraph has at most ``max_edges`` edges, then each is solved in a single task.
    """
    max_subgraph_edges = (
        edges.groupBy("island").count().agg(F.max("count")).first()[0] or 0
    )
    if max_subgraph_edges <= max_edges:
        return edges.groupBy("island").applyInArrow(
            _label_local_components, "node STRING, component STRING"
        )

    leaders = materialise(_find_contraction_leaders(edges), "graph-leaders")
    contracted_edges = (
        edges.join(leaders.selectExpr("node AS a", "leader AS x"), "a")
        .join(leaders.selectExpr("node AS b", "leader AS y"), "b")
        .filter("x != y")
        .selectExpr("island", "least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
    leader_components = connected_components(
        materialise(contracted_edges, "graph-edges"), max_edges
    )
    labels = leaders.join(
        leader_components.withColumnRenamed("node", "leader"), "leader", "left"
    ).selectExpr("node", "coalesce(component, leader) AS label")
    component_names = labels.groupBy("label").agg(expr("min(node) AS component"))
    return materialise(
        labels.join(component_names, "label").drop("label"), "graph-components"
    )


def _find_contraction_leaders(edges: DataFrame) -> DataFrame:
    """Assign each node a ``leader``: the smallest hash among the node and its neighbours.

    The hash becomes the contracted node's id, so each round sees the nodes in a new pseudorandom
    order. This shrinks any graph by a constant factor, including a long chain.
    """
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", "least(sha(a), sha(b)) AS digest"
        )
        .groupBy("node")
        .agg(expr("min(digest) AS leader"))
    )


def _label_local_components(edges: pa.Table) -> pa.Table:
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return pa.table(
        {"node": list(parent), "component": [find_root(node) for node in parent]}
    )
