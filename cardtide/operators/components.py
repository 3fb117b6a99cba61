"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each node picks as its parent the node with the smallest hash among itself and its neighbours. Nodes
with the same parent are merged, and the resulting graph is contracted again. Each iteration removes
a constant fraction of the nodes, so long chains take a logarithmic number of iterations, whereas
label propagation would take one iteration per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators.skew import join_skewed
from cardtide.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in a two-column edge list.

    Labels are arbitrary; two nodes share a label if and only if a path connects them.
    """
    graph = materialize(_symmetrize_edges(edges.toDF("node", "neighbour")), "links")
    parent_maps = []
    while True:
        parents = materialize(_choose_parents(graph, seed=len(parent_maps)), "parents")
        parent_maps.append(parents)
        graph = materialize(_contract_graph(graph, parents), "links")
        if graph.isEmpty():
            return _resolve_labels(parent_maps)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = "struct(neighbour AS node, node AS neighbour)"
    return edges.selectExpr(
        f"inline(array(struct(node, neighbour), {reversed_edge}))"
    ).distinct()


def _choose_parents(graph: DataFrame, seed: int) -> DataFrame:
    candidates = (
        f"struct(xxhash64({seed}, {endpoint}) AS bid, {endpoint} AS id)"
        for endpoint in graph.columns
    )
    return graph.groupBy("node").agg(
        F.expr(f"min(least({', '.join(candidates)})).id AS parent")
    )


def _contract_graph(graph: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their parents, and drop self-loops."""
    for _ in graph.columns:
        graph = join_skewed(graph, parents, ["node"]).selectExpr(
            "neighbour AS node", "parent AS neighbour"
        )
    return graph.where("node != neighbour").distinct()


def _resolve_labels(parent_maps: list[DataFrame]) -> DataFrame:
    """Resolve each node's label by joining the parent mappings, last (smallest) first.

    A later iteration may reuse the id of a finished component, so labels include the iteration.
    """
    labels = None
    for iteration, parents in reversed(list(enumerate(parent_maps))):
        label_sql = f"struct({iteration} AS pass, parent AS name)"
        if labels is not None:
            parents = join_skewed(
                parents, labels.toDF("parent", "later"), ["parent"], "left"
            )
            label_sql = f"coalesce(later, {label_sql})"
        labels = parents.selectExpr("node", f"{label_sql} AS component")
    return labels
