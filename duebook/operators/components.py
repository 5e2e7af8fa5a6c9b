"""Connected components of an undirected graph.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and the number of iterations grows only
polylogarithmically with the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from duebook.operators.lookup import lookup_join
from duebook.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its component, its ``root``.

    ``edges`` must have two non-null columns of the same orderable type. Roots have no output row.
    """
    src, dst = edges.columns
    directed_edges = materialize(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .where("node != root")
        .distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["node"], "inner")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_status.where("tangled").isEmpty()
