"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from candlewick.operators.lookup import salted_join
from candlewick.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. This is the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It contracts each
    component to a star in a polylogarithmic number of iterations, regardless of diameter, and never
    increases the edge count. Partial aggregation and salted joins prevent skew from high-degree
    nodes. Each step is materialized to shared storage.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    links = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root"), "links"
    )
    while not _is_star_forest(links):
        for step in (_small_star, _large_star):
            links = materialize(step(links), "links")
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = salted_join(links, min_neighbours, "root", spread_by="node", how="left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(links, min_neighbours, "node", spread_by="root")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_larger)"
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.max("is_larger").alias("leaf")
    )
    return degrees.filter("leaf AND links > 1").isEmpty()
