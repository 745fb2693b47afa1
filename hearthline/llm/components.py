"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hearthline.llm.execution import join_skewed_aggregate
from hearthline.sources.scratch import stage, unstage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each id in the (``doc_id``, ``other_id``) pairs to its ``root``, the smallest id in its component.

    Roots have no row of their own. The number of iterations grows with the logarithm of the component size. A
    high-degree node's edges are only aggregated or joined, never collected in one task, and each iteration is staged
    before the next.
    """
    oriented_edges = pairs.selectExpr(
        "greatest(doc_id, other_id) AS high", "least(doc_id, other_id) AS low"
    )
    edges = stage(_small_star(_large_star(oriented_edges.filter("low < high"))))
    while not _has_converged(edges):
        previous_edges = edges
        edges = stage(_small_star(_large_star(edges)))
        unstage(previous_edges)
    return edges.selectExpr("high AS doc_id", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed_aggregate(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = join_skewed_aggregate(edges, _min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(has_lower) AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0
