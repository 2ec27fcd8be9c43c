"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from pagetide.operators.joins import salted_join
from pagetide.sources import scratch


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in the two-column `edges` to its `root`, the smallest node in its component.

    Edges are directed from the larger node to the smaller. As in the large-star and small-star steps of Kiveris et al.
    (2014), each iteration advances every edge one hop toward the root, which halves long paths, and links the targets
    of any node that has several. The edge count never grows. Edges are materialized after each iteration, until every
    component is a star.
    """
    edges = _save_oriented_edges(edges)
    while _needs_another_iteration(edges):
        min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        with_next_hop = salted_join(
            edges.join(min_neighbors, "node"),
            min_neighbors.toDF("root", "onward"),
            ["root"],
            "left",
        )
        source = when(col("root") == col("lowest"), col("node")).otherwise(
            col("lowest")
        )
        edges = _save_oriented_edges(
            with_next_hop.select(source, coalesce("onward", "root"))
        )
    return edges


def _save_oriented_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    return scratch.save(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )


def _needs_another_iteration(edges: DataFrame) -> bool:
    """Return whether any node with an outgoing edge has a degree greater than one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("unsettled")
    )
    return bool(node_status.agg(bool_or("unsettled")).first()[0])
