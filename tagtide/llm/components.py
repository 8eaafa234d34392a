"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tagtide.session import IterationState


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (`a`, `b`) with `root`, the smallest node in its component.

    Iterates until every component is a star, which in practice takes a logarithmic number of
    iterations. No step collects a node's adjacency list. Minima are aggregated map-side, and the
    large-star minima are materialized so that adaptive query execution can split the skewed join
    on high-degree nodes.
    """
    edge_state = IterationState()
    node_state = IterationState()
    edges = edge_state.advance(
        input_edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        .filter("high > low")
        .distinct()
    )
    while True:
        nodes = node_state.advance(_summarise_neighbourhoods(edges))
        if nodes.filter("NOT settled").isEmpty():
            return nodes.select("node", "root")
        large_star = edges.join(nodes, col("low") == col("node")).select("high", "root")
        min_roots = large_star.groupBy("high").agg(F.min("root").alias("least"))
        source = when(col("root") == col("least"), col("high")).otherwise(col("root"))
        small_star = large_star.join(min_roots, "high").select(source, "least")
        edges = edge_state.advance(small_star.toDF("high", "low").distinct())


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and flag star centres and leaves."""
    adjacency = (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "other")
    )
    return adjacency.groupBy("node").agg(
        least("node", F.min("other")).alias("root"),
        ((F.min("other") > col("node")) | (count("*") == 1)).alias("settled"),
    )
