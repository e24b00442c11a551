"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.steps import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows, labelling each component with its smallest node id.

    `edges` has two integer columns. Each component's smallest node is omitted from the output.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), which never increase the edge count and shorten long paths geometrically.
    Neighbours are aggregated with `min` rather than collected, so node degree is not limited.
    """
    oriented_edges = edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
    edges = _deduplicate_edges(oriented_edges)
    while not _is_forest_of_stars(edges):
        edges = _deduplicate_edges(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.toDF("high", "low").filter(F.col("high") != F.col("low")).distinct()
    )


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined_edges = edges.join(materialize(_min_neighbours(edges, "low")), "low", "left")
    return joined_edges.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = materialize(_min_neighbours(edges, "high"))
    return (
        edges.join(min_neighbours, "high").select("low", "lowest").union(min_neighbours)
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
