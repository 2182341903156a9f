"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.common import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b): columns node, component (its least node).

    Until only stars are left, alternates two steps: every node links its larger neighbours,
    then its smaller ones, to the least node it knows. Chains shorten by half or better each
    time, and no step gathers a node's neighbours in one place: the least neighbour is a
    partial aggregate. Loops and repeated edges are harmless.
    """
    links = materialized(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while not _only_stars(links):
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        links = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = links.groupBy("u").agg(F.min("v").alias("low"))
        moved = links.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = materialized(moved.union(low).distinct())
    centres = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)


def _only_stars(links: DataFrame) -> bool:
    """Whether each node either has one smaller neighbour and no larger one, or only larger ones."""
    ends = links.select("u", F.lit(1).alias("low")).union(links.select("v", F.lit(0)))
    per_node = ends.groupBy("u").agg(F.sum("low").alias("lower"), F.count("*").alias("all"))
    return per_node.where("lower > 0 and all > 1").isEmpty()
