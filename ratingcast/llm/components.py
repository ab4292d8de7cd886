"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.sources.storage import materialize


def _towards_lowest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Replace each node's edges by edges to the lowest node of its neighbourhood.

    With ``only_larger`` a node hands over its larger neighbours (it sees all of them),
    otherwise itself and its smaller ones.
    """
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    seen = edges.unionByName(back) if only_larger else edges
    lowest = seen.groupBy("a").agg(F.min("b").alias("low"))
    moved = (back if only_larger else edges).join(lowest, "a")
    low = F.least("a", "low")
    if only_larger:
        return moved.select(F.col("b").alias("a"), low.alias("b")).where("a > b").distinct()
    own = lowest.select("a", F.col("low").alias("b"))
    others = moved.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return own.unionByName(others).distinct()


def component_ids(links: DataFrame) -> DataFrame:
    """(id, component_id) of every node in ``links`` (columns a and b), where component_id
    is the lowest id that links reach.

    Alternates between two steps that both turn neighbourhoods into stars around their
    lowest node, each with one aggregation and one join on a node, until nothing changes.
    That takes a number of rounds that grows with the logarithm of the longest path. A node
    with very many links is aggregated before the shuffle.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = materialize(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = materialize(_towards_lowest(_towards_lowest(edges, True), False))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
