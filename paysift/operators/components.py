"""Connected components of an edge table, by alternating star contractions.

Each round hangs every node's neighbours on its smallest neighbour (first
the larger neighbours, then the smaller ones), so chains shorten by a
constant factor per round and the edges shrink to stars around each
component's smallest node.  Rounds end in a reliable checkpoint, so a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import lineage_cut


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """Per row (u, v): (v, smallest of u and all its v)."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(smallest, "u").select("u", "v", "m")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, of any type that sorts); the component is its smallest node.

    Edges may repeat, point either way or join a node to itself; rows with a
    missing end are ignored.  An empty table gives an empty result.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = lineage_cut(edges)
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        hung = _hang_on_smallest(large)
        small = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(hung.select("u", "m"))
        edges = lineage_cut(small.where("u <> v").distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v")).distinct()
