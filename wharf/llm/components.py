"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.workspace import checkpoint_root


def _towards_least(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``least``, the smallest v of each u."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node of its component, for every node with an edge.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and NULLs do
    not matter.  Alternating star contraction: nodes hand their larger neighbours, then their
    smaller ones, over to the least node they know, until every component is a star.  The
    number of steps grows with the logarithm of the nodes and no step gathers a component in
    one place.  An empty table gives an empty table.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).where("v > u").select(
            F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct()
        small = _towards_least(large)
        edges = small.select("u", F.col("least").alias("v")).union(
            small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
        before = state
