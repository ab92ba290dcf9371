"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.llm.tables import stored




def components(links: DataFrame) -> DataFrame:
    """Give each vertex of ``links`` (columns ``a`` and ``b``, long) its component.

    Returns ``id`` and ``component_id``, the least vertex that links lead to, for vertices with
    a link to another one; every other vertex is its own component. Rounds of two steps turn
    the links into stars around the least vertices: each vertex first passes its least
    neighbour on to its greater neighbours, then to its lesser ones. The number of rounds grows
    with the logarithm of the longest chain, and no step gathers a vertex's neighbours.
    """
    current = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    mark = None
    while True:
        current = stored(current, "links")
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == tuple(found):
            return current.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        mark = tuple(found)
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # Greater neighbours b of a get the least of a's neighbourhood.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        # Lesser neighbours, and the vertex itself, get the least of them.
        lesser = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(lesser, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
        )
        current = small.distinct()
