"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.text import write_once


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a, b): the smallest node it is linked to.

    Alternates two star operations until nothing changes: every node's larger neighbours, then
    its smaller ones, are linked to its smallest neighbour. The number of turns grows with the
    logarithm of the number of nodes, and no turn gathers a node's neighbours in one place.
    """
    def to_smallest(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return pairs.join(least, "a")

    state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = write_once(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a <> b").distinct())
    now, before = state(edges), None
    while now != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = to_smallest(large)
        edges = write_once(small.select("a", F.col("m").alias("b")).unionAll(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))).filter("a <> b").distinct())
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
