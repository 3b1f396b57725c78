"""Connected components of a table of links, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.tables import WorkTables


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``: the smallest node reachable.

    Alternates two rounds until nothing changes: every node's larger
    neighbours are re-linked to its smallest neighbour, then its smaller ones.
    The number of links never grows and each component shrinks to a star
    around its smallest node in a few rounds.  Each round is written as a table.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    current = work.write(links.select(high.alias("u"), low.alias("v")).where("u != v").distinct(), "links")
    state, previous = _state(current), None
    while state != previous:
        both = current.union(current.select("v", "u")).toDF("u", "v")
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = work.write(smaller.union(lowest).distinct(), "round")
        current, previous = after, state
        state = _state(current)
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links: their number and the sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
