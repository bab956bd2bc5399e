"""Connected groups of ids, from a table of links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Links (a, b) as each linked ``node`` with the smallest id, ``first``, that it reaches over any number of links.

    In each round every node takes the smallest id known to it or a neighbour,
    and then the one known to that id, so that ids travel twice as far each
    time.  Rounds are checkpointed and end when no node learns anything new.
    """
    both = links.where("a != b").select("a", "b")
    both = both.union(both.select("b", "a")).distinct().checkpoint()
    known = both.select(F.col("a").alias("node")).distinct().select("node", F.col("node").alias("first"))
    while True:
        heard = both.join(known, both.b == known.node).select("a", "first", F.lit(None).cast("string").alias("own"))
        nearest = known.select("node", "first", F.col("first").alias("own")).union(heard).groupBy("node").agg(
            F.min("first").alias("first"), F.max("own").alias("own"))
        beyond = known.select(F.col("node").alias("first"), F.col("first").alias("further"))
        step = nearest.join(beyond, "first").select("node", F.least("first", "further").alias("first"), "own").checkpoint()
        known = step.select("node", "first")
        if step.where("first != own").isEmpty():
            return known
