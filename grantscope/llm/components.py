"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.storage import saved


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _towards_lowest(links: DataFrame) -> DataFrame:
    """One round: link larger neighbours to each node's lowest one, then the smaller ones."""
    both = links.union(links.select("b", "a"))
    larger = (both.join(_lowest_neighbour(both), "a").where("b > a")
              .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
    lowest = _lowest_neighbour(larger)
    smaller = larger.join(lowest, "a").where("b != low").select("b", F.col("low").alias("a")).toDF("a", "b")
    return smaller.union(lowest.toDF("a", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) of comparable, non-null ids as node and component, its smallest id.

    Rounds alternate between linking every node's larger neighbours to its
    lowest neighbour and doing the same for its smaller ones, until each
    component is a star around its smallest id.  Nothing but two totals per
    round reaches the driver; each round starts from the table of the last.
    Nodes without links to others do not appear.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = saved(_towards_lowest(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
