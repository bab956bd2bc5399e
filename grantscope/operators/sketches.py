"""Approximate aggregates for very large inputs.

Both keep a state of fixed size per partition and shuffle only that, however
many rows there are: registers for distinct counts, and a table of the most
frequent keys for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, limit: int, tracked: int = 10_000) -> DataFrame:
    """At most ``limit`` of the most frequent values of ``key`` with an estimated count.

    An estimate is off by at most 3.5 / ``tracked`` of all rows.
    """
    top = df.where(F.col(key).isNotNull()).agg(F.call_function("approx_top_k", F.col(key), F.lit(limit), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top").alias(key, "estimate"))


def approx_distinct(col: str, relative_error: float) -> F.Column:
    """HyperLogLog++ distinct count with the given relative standard deviation."""
    return F.approx_count_distinct(col, rsd=relative_error)
