"""Period-over-period growth of a series, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import growth_percent


def yoy_growth(df: DataFrame, group: Sequence[str], period: str = "year", value: str = "patent_count",
               out: str = "growth_pct", label: str = "trend") -> DataFrame:
    """Add growth over the group's previous period present, and a label.

    Missing periods are skipped over, so 2002 compares with 2000 when 2001 has
    no row.  The first period of a group gets 0.0.  The label is ``Growth``
    for a non-negative change, else ``Decline``.  Each group's series is
    short (one row per period), so the window per group stays small; without
    a group the input must itself be a short series.
    """
    w = Window.partitionBy(*group).orderBy(F.col(period))
    previous = F.lag(F.col(value)).over(w)
    growth = F.when(previous.isNull(), F.lit(0.0)).otherwise(growth_percent(F.col(value), previous))
    return df.withColumn(out, growth).withColumn(
        label, F.when(F.col(out) >= 0, F.lit("Growth")).otherwise(F.lit("Decline"))
    )
