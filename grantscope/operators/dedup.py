"""Keeping the first row of each key, where "first" is an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType)


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order``.

    ``order`` must be unique within a key (a line number is), so the result
    never depends on how rows happen to be partitioned.  Written as an
    aggregate of ``min(struct(order, ...))`` rather than a ``row_number``
    window: the aggregate combines map-side, so a key that holds a large share
    of all rows reaches the shuffle as one row per input partition instead of
    landing whole in a single task.

    When every carried column is fixed-width (numbers, dates, flags), each is
    taken with ``min_by(column, order)`` instead: the aggregation buffer is
    then fixed-width too and Spark plans a hash aggregate rather than a sort.

    Returns ``keys``, ``order`` and ``columns`` (default: all other columns).
    NULL keys form one group like any other value; filter them first when they
    should not.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != order]
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in columns):
        picks = [F.min_by(F.col(c), F.col(order)).alias(c) for c in columns]
        return df.groupBy(*keys).agg(F.min(order).alias(order), *picks).select(*keys, order, *columns)
    packed = F.struct(F.col(order), *[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(*keys, "_first.*")
