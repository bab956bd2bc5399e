"""Top-k selections and competition ranks that stay distributed.

Ranks are defined by counts: an entity's rank is one plus the number of
entities (in its group) with a larger count.  Computing that with a window
ordered over all entities would move every row into one task; here the ranks
come from a histogram of counts, which has one row per distinct count value
(at most about sqrt(2 * total links) of them), and are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie_keys: Sequence[str], ascending: bool = False) -> list[Column]:
    first = F.col(measure).asc() if ascending else F.col(measure).desc()
    return [first, *[F.col(k).asc() for k in tie_keys]]


def top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties to the smaller keys.

    Planned as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition, so nothing but the result reaches one task.
    """
    return df.orderBy(*_order(measure, tie_keys)).limit(k)


def with_position(df: DataFrame, measure: str, tie_keys: Sequence[str], name: str = "position",
                  ascending: bool = False) -> DataFrame:
    """Number the rows of a bounded result (a top-k) from 1 in ranking order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_order(measure, tie_keys, ascending))))


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, k: int, tie_keys: Sequence[str],
                    position: str = "position") -> DataFrame:
    """The ``k`` largest rows of every group, numbered from 1 within the group.

    Spark limits each input partition to ``k`` rows per group before the
    shuffle, so a group holding most rows still ships only ``k`` of them from
    each partition.
    """
    w = Window.partitionBy(*group).orderBy(*_order(measure, tie_keys))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.alias("l").join(right.alias("r"), cond, "inner")
    extra = [c for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in extra])


def competition_ranks(df: DataFrame, measure: str, ranks: dict[str, Sequence[str]],
                      dense: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Add several count ranks at once, each ``1 + rows of its group with a larger measure``.

    ``ranks`` maps an output column to its group columns (``[]`` for one
    overall rank); ``dense`` likewise adds ``1 + distinct larger values``.
    Equal values share a rank and the next rank skips; NULL group values form
    one group.  One histogram over all group columns and the measure is built,
    coarser histograms are summed from it, each is ranked with a small window,
    and the ranks reach the rows through a single join.
    """
    dense = dense or {}
    specs = {**{name: (list(g), False) for name, g in ranks.items()},
             **{name: (list(g), True) for name, g in dense.items()}}
    finest = sorted({c for g, _ in specs.values() for c in g}, key=list(df.columns).index)
    base = df.groupBy(*finest, measure).agg(F.count(F.lit(1)).alias("_n"))
    hist = base
    for name, (group, is_dense) in specs.items():
        coarse = base.groupBy(*group, measure).agg(F.sum("_n").alias("_m"))
        order = Window.partitionBy(*group).orderBy(F.col(measure).desc())
        if is_dense:
            value = F.row_number().over(order)
        else:
            value = F.coalesce(F.sum("_m").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1
        ranked = coarse.select(*group, measure, value.cast("long").alias(name))
        hist = _null_safe_join(hist, ranked, [*group, measure])
    return _null_safe_join(df, hist.drop("_n"), [*finest, measure])


def competition_rank(df: DataFrame, measure: str, name: str, group: Sequence[str] = (),
                     dense_name: str | None = None) -> DataFrame:
    """Add ``name`` = 1 + rows of the same group with a larger ``measure``.

    Equal values share a rank and the next rank skips.  NULL group values form
    one group.  With ``dense_name``, also add 1 + distinct larger values.
    """
    return competition_ranks(df, measure, {name: list(group)},
                             {dense_name: list(group)} if dense_name else None)
