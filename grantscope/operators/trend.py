"""Least-squares trend lines and parabolas, fitted per group in one pass.

Both models are closed-form functions of population (co)variances, which
Spark's aggregates compute stably and combine map-side.  The parabola is
fitted on the centred year ``u = x - mean(x)`` and ``v = u^2``: on raw years
``x`` and ``x^2`` are nearly collinear and the normal equations lose most of
their precision.  With ``S`` the population (co)variances::

    det = Suu*Svv - Suv^2
    b1  = (Suy*Svv - Svy*Suv) / det
    b2  = (Svy*Suu - Suy*Suv) / det
    y^  = mean(y) + b1*u + b2*(v - mean(v))
    R^2 = (b1*Suy + b2*Svy) / Syy

so ``c0 = mean(y) - b2*mean(v)``, ``c1 = b1`` and ``c2 = b2`` in
``y = c0 + c1*u + c2*u^2``.  R^2 is 1.0 when y is constant.  A line needs two
distinct x values and a parabola three; below that the model is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import truncate_rounded


def fit_trends(points: DataFrame, group: Sequence[str] = (), x: str = "year", y: str = "patent_count") -> DataFrame:
    """Per group: ``n_years``, the line and the centred parabola.

    Columns: group keys, ``n_years``, ``slope``, ``intercept``, ``linear_r2``,
    ``mean_year``, ``c0``, ``c1``, ``c2``, ``polynomial_r2``.  Each group is
    one short series (one point per year), so the per-group window that
    centres x stays small however many groups there are.
    """
    group = list(group)
    w = Window.partitionBy(*group)
    centred = (
        points.select(*group, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
        .withColumn("_mx", F.avg("_x").over(w))
        .withColumn("_u", F.col("_x") - F.col("_mx"))
        .withColumn("_v", F.col("_u") * F.col("_u"))
    )
    s = centred.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.count_distinct("_x").alias("_nx"),
        F.first("_mx").alias("mean_year"),
        F.avg("_y").alias("_my"),
        F.avg("_v").alias("_mv"),
        F.var_pop("_u").alias("_suu"),
        F.var_pop("_v").alias("_svv"),
        F.covar_pop("_u", "_v").alias("_suv"),
        F.covar_pop("_u", "_y").alias("_suy"),
        F.covar_pop("_v", "_y").alias("_svy"),
        F.var_pop("_y").alias("_syy"),
    )
    line_ok = F.col("_nx") >= 2
    quad_ok = F.col("_nx") >= 3
    slope = F.col("_suy") / F.col("_suu")
    det = F.col("_suu") * F.col("_svv") - F.col("_suv") * F.col("_suv")
    b1 = (F.col("_suy") * F.col("_svv") - F.col("_svy") * F.col("_suv")) / det
    b2 = (F.col("_svy") * F.col("_suu") - F.col("_suy") * F.col("_suv")) / det
    constant_y = F.col("_syy") == 0
    return s.select(
        *group,
        F.col("n_years").cast("long").alias("n_years"),
        F.when(line_ok, slope).alias("slope"),
        F.when(line_ok, F.col("_my") - slope * F.col("mean_year")).alias("intercept"),
        F.when(line_ok, F.when(constant_y, F.lit(1.0)).otherwise(
            F.col("_suy") * F.col("_suy") / (F.col("_suu") * F.col("_syy")))).alias("linear_r2"),
        F.col("mean_year"),
        F.when(quad_ok, F.col("_my") - b2 * F.col("_mv")).alias("c0"),
        F.when(quad_ok, b1).alias("c1"),
        F.when(quad_ok, b2).alias("c2"),
        F.when(quad_ok, F.when(constant_y, F.lit(1.0)).otherwise(
            (b1 * F.col("_suy") + b2 * F.col("_svy")) / F.col("_syy"))).alias("polynomial_r2"),
    )


def forecast(fits: DataFrame, group: Sequence[str] = (), first_year: int | Column = 2026,
             last_year: int | Column = 2030) -> DataFrame:
    """Both models' predictions for each forecast year, truncated to whole counts.

    The years may be columns of ``fits``, for spans that differ by group.
    Predictions are rounded to 6 places and then truncated toward zero, so
    they may be negative; a NULL model predicts NULL.
    """
    group = list(group)
    years = fits.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    u = F.col("year").cast("double") - F.col("mean_year")
    linear = F.col("intercept") + F.col("slope") * F.col("year").cast("double")
    poly = F.col("c0") + F.col("c1") * u + F.col("c2") * u * u
    return years.select(
        *group,
        F.col("year").cast("int").alias("year"),
        truncate_rounded(linear).alias("linear"),
        truncate_rounded(poly).alias("polynomial"),
        "linear_r2",
        "polynomial_r2",
    )
