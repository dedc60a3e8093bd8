"""Prediction intervals: the conformal correction and interval quality.

The correction needs one order statistic of the calibration scores; it comes from the
distributed ranking, so calibration sets of any size stay spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators import metrics as m
from custlens.operators.ranking import percentiles, rank_rows


def conformal_level(n: int, alpha: float) -> float:
    """min(1, ceil((n + 1)(1 - alpha)) / n): the finite-sample corrected quantile level."""
    if n <= 0:
        return 1.0
    return min(1.0, math.ceil((n + 1) * (1 - alpha) - 1e-12) / n)


def conformal_quantiles(errors: DataFrame, alpha: float, group: list[str], id_col: str = "CustomerID") -> DataFrame:
    """Per group, the interpolated quantile ``q`` of ``e`` at the group's own corrected level."""
    ranked = rank_rows(errors, [("e", "asc"), (id_col, "asc")], group, rank_col="_r", size_col="_n")
    level = F.least(F.lit(1.0), F.ceil((F.col("_n") + 1) * (1 - alpha) - 1e-12) / F.col("_n"))
    place = level * (F.col("_n") - 1)
    ends = ranked.filter(F.col("_r").isin(F.floor(place) + 1, F.ceil(place) + 1)).groupBy(*group).agg(
        F.min("e").alias("_lo"), F.max("e").alias("_hi"), F.max(place - F.floor(place)).alias("_part"))
    return ends.select(*group, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_part")).alias("q"))


def conformal_adjust(calibration: DataFrame, scored: DataFrame, alpha: float, id_col: str = "CustomerID",
                     clip_lower: bool = True) -> DataFrame:
    """Widen (or shrink) base intervals [lo, hi] so calibration rows reach 1 - alpha coverage.

    Both inputs carry lo, hi and actual. e = max(lo - y, y - hi) on calibration rows;
    q = interpolated quantile of e at the corrected level; q may be negative.
    """
    e = calibration.select(id_col, F.greatest(F.col("lo") - F.col("actual"), F.col("actual") - F.col("hi")).alias("e"))
    n = e.count()
    level = conformal_level(n, alpha)
    q = percentiles(e, "e", [level], id_col=id_col).select(F.col("p0").alias("q"))
    out = scored.crossJoin(F.broadcast(q)).withColumn("level", F.lit(level))
    lower = F.col("lo") - F.col("q")
    return out.select(id_col, "actual", "lo", "hi", "q", "level",
                      (F.greatest(lower, F.lit(0.0)) if clip_lower else lower).alias("lower"),
                      (F.col("hi") + F.col("q")).alias("upper"))


def interval_quality(rows: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """Coverage before and after correction, widths, and ranking quality of the bounds."""
    base = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("lo") <= F.col("actual")) & (F.col("actual") <= F.col("hi"))).cast("double")).alias("coverage_raw"),
        F.avg(((F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))).cast("double")).alias("coverage"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
    widths = rows.select(id_col, (F.col("upper") - F.col("lower")).alias("w"))
    med = percentiles(widths, "w", [0.5], id_col=id_col).select(F.col("p0").alias("median_width"))
    lower = rows.select(id_col, "actual", F.col("lower").alias("score"))
    mid = rows.select(id_col, "actual", ((F.col("lower") + F.col("upper")) / 2).alias("score"))
    gl = m.normalized_gini(lower, [], id_col).select(F.col("normalized_gini").alias("gini_lower"))
    gm = m.normalized_gini(mid, [], id_col).select(F.col("normalized_gini").alias("gini_mid"))
    cl = m.capture_at_k(lower, [], id_col, [0.1]).select(F.col("capture").alias("capture_lower"))
    cm = m.capture_at_k(mid, [], id_col, [0.1]).select(F.col("capture").alias("capture_mid"))
    return (base.crossJoin(med).crossJoin(gl).crossJoin(gm).crossJoin(cl).crossJoin(cm)
            .select("n", "coverage_raw", "coverage", "mean_width", "median_width", "gini_lower", "gini_mid",
                    "capture_lower", "capture_mid"))
