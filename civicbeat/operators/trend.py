"""Ordinary least-squares trend lines per series.

A fit is one aggregate per series (``regr_slope``/``regr_intercept``, which
skip pairs with a NULL side); the fits, one row per series, are joined back
to the points.  With fewer than two distinct x values the fit is undefined
and every fitted column is NULL.

How far a line can be trusted is found by resampling: every draw takes each
point no, one or several times (Poisson with mean 1) and fits a line of its
own.  A point's number depends on nothing but its key and the draw, so points
are drawn where they are, at any size, and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_lines(points: DataFrame, series: Sequence[str], x: str, y: str) -> DataFrame:
    """One row per series: slope, intercept and the number of points used."""
    return points.groupBy(*series).agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_count(F.col(y), F.col(x)).alias("points"),
    )


def with_trend(points: DataFrame, series: Sequence[str], x: str, y: str) -> DataFrame:
    """``points`` plus ``fitted``, ``slope`` and ``intercept`` of its series' line."""
    fits = fit_lines(points, series, x, y).drop("points")
    joined = points.join(fits, list(series), "left")
    return joined.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x))


def _times_drawn(key: Column) -> Column:
    """How often a draw takes the point, Poisson distributed with mean 1, from the digest of ``key``."""
    at_most = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(11)))
    share = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)
    return F.size(F.filter(F.lit(at_most), lambda p: p <= share))


def with_trend_ranges(points: DataFrame, series: Sequence[str], x: str, y: str, key: str,
                      draws: int = 1000, tail: float = 0.025) -> DataFrame:
    """``with_trend`` plus the ranges ``fitted_low`` to ``fitted_high`` and ``slope_low`` to ``slope_high``.

    Of the lines that the draws give, a share of ``tail`` lies below and
    above each range.  ``key`` tells the points of a series apart.  Draws
    whose points do not make a line are skipped; if none does, the ranges are NULL.
    """
    drawn = points.select(*series, x, y, key, F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
    times = _times_drawn(F.concat_ws("|", *(F.col(c).cast("string") for c in ("draw", *series, key))))
    lines = fit_lines(drawn.select(*series, x, y, "draw", F.explode(F.array_repeat(F.lit(1), times))), [*series, "draw"], x, y)
    # At most one line per draw, so a series' lines fit into one value.
    lines = lines.where(F.col("slope").isNotNull()).groupBy(*series).agg(
        F.collect_list(F.struct("slope", "intercept")).alias("lines"))

    def span(name: str, value) -> list[Column]:
        ordered = F.array_sort(F.transform("lines", value))
        cut = F.ceil(F.size("lines") * F.lit(tail)).cast("int")
        return [F.get(ordered, cut - 1).alias(f"{name}_low"), F.get(ordered, F.size("lines") - cut).alias(f"{name}_high")]

    fitted = with_trend(points, series, x, y).join(lines, list(series), "left")
    return fitted.select(*(c for c in fitted.columns if c != "lines"),
                         *span("fitted", lambda f: f["intercept"] + f["slope"] * F.col(x)), *span("slope", lambda f: f["slope"]))
