"""Exact, linearly interpolated quantiles without holding a column on one task.

For every column the p-quantile of its n sorted values v[0..n-1] is
``v[floor(h)] + (h - floor(h)) * (v[floor(h) + 1] - v[floor(h)])`` with
``h = (n - 1) * p``.  The computation is distributed:

1. Values of all columns are stacked as (column, value) and reduced to
   distinct values with their multiplicity (partial aggregation map-side,
   so a value repeated a billion times is one row per task).
2. The distinct values are range-sorted by (column, value) and staged, which
   fixes each row's position in its partition.  Row counts per partition and
   column give every partition its offset (one row per partition and column,
   a bounded table), so each distinct value learns the ranks it covers.
3. The few wanted ranks (two per column and probability) are joined to the
   values covering them and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicbeat.sources.storage import stage

_POSITION_BITS = 33


_WHOLE = 2 ** 53  # doubles tell whole numbers up to here apart


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often (``n``) each value of every column occurs, in one pass; NULL and NaN don't count.

    ``col`` is the column's position in ``columns``.  Numbers and times are in
    ``v``; ``s`` holds other values, and whole numbers that a double blurs.
    """
    def entry(i: int, c: str) -> Column:
        kind, value, text = df.schema[c].dataType, F.lit(None).cast("double"), F.lit(None).cast("string")
        if isinstance(kind, (T.DoubleType, T.FloatType)):
            value = F.nanvl(F.col(c).cast("double"), value)
        elif isinstance(kind, (T.IntegralType, T.TimestampType)):
            whole = F.unix_micros(c) if isinstance(kind, T.TimestampType) else F.col(c).cast("bigint")
            value, text = whole.cast("double"), F.when(~whole.between(-_WHOLE, _WHOLE), whole.cast("string"))
        else:
            text = F.col(c).cast("string")
        return F.struct(F.lit(i).alias("col"), value.alias("v"), text.alias("s"))

    stacked = df.select(F.inline(F.array(*[entry(i, c) for i, c in enumerate(columns)])))
    return stacked.where("v is not null or s is not null").groupBy("col", "v", "s").agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                    name: str = "quantiles", counts: DataFrame | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``q`` (array of doubles in the
    order of ``probs``, NULL when the column has no value).  NaN counts as
    missing.  ``counts`` are the columns' ``value_counts``, if at hand."""
    columns = list(columns)
    counts = value_counts(df, columns) if counts is None else counts
    ordered = counts.orderBy("col", "v").withColumn("__pos", F.monotonically_increasing_id())
    fixed = stage(ordered, f"{name}_positions")
    part = F.shiftright(F.col("__pos"), _POSITION_BITS)
    per_part = fixed.groupBy(part.alias("__part"), "col").agg(F.sum("n").alias("__n"))
    offsets = per_part.select(
        "__part", "col",
        F.coalesce(F.sum("__n").over(Window.partitionBy("col").orderBy("__part")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    totals = per_part.groupBy("col").agg(F.sum("__n").alias("total"))
    running = F.sum("n").over(Window.partitionBy(part, "col").orderBy("__pos")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (fixed.withColumn("__part", part).withColumn("__end", running)
              .join(F.broadcast(offsets), ["__part", "col"])
              .select("col", "v", (F.col("__offset") + F.col("__end") - F.col("n")).alias("first_rank"),
                      (F.col("__offset") + F.col("__end")).alias("end_rank")))
    wanted = totals.select("col", "total", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("k", "p"))
    wanted = wanted.withColumn("h", (F.col("total") - 1) * F.col("p")) \
        .withColumn("lo", F.floor("h").cast("bigint")) \
        .withColumn("hi", F.least(F.col("lo") + 1, F.col("total") - 1))
    picks = wanted.select("col", "k", "h", "lo", F.inline(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("lo").alias("rank")),
        F.struct(F.lit("hi").alias("side"), F.col("hi").alias("rank")))))
    hits = ranked.join(F.broadcast(picks), "col") \
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    per_prob = hits.groupBy("col", "k", "h", "lo").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"))
    q = per_prob.select("col", "k", (F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"))
    arrays = q.groupBy("col").agg(F.array_sort(F.collect_list(F.struct("k", "q"))).alias("qs")) \
        .select("col", F.transform("qs", lambda s: s["q"]).alias("q"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "col int, column_name string")
    return names.join(arrays, "col", "left").select("col", "column_name", "q").orderBy("col").drop("col")
