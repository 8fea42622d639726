"""Gap-free surrogate keys in the order of the natural key.

``ranked_ids`` numbers the distinct rows of a frame 0, 1, 2, ... (plus a
start value) in ascending order of given columns, so ids depend only on the
set of values, never on row order or partitioning.

A global ``row_number()`` window would move the whole dimension into one
task.  Instead the rows are range-partitioned and sorted (``orderBy``), each
row takes its position inside its partition, and the result is staged to
shared storage so those positions are fixed.  Per-partition row counts, one
row per partition, give every partition its offset; that small table is
broadcast back.  Work is spread over all partitions and nothing grows on the
driver beyond one number per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicbeat.sources.storage import stage

_POSITION_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def ranked_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str, start: int = 0,
               name: str = "ranked") -> DataFrame:
    """``df`` (distinct rows expected) with ``id_col`` = start + rank - 1 by ``order_by``.

    Ascending order, NULLs first, strings by code point, numbers numerically.
    """
    ordered = df.orderBy(*order_by).withColumn("__pos", F.monotonically_increasing_id())
    fixed = stage(ordered, f"{name}_positions")
    part = F.shiftright(F.col("__pos"), _POSITION_BITS)
    counts = fixed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    within = F.col("__pos") - F.shiftleft(part, _POSITION_BITS)
    numbered = fixed.join(F.broadcast(offsets), part == F.col("__part"), "inner")
    cols = [c for c in df.columns]
    return numbered.select(
        (F.lit(start) + F.col("__offset") + within).cast("bigint").alias(id_col), *cols)
