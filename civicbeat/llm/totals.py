"""Running totals over a whole table without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicbeat.sources.storage import stage

_POSITION_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def running_totals(df: DataFrame, order_by: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """``df`` with ``row_id`` (unique, in order) and ``before``: the sum of ``value`` over all earlier rows.

    Rows are range-partitioned and sorted, then staged so their positions are
    fixed.  Every partition sums its own rows; one offset per partition, a
    table as small as the number of partitions, is broadcast.
    """
    fixed = stage(df.orderBy(*order_by).withColumn("row_id", F.monotonically_increasing_id()), name)
    part = F.shiftright("row_id", _POSITION_BITS)
    parts = fixed.groupBy(part.alias("__part")).agg(F.sum(value).alias("__sum"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("__part", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__part").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        fixed.withColumn("__part", part)
        .withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "__part")
        .withColumn("before", F.col("__offset") + F.col("__inside"))
        .drop("__part", "__inside", "__offset")
    )
