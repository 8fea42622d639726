"""Missing values, row repeats and the cleaning report.

A cell is missing when it is NULL or, for floating columns, NaN.  Cleaning
drops every row with a missing tested cell and keeps repeated rows (identical
incidents may be separate events); repeats are only counted.

``cleaning_stats`` computes the whole report of one feed in a single grouped
pass: rows are first reduced to distinct value sets with their multiplicity
(partial aggregation map-side, so a value set repeated millions of times
costs one row per task), and all counts are then sums over those groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Number of missing cells among ``columns`` in a row."""
    total = F.lit(0)
    for c in columns:
        total = total + is_missing(df, c).cast("int")
    return total


def any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | is_missing(df, c)
    return cond


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows without a missing cell among ``columns`` (all columns by default)."""
    columns = list(columns) if columns is not None else df.columns
    return df.where(~any_missing(df, columns))


def keep_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one missing cell, plus ``null_columns`` naming them in order."""
    columns = list(columns) if columns is not None else df.columns
    names = F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in columns]))
    return df.where(any_missing(df, columns)).withColumn("null_columns", names)


def cleaning_stats(df: DataFrame, tested: Sequence[str], key: Sequence[str] | None = None) -> DataFrame:
    """One-row report: rows_in, null_cells, rows_dropped, rows_out,
    duplicate_rows (whole-row repeats beyond the first among surviving rows)
    and duplicate_keys (the same on ``key`` alone; NULL without a key)."""
    cols = df.columns
    grouped = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__missing", missing_count(df, tested))
               .withColumn("__kept", F.col("__missing") == 0))
    n = F.col("__n")
    kept = F.col("__kept")
    if key:
        keyed = F.struct(*[F.col(k) for k in key])
        distinct_keys = F.count_distinct(F.when(kept, F.struct(F.lit(1).alias("__k"), keyed)))
    aggs = [
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(n * F.col("__missing")), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum(F.when(~kept, n)), F.lit(0)).cast("bigint").alias("rows_dropped"),
        F.coalesce(F.sum(F.when(kept, n)), F.lit(0)).cast("bigint").alias("rows_out"),
        F.coalesce(F.sum(F.when(kept, n - 1)), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ]
    if key:
        aggs.append(distinct_keys.alias("__distinct_keys"))
    stats = grouped.agg(*aggs)
    if key:
        dup_keys = (F.col("rows_out") - F.col("__distinct_keys")).cast("bigint")
    else:
        dup_keys = F.lit(None).cast("bigint")
    return stats.select("rows_in", "null_cells", "rows_dropped", "rows_out", "duplicate_rows",
                        dup_keys.alias("duplicate_keys"))
