"""Column profiles: completeness, cardinality, moments, quartiles, size.

Each profile is one aggregation over the input (partial aggregates per task,
one shuffle of per-column partial states), followed by a reshape of the
single wide result row into one row per column.  Exact distinct counts and
quartiles come from one count of all columns' values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicbeat.functions.numbers import round2_half_even
from civicbeat.operators.quantiles import exact_quantiles, value_counts
from civicbeat.sources.storage import stage

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
FLOATING_TYPES = (T.DoubleType, T.FloatType)
_WIDTH_BYTES = {
    "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4,
    "double": 8, "date": 4, "timestamp": 8, "timestamp_ntz": 8,
}
_MIB = 1048576.0


def _value(df: DataFrame, column: str) -> Column:
    """The column with NaN read as NULL."""
    if isinstance(df.schema[column].dataType, FLOATING_TYPES):
        return F.nanvl(F.col(column), F.lit(None).cast("double"))
    return F.col(column)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _reshape(wide: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn per-column aggregate cells ``<field>__<i>`` into one row per column."""
    rows = []
    for i, c in enumerate(columns):
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             *[F.col(f"{f}__{i}").cast(t).alias(f) for f, t in fields.items()]))
    return wide.select(F.inline(F.array(*rows)))


def completeness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: count (all rows), non_null_values, null_values and both percentages."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(_value(df, c)).alias(f"non_null_values__{i}"))
    wide = df.agg(*aggs)
    for i in range(len(columns)):
        wide = wide.withColumn(f"count__{i}", F.col("__rows"))
    long = _reshape(wide, columns, {"count": "bigint", "non_null_values": "bigint"})
    pct = F.try_divide(F.col("non_null_values") * F.lit(100.0), F.col("count"))
    return long.select(
        "column_name", "count", "non_null_values",
        (F.col("count") - F.col("non_null_values")).alias("null_values"),
        pct.alias("pct_of_non_nulls"),
        (F.lit(100.0) - pct).alias("pct_of_nulls"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: exact number of distinct non-NULL (and non-NaN) values."""
    columns = list(columns or df.columns)
    return _distinct(value_counts(df, columns), columns)


def _distinct(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = counts.sparkSession.createDataFrame(list(enumerate(columns)), "col int, column_name string")
    found = counts.groupBy("col").agg(F.count(F.lit(1)).alias("unique_values_count"))
    return names.join(F.broadcast(found), "col", "left").select(
        "column_name", F.coalesce("unique_values_count", F.lit(0).cast("bigint")).alias("unique_values_count"))


def moments(df: DataFrame, columns: Sequence[str] | None = None, rounded: bool = True) -> DataFrame:
    """Per numeric column: n, mean, sample std, min, max over non-NULL, non-NaN values."""
    columns = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(columns):
        v = _value(df, c).cast("double")
        aggs += [F.count(v).alias(f"n__{i}"), F.avg(v).alias(f"mean__{i}"),
                 F.stddev_samp(v).alias(f"std__{i}"), F.min(v).alias(f"min__{i}"),
                 F.max(v).alias(f"max__{i}")]
    wide = df.agg(*aggs)
    long = _reshape(wide, columns, {"n": "bigint", "mean": "double", "std": "double",
                                    "min": "double", "max": "double"})
    r = round2_half_even if rounded else (lambda x: x)
    return long.select("column_name", "n", *[r(F.col(f)).alias(f) for f in ("mean", "std", "min", "max")])


def quartiles(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True,
              accuracy: int = 10000, counts: DataFrame | None = None) -> DataFrame:
    """Per numeric column: p25, p50, p75.

    Exact mode interpolates linearly between order statistics at position
    ``(n - 1) * p`` and rounds to 2 decimals (ties to even), by a distributed
    selection (see ``operators.quantiles``): no task ever holds a whole
    column, and the answer does not depend on the size of the input.  Approximate
    mode returns values that occur in the column with rank error at most
    ``n / accuracy``, unrounded, from a bounded-size sketch per column.
    """
    columns = list(columns or numeric_columns(df))
    if exact:
        long = exact_quantiles(df, columns, counts=counts)
        r = round2_half_even
    else:
        probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        wide = df.agg(*[F.percentile_approx(_value(df, c).cast("double"), probs, accuracy).alias(f"q__{i}")
                        for i, c in enumerate(columns)])
        long = _reshape(wide, columns, {"q": "array<double>"})
        r = (lambda x: x)
    return long.select("column_name", *[r(F.col("q")[k]).alias(name)
                                        for k, name in enumerate(("p25", "p50", "p75"))])


def storage_size(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: type name, logical size in MiB and its share of the total.

    Strings count the UTF-8 bytes of their non-NULL values; other types their
    fixed width times all rows, NULLs included.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    types = {}
    for i, c in enumerate(columns):
        dt = df.schema[c].dataType
        types[c] = dt.simpleString()
        if isinstance(dt, (T.StringType, T.BinaryType)):
            aggs.append(F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"bytes__{i}"))
        else:
            aggs.append(F.lit(_WIDTH_BYTES.get(types[c], 8)).cast("bigint").alias(f"width__{i}"))
    wide = df.agg(*aggs)
    for i, c in enumerate(columns):
        if f"width__{i}" in wide.columns:
            wide = wide.withColumn(f"bytes__{i}", F.col(f"width__{i}") * F.col("__rows"))
    long = _reshape(wide, columns, {"bytes": "bigint"})
    type_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    mib = F.col("bytes") / F.lit(_MIB)
    total = F.sum(mib).over(Window.partitionBy(F.lit(0)))
    return long.select(
        "column_name", type_map[F.col("column_name")].alias("col_data_type"),
        mib.alias("col_memory"), F.try_divide(mib, total) * F.lit(100.0),
    ).toDF("column_name", "col_data_type", "col_memory", "pct_of_total_memory")


PROFILE_COLUMNS = [
    "column_name", "col_data_type", "col_memory", "pct_of_total_memory", "non_null_values",
    "pct_of_non_nulls", "null_values", "pct_of_nulls", "unique_values_count", "count", "mean",
    "std", "min", "p25", "p50", "p75", "max",
]


def profile_table(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """The 17-field column profile: size, completeness, cardinality and, for
    numeric columns only, rounded mean, std, min, quartiles and max.

    One pass computes sizes, counts and moments of every column, another
    counts the values, from which distinct counts and quartiles are taken.
    """
    asked = list(columns or df.columns)
    numeric = [c for c in asked if isinstance(df.schema[c].dataType, NUMERIC_TYPES)]
    columns = numeric + [c for c in asked if c not in numeric]  # so that numbers come first in the value counts
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        dt = df.schema[c].dataType
        v = _value(df, c)
        aggs.append(F.count(v).alias(f"non_null_values__{i}"))
        if isinstance(dt, (T.StringType, T.BinaryType)):
            aggs.append(F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"bytes__{i}"))
        if c in numeric:
            d = v.cast("double")
            aggs += [F.avg(d).alias(f"mean__{i}"), F.stddev_samp(d).alias(f"std__{i}"),
                     F.min(d).alias(f"min__{i}"), F.max(d).alias(f"max__{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        dt = df.schema[c].dataType
        if isinstance(dt, (T.StringType, T.BinaryType)):
            size = F.col(f"bytes__{i}")
        else:
            size = F.lit(_WIDTH_BYTES.get(dt.simpleString(), 8)) * F.col("__rows")
        num = c in numeric
        stat = (lambda name: F.col(f"{name}__{i}")) if num else (lambda name: F.lit(None).cast("double"))
        rows.append(F.struct(
            F.lit(asked.index(c)).alias("__order"), F.lit(c).alias("column_name"), F.lit(dt.simpleString()).alias("col_data_type"),
            (size.cast("double") / F.lit(_MIB)).alias("col_memory"),
            F.col(f"non_null_values__{i}").alias("non_null_values"),
            F.col("__rows").alias("count"),
            round2_half_even(stat("mean")).alias("mean"), round2_half_even(stat("std")).alias("std"),
            round2_half_even(stat("min")).alias("min"),
            round2_half_even(stat("max")).alias("max"),
        ))
    long = wide.select(F.inline(F.array(*rows)))
    counts = stage(value_counts(df, columns), "value_counts")
    distinct = _distinct(counts, columns)
    out = long.join(distinct, "column_name")
    if numeric:
        out = out.join(quartiles(df, numeric, exact=exact, counts=counts.where(F.col("v").isNotNull() & (F.col("col") < len(numeric)))),
                       "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(f) for f in ("p25", "p50", "p75")])
    total = F.sum("col_memory").over(Window.partitionBy(F.lit(0)))
    pct = F.try_divide(F.col("non_null_values") * F.lit(100.0), F.col("count"))
    return out.select(
        "__order", "column_name", "col_data_type", "col_memory",
        (F.try_divide(F.col("col_memory"), total) * F.lit(100.0)).alias("pct_of_total_memory"),
        "non_null_values", pct.alias("pct_of_non_nulls"),
        (F.col("count") - F.col("non_null_values")).alias("null_values"),
        (F.lit(100.0) - pct).alias("pct_of_nulls"),
        "unique_values_count", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
    ).orderBy("__order").drop("__order")


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per column: approximate distinct non-NULL count (HyperLogLog++) and exact row count.

    Values of all columns are stacked as (column, 64-bit hash of the value)
    and sketched by one grouped aggregate, so the plan holds a single sketch
    whatever the number of columns (a sketch at 1% error has over a thousand
    buffer fields; one per column would bloat the generated code).
    """
    columns = list(columns or df.columns)
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("col"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for i, c in enumerate(columns)])))
    sketched = stacked.groupBy("col").agg(
        F.approx_count_distinct("h", rsd).alias("approx_distinct"),
        F.count(F.lit(1)).alias("row_count"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "col int, column_name string")
    return names.join(F.broadcast(sketched), "col", "left").orderBy("col").select(
        "column_name",
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
