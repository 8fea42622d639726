"""Latest version per key.

Landed feeds deliver several versions of one entity (revisions, re-deliveries,
re-fetches).  ``latest_per_key`` keeps, per key, the row with the greatest
version column.  It is an aggregation of ``max(struct(version, ...))``: each
task first reduces its own rows per key (map-side partial aggregation), so a
key with a huge number of deliveries never lands whole in one task, and only
one row per key and task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicbeat.operators import joins
from civicbeat.sources.storage import stage


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the columns of the row with the greatest ``version``.

    Rows tying on the greatest version must be copies (the feeds promise it);
    the struct comparison then still picks one deterministically.  Output
    columns are ``keys``, then ``columns`` in the given order (``version`` is
    included wherever it appears in ``columns``).
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    carried = [c for c in columns if c != version]
    packed = F.struct(F.col(version).alias("__v"), *[F.col(c) for c in carried])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    out = [F.col(k) for k in keys]
    for c in columns:
        out.append(F.col("__latest.__v").alias(c) if c == version else F.col(f"__latest.{c}").alias(c))
    return picked.select(*out)


def latest_of_repeated(df: DataFrame, key: str, version: str, columns: Sequence[str]) -> DataFrame:
    """``latest_per_key`` for feeds that deliver most keys once.

    Keys delivered more than once are found first, which shuffles nothing but
    keys.  Only their rows are then merged; all others stay where they are.
    If there are too many such keys to broadcast, all rows are merged.
    """
    repeated = stage(df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("n"))
                     .where("n > 1").select("__key"), "repeated_keys")
    if joins.table_bytes(repeated) > joins.BROADCAST_MAX_BYTES:
        return latest_per_key(df, [key], version, columns)
    marked = df.select(*{key: 0, version: 0, **dict.fromkeys(columns)}).join(F.broadcast(repeated), F.col(key) == F.col("__key"), "left")
    again = F.col("__key").isNotNull() | F.col(key).isNull()
    return marked.where(~again).select(key, *columns).unionByName(latest_per_key(marked.where(again), [key], version, columns))


def version_summary(df: DataFrame, keys: Sequence[str], version: str,
                    compared: dict[str, Sequence[str]]) -> DataFrame:
    """Per key: deliveries, distinct versions, first and last version, and
    whether each group of ``compared`` columns differs between the first and
    the last version (NULL against a value counts as a difference)."""
    cols = sorted({c for group in compared.values() for c in group})
    packed = F.struct(F.col(version).alias("__v"), *[F.col(c) for c in cols])
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(version).alias("versions"),
        F.min(packed).alias("__first"),
        F.max(packed).alias("__last"),
    )
    out = [F.col(k) for k in keys] + [
        "deliveries", "versions",
        F.col("__first.__v").alias(f"first_{version}"),
        F.col("__last.__v").alias(f"last_{version}"),
    ]
    for name, group in compared.items():
        same = F.lit(True)
        for c in group:
            same = same & F.col(f"__first.{c}").eqNullSafe(F.col(f"__last.{c}"))
        out.append((~same).alias(name))
    return agg.select(*out)


def version_history(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Every distinct version of each key with the time it was valid.

    Adds ``version_no`` (from 1, by ascending ``version``), ``valid_to`` (the
    next version's ``version``, NULL for the latest) and ``is_current``.
    Copies of one version collapse.  Both window steps share one shuffle and
    one sort.
    """
    in_order = Window.partitionBy(*keys).orderBy(version)
    previous = F.lag(version).over(in_order)
    distinct = df.withColumn("__copy", previous.eqNullSafe(F.col(version))).where(~F.col("__copy")).drop("__copy")
    return (distinct
            .withColumn("version_no", F.row_number().over(in_order).cast("bigint"))
            .withColumn("valid_to", F.lead(version).over(in_order))
            .withColumn("is_current", F.col("valid_to").isNull()))
