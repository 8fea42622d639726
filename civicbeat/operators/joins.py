"""Dimension lookups that stay balanced when a few keys hold many rows.

A fact row gets its dimension id by an equi-join on the natural key
(NULL-safe).  With a shuffle join, every row of one key goes to one task, so
a key holding a third of the rows would make one task do a third of the
work.  ``lookup_id`` therefore splits the keys: the heavy ones, those above a
share of all rows, are matched by broadcasting their few dimension rows to
every task where the fact rows already are; the rest go through the general
join, which the planner sizes at run time.

Heavy keys are found from per-key row counts, which the dimension build
computes anyway.  With a share ``s`` there are fewer than ``1 / s`` of them,
so the broadcast side has a proven size bound.  A dimension whose measured
values take at most ``BROADCAST_MAX_BYTES`` is broadcast whole instead, which
needs no split at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 0.001
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
SPREAD_ROWS = 100  # keys with fewer rows are never split
_VALUE_BYTES = 8


def _match(left: DataFrame, right: DataFrame, columns: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = term if cond is None else cond & term
    return cond


def _renamed(df: DataFrame, columns: Sequence[str], prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, *[F.col(c).alias(f"{prefix}{c}") for c in columns])


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: strings by their length, everything else by its slot."""
    out = F.lit(_VALUE_BYTES * len(df.columns)).cast("bigint")
    for name, kind in df.dtypes:
        if kind == "string":
            out = out + F.coalesce(F.octet_length(name), F.lit(0))
    return out


def table_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df``, the measure that decides on broadcasting it."""
    return int(df.agg(F.sum(_row_bytes(df)).alias("bytes")).first()["bytes"] or 0)


def key_totals(counts: DataFrame, count_col: str) -> tuple[int, int]:
    """Bytes of the distinct keys and number of rows behind them, in one pass."""
    r = counts.agg(F.sum(_row_bytes(counts)).alias("bytes"), F.sum(count_col).alias("rows")).first()
    return int(r["bytes"] or 0), int(r["rows"] or 0)


def heavy_keys(counts: DataFrame, columns: Sequence[str], count_col: str, total_rows: int,
               share: float = HEAVY_SHARE) -> DataFrame:
    """Keys whose row count exceeds ``share`` of all rows (fewer than ``1 / share``)."""
    return counts.where(F.col(count_col) > F.lit(total_rows * share)).select(*columns)


def ids_of(keys: DataFrame, dim: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """The ``id_col`` values of ``dim`` for a bounded set of key tuples (broadcast)."""
    prefix = "__d_"
    k = _renamed(keys, columns, prefix)
    return dim.join(F.broadcast(k), _match(dim, k, columns, prefix), "left_semi").select(id_col)


def _digests(columns: Sequence[str]) -> dict[str, Column]:
    """128 bits that tell key tuples apart, in two columns; NULL equals NULL and nothing else."""
    values = [v for c in columns for v in (F.col(c).isNull(), F.col(c))]
    return {f"__digest_{i}": F.xxhash64(F.lit(i), *values) for i in range(2)}


def _shuffled_lookup(rows: DataFrame, dim: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """The general join.  It matches digests, so key columns that nobody reads later are not shuffled."""
    keys = _digests(columns)
    found = dim.select(id_col, *[k.alias(name) for name, k in keys.items()])
    return rows.withColumns(keys).join(found, list(keys)).select(*rows.columns, id_col)


def lookup_id(rows: DataFrame, dim: DataFrame, columns: Sequence[str], id_col: str,
              heavy: DataFrame | None = None, dim_bytes: int | None = None) -> DataFrame:
    """``rows`` plus the ``id_col`` of their key in ``dim`` (inner, NULL-safe).

    ``dim_bytes``: the dimension's measured size; up to ``BROADCAST_MAX_BYTES``
    the whole dimension is broadcast.  ``heavy``: key tuples holding a large
    share of ``rows`` (bounded in number); beyond the broadcast size their
    rows are matched by broadcast and only the others are shuffled.
    """
    prefix = "__d_"
    if dim_bytes is not None and dim_bytes <= BROADCAST_MAX_BYTES:
        d = F.broadcast(_renamed(dim, columns, prefix, [id_col]))
        return rows.join(d, _match(rows, d, columns, prefix), "inner").drop(*[f"{prefix}{c}" for c in columns])
    if heavy is None:
        return _shuffled_lookup(rows, dim, columns, id_col)
    hk = _renamed(heavy, columns, prefix)
    heavy_dim = dim.join(F.broadcast(hk), _match(dim, hk, columns, prefix), "left_semi")
    hd = _renamed(heavy_dim, columns, prefix, [id_col])
    hot = rows.join(F.broadcast(hd), _match(rows, hd, columns, prefix), "inner")
    cold_rows = rows.join(F.broadcast(hk), _match(rows, hk, columns, prefix), "left_anti")
    cold = _shuffled_lookup(cold_rows, dim, columns, id_col)
    return hot.drop(*[f"{prefix}{c}" for c in columns]).unionByName(cold)


def measured_lookup(rows: DataFrame, dim: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """``lookup_id`` for rows whose keys were not counted before: measures
    ``dim`` and, if it is too large to broadcast, finds the heavy keys of ``rows``."""
    size = table_bytes(dim)
    heavy = None
    if size > BROADCAST_MAX_BYTES:
        counts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
        heavy = heavy_keys(counts, columns, "__rows", rows.count())
    return lookup_id(rows, dim, columns, id_col, heavy, size)


def spread_join(rows: DataFrame, matches: DataFrame, on: Sequence[str], counts: DataFrame, count_col: str,
                total_rows: int, share: float = HEAVY_SHARE) -> DataFrame:
    """Inner join of ``rows`` and ``matches`` on ``on`` that deals the rows of heavy keys over several tasks.

    ``counts`` and ``matches`` say in ``count_col`` how many of the
    ``total_rows`` rows hold a key; ``counts`` has one row per key.  A key
    above ``share`` of all rows is split into parts of at most about that
    size, and its matches are copied once per part.  The split keys, fewer
    than ``1 / share``, are broadcast; the copies add up to ``2 / share`` at
    most for each match of a key.  ``count_col`` is not in the result.
    """
    limit = float(max(total_rows * share, SPREAD_ROWS))
    parts = F.greatest(F.ceil(F.col(count_col) / F.lit(limit)), F.lit(1)).cast("int")
    heavy = counts.where(F.col(count_col) > limit).select(*on, parts.alias("__parts"))
    part = F.when(F.col("__parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), "__parts")).cast("int")
    dealt = rows.join(F.broadcast(heavy), list(on), "left").select(*rows.columns, part.alias("__part"))
    copied = matches.withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop(count_col)
    return dealt.join(copied, [*on, "__part"]).drop("__part")


def join_attributes(rows: DataFrame, dim: DataFrame, key: str, heavy_ids: DataFrame | None = None,
                    dim_bytes: int | None = None) -> DataFrame:
    """``rows`` inner-joined to ``dim`` on the surrogate ``key``, bringing the
    dimension's attributes; the same size and heavy-key rules as ``lookup_id``."""
    if dim_bytes is not None and dim_bytes <= BROADCAST_MAX_BYTES:
        return rows.join(F.broadcast(dim), key)
    if heavy_ids is None:
        return rows.join(dim, key)
    ids = heavy_ids.select(key)
    heavy_dim = dim.join(F.broadcast(ids), key, "left_semi")
    hot = rows.join(F.broadcast(heavy_dim), key)
    cold = rows.join(F.broadcast(ids), key, "left_anti").join(dim, key)
    return hot.unionByName(cold)
