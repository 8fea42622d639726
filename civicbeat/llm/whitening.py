"""Whitening of vectors: centred, turned to their principal axes, and scaled to unit variance.

The axes come from the triangular factor R of the centred rows, by shifted
CholeskyQR.  A pass over the rows sums up their Gram matrix, whose Cholesky
factor nearly orthogonalises them; two more passes over the rows, solved
through the factors so far, remove what rounding and the shift have left.  The
product of the factors is R, and its singular values and right vectors are
those of the rows.  Only matrices as wide as a vector leave the tasks.

The shift stays as extra rows, a small multiple of the identity.  They turn
no axis, their share is taken off the variances again, and the factors exist
even if the vectors do not span all dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from civicbeat.sources.storage import stage

PASSES = 3
ROWS = 4_000  # vectors that a task holds as doubles at once


@dataclass
class Whitening:
    """Fitted on ``n`` vectors with the exact ``sums``; a row of ``axes`` per component, by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The vectors of ``x`` as rows of whole numbers, some thousand at once."""
    for batch in batches:
        for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            yield part, part["x"].flatten().to_numpy().reshape(-1, width)


def gram(rows: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``q.T @ q`` over all blocks ``q = transform(x)``; every task sends one matrix."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, x in blocks(batches, width):
            q = transform(x)
            total = total + q.T @ q
        if not np.isscalar(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                             ["i", "j", "value"])

    entries = rows.select("x").mapInArrow(add, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).toArrow()
    i, j, value = (c.to_numpy() for c in entries.columns)
    out = np.zeros((j.max() + 1, j.max() + 1))
    out[i, j] = out[j, i] = value
    return out


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverses of upper triangular factors, one after the other, by substitution."""
    for r in factors:
        out = np.empty_like(rows)
        for k in range(len(r)):
            out[:, k] = (rows[:, k] - out[:, :k] @ r[:k, k]) / r[k, k]
        rows = out
    return rows


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit on the rows of ``x``, whole-number vectors of one length without nulls; each row counts.

    Flat axes, whose share of the variance is no more than rounding, are left out, so there may be fewer
    ``components`` than asked for, and none for an empty or constant table.
    """
    totals = vectors.select(F.posexplode("x").alias("k", "v")).groupBy("k").agg(
        F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("k").collect()
    width, sums, n = len(totals), [int(r["s"]) for r in totals], totals[0]["n"] if totals else 0
    mean = np.array([s / n for s in sums])
    first = gram(vectors, width, lambda x: x - mean) if n else np.zeros((0, 0))
    spread = float(np.trace(first))
    if not spread > 0:
        return Whitening(n, sums, np.zeros((0, width)), np.zeros(0), np.zeros(0))
    shift = 100 * width * np.finfo(float).eps * spread  # above the rounding of the sums
    ridge = np.sqrt(shift) * np.eye(width)
    factors = [np.linalg.cholesky(first + shift * np.eye(width)).T]
    for _ in range(PASSES - 1):
        rest = solved(ridge, factors)
        q = gram(vectors, width, lambda x: solved(x - mean, factors)) + rest.T @ rest
        factors = [*factors, np.linalg.cholesky(q).T]
    r = np.linalg.multi_dot(factors[::-1])
    _, singular, axes = np.linalg.svd(r)
    variances = (singular ** 2 - shift) / n
    use = np.flatnonzero(variances > shift / n)[:components]
    return Whitening(n, sums, axes[use], variances[use], variances[use] * n / spread)


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """Largest entry by which the covariance of the whitened fit rows differs from the identity; null without components."""
    if not len(model.axes):
        return None
    mean, scaled = np.array([s / model.n for s in model.sums]), (model.axes / np.sqrt(model.variances)[:, None]).T
    found = gram(vectors, len(model.sums), lambda x: (x - mean) @ scaled) / model.n
    return float(np.abs(found - np.eye(len(found))).max())


def deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Exact squared distance of ``n * x`` from ``sums``, as Python integers where 64 bits may not hold it."""
    most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    away = n * x.astype(np.int64 if most ** 2 * len(sums) < 2 ** 63 else object) - np.array(
        sums, np.int64 if most ** 2 * len(sums) < 2 ** 63 else object)
    return (away * away).sum(1)


def whiten(vectors: DataFrame, model: Whitening, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, ``deviation`` (decimal) and ``whitened``, a value per component, for every row of ``x``."""
    mean, scaled = np.array([s / model.n if model.n else 0 for s in model.sums]), (model.axes / np.sqrt(model.variances)[:, None]).T
    schema = vectors.select(*keep).schema.add("deviation", DecimalType(38, 0)).add("whitened", ArrayType(DoubleType()))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches, len(model.sums)):
            values = (x - mean) @ scaled
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in keep), pa.array(deviations(x, model.n, model.sums).tolist(), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))],
                schema.names)

    return vectors.select(*keep, "x").mapInArrow(project, schema)


def whole_steps(vectors: DataFrame, vector: str, steps: int = 256) -> DataFrame:
    """``vectors`` with ``x``, the components in whole ``steps``, in place of ``vector``.

    Rows go whose vector is null, empty, or holds null or non-finite
    components; so do rows of another length than the commonest (the longest
    of equally common ones).
    """
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("bigint"))
    rows = vectors.where(usable).withColumn("x", x).drop(vector)
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (length["size"] if length else 0))


def whitened_embeddings(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """The first whitened components of every embedding, in steps of 1/256, fitted on the different ones among them.

    Equal embeddings count once in the fit.  With each row come the size of
    the fit, the exact deviation from the mean (null beyond 64 bits), the
    component's share of the variance, and the error left in the whitening.
    """
    rows = stage(whole_steps(embeddings.select("vec_id", "embedding"), "embedding"), "steps")
    fit = stage(rows.select("x").distinct(), "different")
    model = fit_whitening(fit, components)
    error = identity_error(fit, model)
    share = F.lit([float(v) for v in model.explained]).cast("array<double>")
    return whiten(rows, model, ("vec_id",)).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
        F.element_at(share, F.col("k") + 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
