"""Near-duplicate vectors by E8 lattice hashing.

Random projections take a unit vector to eight dimensions, several times.
The nearest point of the E8 lattice, the densest packing there, is its
bucket; the lattice cells that are next nearest are probed too.  Vectors that
share a bucket are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.llm.linking import linked, with_copies
from civicbeat.sources.storage import stage

TILE = 1_024  # vectors in a block: buckets up to this size are sent to one task once, not in copies
_SMALL = 32  # tiles up to this size are compared together
_ROUNDING = 1e-9  # far more than products of unit vectors differ by when they are summed in another order


def neighbours() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    whole = np.zeros((112, 8))
    for row, ((i, j), signs) in zip(whole, product(combinations(range(8), 2), product((1, -1), repeat=2))):
        row[[i, j]] = signs
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(np.sign(s)) == 1])
    return np.concatenate([whole, halves])


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: whole numbers with an even sum, or all of them shifted by a half."""
    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(y - near)[odd].argmax(1)
        near[odd, worst] += np.where(y[odd, worst] >= near[odd, worst], 1, -1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


def lattice_keys(unit: np.ndarray, tables: int, probes: int, scale: float, seed: int) -> np.ndarray:
    """Buckets of unit vectors, ``probes`` for each table; the table's number leads each key."""
    random, near, keys = np.random.default_rng([seed, unit.shape[1]]), neighbours(), []
    mix = random.integers(1, 1 << 62, 8) | 1
    for table in range(tables):
        x = unit @ random.normal(0, scale, (unit.shape[1], 8))
        home = nearest_point(x)
        others = near[np.argsort((home - x) @ near.T, axis=1, kind="stable")[:, :probes - 1]]
        cells = np.concatenate([home[:, None], home[:, None] + others], 1)
        codes = (np.rint(cells * 2).astype(np.int64) * mix).sum(2).view(np.uint64)
        codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        keys.append((table << 56) + (codes >> np.uint64(8)).astype(np.int64))
    return np.concatenate(keys, 1)


def link_vectors(vectors: DataFrame, id_col: str, vector_col: str, cosine: float = 0.95, tables: int = 8,
                 probes: int = 5, scale: float = 1.0, seed: int = 0) -> DataFrame:
    """Each vector's ``n_links`` (others with at least this cosine) and ``component``.

    With the default hash a pair at cosine 0.95 is missed about once in ten
    thousand times, closer pairs far less.  A larger ``scale`` with more
    ``tables`` suits larger collections.  Vectors that are null, zero, or hold
    null or non-finite components link with nothing; only vectors of equal
    length are compared.  Rows that share an id count as one vector.
    """
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = stage(vectors.select(F.col(id_col), F.col(vector_col).cast("array<double>").alias("vector")).withColumns(
        {f"h{i}": F.when(usable, F.xxhash64(F.lit(i), "vector")) for i in (1, 2)}), "vectors")
    first = rows.where("h1 is not null").groupBy("h1", "h2").agg(
        F.min(id_col).alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 2_000) for b in batches for i in range(0, b.num_rows, 2_000)):
            lengths = part["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = part.take(pa.array(np.flatnonzero(lengths == length)))
                x = own["vector"].flatten().to_numpy().reshape(-1, length)
                x = x / np.abs(x).max(1, keepdims=True)
                unit = x / np.sqrt((x * x).sum(1, keepdims=True))
                keys = lattice_keys(unit, tables, probes, scale, seed)
                yield pa.RecordBatch.from_arrays(
                    [own["id"], own["weight"], pa.array(list(keys)), pa.array(list(unit))], ["id", "weight", "keys", "unit"])

    hashed = stage(first.select("id", "weight", "vector").mapInArrow(
        hash_rows, "id bigint, weight bigint, keys array<bigint>, unit array<double>"), "hashed")

    def similar(table: pa.Table, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Small tiles are compared together: their pairs are rows at distance 1, 2, ...  Large ones are multiplied as matrices."""
        column = table["unit"].combine_chunks()
        lengths = column.value_lengths().to_numpy()
        x = np.zeros((len(lengths), lengths.max()))
        x[np.arange(x.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
        sizes = np.diff(np.append(starts, len(x)))
        ends = np.repeat(starts + sizes, sizes)
        p, pairs = np.flatnonzero(np.repeat(sizes <= _SMALL, sizes)), [(np.empty(0, int), np.empty(0, int))]
        for apart in range(1, _SMALL):
            p = p[p + apart < ends[p]]
            if not len(p):
                break
            near = np.einsum("ij,ij->i", x[p], x[p + apart]) >= cosine
            pairs.append((p[near], p[near] + apart))
        for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
            for first in range(start, start + size, 256):
                products = x[first:min(first + 256, start + size)] @ x[first:start + size].T
                a, b = np.nonzero(np.triu(products >= cosine - _ROUNDING, 1))
                near = products[a, b] >= cosine + _ROUNDING
                close = np.flatnonzero(~near)
                near[close] = np.einsum("ij,ij->i", x[first + a[close]], x[first + b[close]]) >= cosine
                pairs.append((first + a[near], first + b[near]))
        p, q = (np.concatenate(side) for side in zip(*pairs))
        same = lengths[p] == lengths[q]
        return p[same], q[same]

    found = linked(hashed.drop("unit"), hashed.select("id", "unit"), similar, probes, 4_096, TILE)
    return with_copies(rows.drop("vector"), ["h1", "h2"], found, id_col).drop("h1", "h2")


def embedding_links(embeddings: DataFrame) -> DataFrame:
    """Per embedding: direct links at cosine 0.95, its group's smallest id, and whether it is the one to keep."""
    return link_vectors(embeddings, "vec_id", "embedding").select(
        "vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))
