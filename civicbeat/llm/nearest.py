"""Exact top-k search by inner product, joined over Voronoi cells.

Pivots divide the data into cells.  A summary of each cell, its largest and
smallest distance from the pivot, bounds the scores that a query can find
there.  A query goes only to cells whose bound reaches the score that k
vectors are sure to have, and cells are solved on their own, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicbeat.sources.storage import stage

BLOCK = 20_000  # vectors that a task holds at once


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists of a column as rows, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles hold them while they stay below 2**53."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * data.shape[1]
    if most < 2 ** 53:
        return (queries.astype(float) @ data.T.astype(float)).astype(np.int64)
    return queries @ data.T


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's k highest scores among ``data`` but for its own id, ties to smaller ids; ``ids`` must ascend."""
    found = scores(queries, data)
    own = query_ids[:, None] == ids
    found[own] = np.iinfo(np.int64).min
    least = np.partition(found, -k, axis=1)[:, -k] if found.shape[1] > k else found.min(1, initial=np.iinfo(np.int64).max)
    row, col = np.nonzero((found >= least[:, None]) & ~own)
    order = np.lexsort((col, -found[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, col = row[place < k], col[place < k]
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[row]), pa.array(ids[col]), pa.array(found[row, col])], ["query_id", "id", "score"])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, cells: int = 64) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the k best partners of each query among all others.

    ``vectors`` has ``id`` and ``vector``, whole numbers; ``is_query`` picks
    the queries among its rows.  Null vectors take no part, shorter vectors
    are filled up with zeros, and rows with the query's id are not its
    partners.  With fewer than k partners a query gets them all.
    """
    rows = vectors.where("vector is not null and id is not null").select("id", "vector", is_query.alias("is_query"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(cells).select("vector").toArrow()
    pivots = matrix(chosen["vector"], width).astype(float)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = (pivots ** 2).sum(1)
        for part in (b.slice(i, 2_000) for b in batches for i in range(0, b.num_rows, 2_000)):
            x = matrix(part["vector"], width).astype(float)
            away = np.maximum((x ** 2).sum(1)[:, None] + squares - 2 * x @ pivots.T, 0)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(cell.astype(np.int32)), pa.array(np.sqrt(away[np.arange(len(x)), cell]))],
                [*part.schema.names, "cell", "away"])

    placed = stage(rows.mapInArrow(place, "id bigint, vector array<bigint>, is_query boolean, cell int, away double"), "placed")
    summary = placed.groupBy("cell").agg(F.count("*"), F.max("away"), F.min("away")).orderBy("cell").collect()
    cell, count, far, near = (np.array(x) for x in zip(*summary)) if summary else (np.empty(0, int),) * 4
    blocks = -(-count // BLOCK)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for every block of every cell that may hold one of the query's best."""
        for part in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            x = matrix(part["vector"], width).astype(float)
            at_pivot, length = x @ pivots[cell].T, np.sqrt((x ** 2).sum(1))[:, None]
            slack = 1e-9 * (1 + np.abs(at_pivot) + length * (1 + far))
            # Each cell's nearest vector has this score at least; one of them may be the query itself.
            sure = np.sort(at_pivot - length * near - slack, axis=1)
            least = sure[:, -k - 1] if len(cell) > k else np.full(len(x), -np.inf)
            row, to = np.nonzero(at_pivot + length * far + slack >= least[:, None])
            row, to = np.repeat(row, blocks[to]), np.repeat(to, blocks[to])
            block = np.arange(len(row)) - np.searchsorted(row * len(cell) + to, row * len(cell) + to)
            sent = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [sent["id"], sent["vector"], pa.array(cell[to].astype(np.int32)), pa.array(block.astype(np.int32)),
                 pa.array(np.ones(len(row), bool))], ["id", "vector", "cell", "block", "asks"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block, its data first: they are kept, and queries are answered as they pass."""
        now, kept, ids, data = None, [], None, None
        for batch in batches:
            keys = [batch[c].to_numpy(zero_copy_only=False) for c in ("cell", "block", "asks")]
            cuts = np.flatnonzero(np.any([x[1:] != x[:-1] for x in keys], axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                if now != (keys[0][start], keys[1][start]):
                    now, kept, data = (keys[0][start], keys[1][start]), [], None
                if not keys[2][start]:
                    kept.append((part["id"].to_numpy(), matrix(part["vector"], width)))
                    continue
                if data is None and kept:
                    ids, data = (np.concatenate(x) for x in zip(*kept))
                    order = np.argsort(ids, kind="stable")
                    ids, data = ids[order], data[order]
                for i in range(0, part.num_rows if kept else 0, 200):
                    asked = part.slice(i, 200)
                    yield best(asked["id"].to_numpy(), matrix(asked["vector"], width), ids, data, k)

    by_cell = F.element_at(F.lit([int(x) for x in np.bincount(cell, blocks, len(pivots))] or [1]), F.col("cell") + 1)
    dealt = placed.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), by_cell).cast("int").alias("block"),
                          F.lit(False).alias("asks"))
    asked = placed.where("is_query").select("id", "vector").mapInArrow(
        send, "id bigint, vector array<bigint>, cell int, block int, asks boolean")
    local = dealt.union(asked).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks").mapInArrow(
        solve, "query_id bigint, id bigint, score bigint")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return local.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def embedding_neighbours(embeddings: DataFrame) -> DataFrame:
    """The five best partners, by inner product in steps of 1/256, of every embedding whose id is divisible by 50."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint"))
    vectors = embeddings.select(F.col("vec_id").alias("id"), F.when(usable, steps).alias("vector"))
    return top_inner_products(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
