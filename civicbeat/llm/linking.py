"""Links between similar items that share a bucket of a locality-sensitive hash.

Items of a bucket are compared in tiles: a bucket of many items is dealt into
blocks, and each tile holds one pair of blocks, so no task ever holds a whole
bucket.  Pairs are not written out.  A tile adds up each item's links and
names one item of every group it finds linked, which is all that counts and
connected components need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.operators.components import components
from civicbeat.sources.storage import stage

TILE = 256  # items in a block

#: Gets a table of rows and the row numbers at which its tiles start; returns the rows of similar pairs.
FindPairs = Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]


def tiles(buckets: DataFrame, tile: int = TILE) -> DataFrame:
    """The tiles that each item (``id``) of ``buckets`` (``bucket``, ``id``) is compared in.

    An item of a bucket with ``n`` items is copied about ``n / tile`` times.
    A bucket with one item has none.  Of buckets with the same items, which
    very similar items fill again and again, only the smallest is used.
    """
    sizes = buckets.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("s"),
        F.sum(F.xxhash64(F.lit(1), "id").cast("decimal(38,0)")).alias("t")).where("n > 1")
    used = sizes.groupBy("n", "s", "t").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.expr(f"cast((n + {tile - 1}) div {tile} as int)").alias("blocks"))
    block = F.pmod(F.xxhash64(F.lit(2), "id"), F.col("blocks")).cast("int")
    return (
        buckets.join(used, "bucket").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")
    )


def first_shared(keys: np.ndarray, p: np.ndarray, q: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether ``bucket`` is the smallest that rows ``p`` and ``q`` share, so that each pair counts once.

    ``keys`` are the buckets of each row by table and probe; tables only share buckets with themselves.
    """
    out, most = np.empty(len(p), bool), np.iinfo(np.int64).max
    for i in range(0, len(p), 20_000):
        a, b = keys[p[i:i + 20_000], :, :, None], keys[q[i:i + 20_000], :, None, :]
        out[i:i + 20_000] = np.where(a == b, a, most).min((1, 2, 3)) == bucket[p[i:i + 20_000]]
    return out


def linked(items: DataFrame, payload: DataFrame, find_pairs: FindPairs, probes: int = 1,
           rows_at_once: int = 8_192, tile: int = TILE) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of all ``items`` that are linked to another one.

    ``items`` has ``id``, ``weight`` (how many equal items it stands for) and
    ``keys``, its buckets: ``probes`` of them for each table of the hash, a
    later table's larger than an earlier one's.  ``payload`` has, by ``id``,
    the columns that ``find_pairs`` compares, about ``rows_at_once`` rows in
    one call.  ``tile`` is the number of items in a block.
    """
    buckets = items.select("id", F.explode(F.array_distinct("keys")).alias("bucket"))
    members = tiles(buckets, tile).join(items, "id").hint("shuffle_hash")
    columns = [c for c in payload.columns if c != "id"]
    order = ["bucket", "low", "high", "id"]
    rows = payload.join(members, "id").repartition("bucket", "low", "high").sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def work(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            ids, weight = table["id"].to_numpy(), table["weight"].to_numpy()
            bucket, block = table["bucket"].to_numpy(), table["block"].to_numpy()
            mixed = table["low"].to_numpy() != table["high"].to_numpy()
            keys = np.array(table["keys"].to_pylist(), np.int64).reshape(len(ids), -1, probes)
            p, q = find_pairs(table, starts)
            keep = (ids[p] != ids[q]) & ~(mixed[p] & (block[p] == block[q]))
            p, q = p[keep], q[keep]
            keep = first_shared(keys, p, q, bucket)
            p, q = p[keep], q[keep]
            links = np.bincount(p, weight[q], len(ids)) + np.bincount(q, weight[p], len(ids))
            leader, before = np.arange(len(ids)), None
            while before is None or (leader != before).any():
                before = leader.copy()
                low = np.minimum(leader[p], leader[q])
                np.minimum.at(leader, p, low)
                np.minimum.at(leader, q, low)
                leader = leader[leader]
            some = links > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[leader][some])],
                ["id", "n_links", "leader"])

        def whole(last: bool) -> Iterator[pa.RecordBatch]:
            """Work on the tiles that are complete; the last one may go on in the next batch."""
            nonlocal waiting
            table = pa.Table.from_batches(waiting).combine_chunks()
            at = [table[c].to_numpy() for c in order]
            new = np.concatenate([[True], np.any([x[1:] != x[:-1] for x in at[:3]], axis=0)])
            # A row that is repeated in the payload is the same item.
            fresh = new | np.concatenate([[True], at[3][1:] != at[3][:-1]])
            starts = np.flatnonzero(new)
            end = table.num_rows if last else starts[-1]
            waiting = [] if last else table.slice(end).to_batches()
            use = np.flatnonzero(fresh[:end])
            if len(use):
                yield work(table.take(use), np.flatnonzero(new[use]))

        size = 0
        for batch in batches:
            for part in (batch.slice(i, rows_at_once) for i in range(0, batch.num_rows, rows_at_once)):
                waiting.append(part)
                size += part.num_rows
                if size >= rows_at_once:
                    yield from whole(False)
                    size = sum(x.num_rows for x in waiting)
        if waiting:
            yield from whole(True)

    found = stage(rows.select(*order, "block", "weight", "keys", *columns).mapInArrow(
        compare, "id bigint, n_links bigint, leader bigint"), "linked")
    groups = components(found.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    return found.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(groups, "id")


def with_copies(rows: DataFrame, same: Sequence[str], found: DataFrame, id_col: str) -> DataFrame:
    """Bring what was ``found`` for the first of each set of equal rows to all of them.

    ``rows`` has ``id_col`` and the columns ``same``, null in rows that take
    no part and are linked with nothing.  Adds ``n_links``, which counts equal
    rows too, and ``component``, the smallest id reachable.
    """
    known = rows.where(F.col(same[0]).isNotNull()).groupBy(*same).agg(
        F.min(id_col).alias("id"), F.count("*").alias("weight")).join(found, "id", "left").select(
        *same, (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    return rows.join(known, list(same), "left").select(
        *rows.columns, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", id_col).alias("component"))
