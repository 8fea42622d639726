"""Periodic runs: stretches of a text in which the same words come round again and again.

A run with period q repeats what stood q words before.  Runs are found by
internal pattern matching: the text is cut into blocks of 2, 4, 8, ... words,
and every block asks where it occurs again in the window behind it.  All its
occurrences stand together in the suffix array, and a wavelet tree over that
array finds those in the window without looking at the others.  The distances
are candidate periods; each is extended to both sides as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from civicbeat.llm.suffixes import Suffixes, word_batches

LEAST = 12  # words of a run


class WaveletTree:
    """Whole numbers from 0 on, sorted bit by bit, so that any range of them can be asked for its values in order."""

    def __init__(self, values: np.ndarray):
        self.zeros, self.bits = [], int(values.max(initial=1)).bit_length()
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]).astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in ``start`` to ``end`` are smaller than ``limit``."""
        count, all_ = np.zeros(len(start), np.int64), limit >> self.bits > 0
        size = end - start
        for level, zeros in enumerate(self.zeros):
            one = (limit >> (self.bits - 1 - level) & 1).astype(bool)
            a, b = zeros[start], zeros[end]
            count += np.where(one, b - a, 0)
            start, end = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + end - b, b)
        return np.where(all_, size, count)

    def nth(self, start: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value that has ``n`` smaller ones in ``start`` to ``end``."""
        value = np.zeros(len(start), np.int64)
        for zeros in self.zeros:
            a, b = zeros[start], zeros[end]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            start, end = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + end - b, b)
            value = value * 2 + one
        return value


def periods_of(width: int, least: int) -> tuple[int, int]:
    """Smallest and largest period that blocks of ``width`` words answer for.

    A run of period q has at least ``room = max(least - q, q)`` words before
    its last period.  From 2 * width - 1 words on, they hold a whole block,
    which then occurs again q words later.  The widest such block is asked.
    """
    q = np.arange(1, max(4 * width, least))
    room = np.maximum(least - q, q)
    own = q[(room >= 2 * width - 1) & (room < 4 * width - 1)]
    return (int(own.min()), int(own.max())) if len(own) else (1, 0)


def runs(words: Suffixes, least: int = LEAST) -> np.ndarray:
    """Start, end and smallest period of every maximal run of ``least`` words and two periods or more, by start and period."""
    n, tree = len(words.order), None
    found = np.empty((0, 3), np.int64)
    for k, rank in enumerate(words.ranks):
        low, high = periods_of(1 << k, least)
        block = np.arange(0, n, 1 << k)
        first = rank[block].astype(np.int64)
        size = np.bincount(rank, minlength=n)[first]
        asks = size > 1
        if low > high or not asks.any():
            continue
        block, first, last = block[asks], first[asks], (first + size)[asks]
        # Inside a known run of a short period, occurrences only tell of that run again.
        known = found[found[:, 2] <= 1 << k]
        reach = np.concatenate([[0], np.maximum.accumulate(known[:, 1])])[np.searchsorted(known[:, 0], block, "right")]
        since = np.maximum(block + low, np.where(reach >= block + (1 << k), reach - (1 << k) + 1, 0))
        tree = tree or WaveletTree(words.order)
        skip = tree.below(first, last, since)
        hits = np.maximum(tree.below(first, last, block + high + 1) - skip, 0)
        at = np.repeat(np.arange(len(block)), hits)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(hits) - hits, hits) + skip[at]
        again, block = tree.nth(first[at], last[at], nth), block[at]
        start, end = block - words.behind(block, again), again + words.ahead(block, again)
        period = again - block
        good = end - start >= np.maximum(least, 2 * period)
        rows = np.concatenate([found, np.stack([start, end, period], 1)[good]])
        # Multiples of a period have the same run.
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        found = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(1)])[:len(rows)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(documents: DataFrame, least: int = LEAST, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, each whole text's runs, and the text with one period of every run left.

    ``runs`` lists start, length and period in words, by start and period.
    ``collapsed`` joins the words that stay by single spaces; a word goes if
    any run holds it after that run's first period.  Null and empty texts have
    no runs and collapse to an empty text.  Memory grows with the longest text.
    """
    schema = documents.select(*keep).schema.add(
        "runs", DataType.fromDDL("array<struct<start:bigint,length:bigint,period:bigint>>")).add("collapsed", "string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, texts in word_batches(batches):
            words = Suffixes(texts)
            start, end, period = runs(words, least).T
            owner = np.searchsorted(words.ends, start, "right")
            cover = np.zeros(len(words.order) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, end, -1)
            stays = (np.cumsum(cover) == 0).tolist() if len(start) else []
            repeats = np.bincount(owner, minlength=len(texts))
            collapsed = [" ".join(compress(t, stays[a:a + len(t)]) if n else t)
                         for t, a, n in zip(texts, words.starts.tolist(), repeats.tolist())]
            fields = [pa.array(x) for x in (start - words.starts[owner], end - start, period)]
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(repeats)]), pa.int32()),
                pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), lists, pa.array(collapsed, pa.string())], schema.names)

    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(find, schema)


def document_runs(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest one, and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(documents).select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.before")).alias("start"), F.col("best.length"), (-F.col("best.short")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.short")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
