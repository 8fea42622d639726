"""Events that followed others close by in space and time.

The map is cut into squares and the time line into slices, both several times
as large as the radius and the time looked back.  An event asks in its own
square and slice; copies of it are seen in the next ones only if it lies
within reach of their border.  So an event is shuffled about twice, however
many others are near it.  Within a square and slice an event asks every place
near its own how many events that one saw in the time before: two look-ups in
the place's sorted times, not a comparison of all events.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SQUARE = 8  # a square's side in cells, which are slightly wider than the radius, so rounding hides no neighbour
SLICE = 4  # a slice's length in spans
_ROWS = 100_000  # rows worked on at once, or more if a square and slice holds more
_AT_ONCE = 1_000_000  # pairs held at once
_WIDTH = SQUARE + 4  # a square's cells, and two on each side for events seen from the next ones
_TILE = ["category", "square_x", "square_y", "slice"]


def _pairs(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row number with all numbers from its ``low`` up to its ``high`` (excluded), a bounded number at once."""
    ends = np.cumsum(high - low)
    total = int(ends[-1]) if len(ends) else 0
    for start in range(0, total, _AT_ONCE):
        n = np.arange(start, min(start + _AT_ONCE, total))
        row = np.searchsorted(ends, n, "right")
        yield row, high[row] - ends[row] + n


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Numbers of the rows that differ from the one before."""
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _count(cell: np.ndarray, x: np.ndarray, y: np.ndarray, at: np.ndarray, own: np.ndarray, radius: float,
           span: int) -> tuple[np.ndarray, np.ndarray]:
    """Per event that is its tile's ``own``, the number of forerunners and the latest one's time.

    ``cell`` numbers the cells of all tiles row by row.
    """
    order = np.lexsort((at, y, x, cell))
    cell, x, y, at, own = cell[order], x[order], y[order], at[order], own[order]
    first = _changes(cell, x, y)
    place = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
    px, py, pcell = x[first], y[first], cell[first]
    times = np.unique(at)
    line = place * (len(times) + 1) + np.searchsorted(times, at)  # the places' time lines, one after another
    events = _changes(line)  # those at one place and moment ask once
    asks = events[own[events]]
    since, until = np.searchsorted(times, at[asks] - span), np.searchsorted(times, at[asks])
    ask_from = np.searchsorted(asks, np.append(first, len(at)))
    n, last = np.zeros(len(at), np.int64), np.full(len(at), np.iinfo(np.int64).min)
    for row in (-_WIDTH, 0, _WIDTH):
        for a, b in _pairs(np.searchsorted(pcell, pcell + row - 1), np.searchsorted(pcell, pcell + row + 1, "right")):
            dx, dy = px[a] - px[b], py[a] - py[b]
            near = dx * dx + dy * dy <= radius * radius
            a, b = a[near], b[near]
            for pair, offset in _pairs(np.zeros(len(a), np.int64), ask_from[a + 1] - ask_from[a]):
                ask, line_start = ask_from[a[pair]] + offset, b[pair] * (len(times) + 1)
                low, high = np.searchsorted(line, line_start + since[ask]), np.searchsorted(line, line_start + until[ask])
                some = high > low
                np.add.at(n, asks[ask[some]], (high - low)[some])
                np.maximum.at(last, asks[ask[some]], at[high[some] - 1])
    back = np.empty(len(at), np.int64)
    back[order] = np.repeat(events, np.diff(np.append(events, len(at))))
    return n[back], last[back]


def forerunners(events: DataFrame, radius: float, span_micros: int) -> DataFrame:
    """Per event its ``forerunners`` and the latest one's time.

    ``events`` holds ``id``, ``category``, ``x``, ``y`` and ``at`` (microseconds).
    A forerunner has the same category, lies at most ``radius`` away and came
    earlier by at most ``span_micros``; events at the same moment are none.
    Returns ``id``, ``forerunners`` (0 if none) and ``last_before``
    (microseconds, NULL if none), one row per event that has a category.
    """
    reach, length = radius * 1.01, SLICE * span_micros
    side = reach * SQUARE
    square = lambda c: F.floor(c / F.lit(side)).cast("bigint")
    sliced = lambda c: c - F.pmod(c, F.lit(length))
    around = lambda c: F.explode(F.array_distinct(F.array(square(F.col(c) - F.lit(reach)), square(F.col(c)), square(F.col(c) + F.lit(reach)))))
    seen = events.where("category is not null").withColumn("square_x", around("x")).withColumn("square_y", around("y")).withColumn(
        "slice", F.explode(F.array_distinct(F.array(sliced(F.col("at")), sliced(F.col("at") + F.lit(span_micros))))))
    asks = (F.col("square_x") == square(F.col("x"))) & (F.col("square_y") == square(F.col("y"))) & (F.col("slice") == sliced(F.col("at")))
    tiles = seen.select("id", *_TILE, "x", "y", "at", asks.alias("asks")).repartition(*_TILE).sortWithinPartitions(*_TILE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def work(last: bool) -> Iterator[pa.RecordBatch]:
            """Count in the tiles that are complete; the last one may go on in the next batch."""
            nonlocal waiting
            table = pa.Table.from_batches(waiting).combine_chunks()
            new = np.zeros(table.num_rows, bool)
            new[0] = True
            for c in _TILE:
                new[1:] |= pc.not_equal(table[c].slice(1), table[c].slice(0, table.num_rows - 1)).to_numpy()
            end = table.num_rows if last else int(np.flatnonzero(new)[-1])
            waiting = [] if last else table.slice(end).to_batches()
            if not end:
                return
            table = table.slice(0, end)
            x, y, at = (table[c].to_numpy() for c in ("x", "y", "at"))
            cell = lambda c, s: np.clip(np.floor((c - table[s].to_numpy() * side) / reach), -1, SQUARE).astype(np.int64) + 2
            tile = np.cumsum(new[:end]) * _WIDTH
            own = table["asks"].to_numpy()
            n, before = _count((tile + cell(x, "square_x")) * _WIDTH + cell(y, "square_y"), x, y, at, own, radius, span_micros)
            yield pa.RecordBatch.from_arrays(
                [table["id"].filter(table["asks"]).combine_chunks(), pa.array(n[own]), pa.array(before[own], mask=n[own] == 0)],
                ["id", "forerunners", "last_before"])

        rows = 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= _ROWS:
                yield from work(False)
                rows = 0
        if waiting:
            yield from work(True)

    return tiles.mapInArrow(count, f"id {events.schema['id'].dataType.simpleString()}, forerunners bigint, last_before bigint")
