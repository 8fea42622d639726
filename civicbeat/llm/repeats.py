"""Removal of passages that repeat anywhere in a corpus, byte by byte.

A byte goes if a string of ``LENGTH`` bytes over it also starts earlier: in a
document with a smaller id, or further up in its own.

Every such string (a window) is named by the smallest hash among its short
substrings, so equal windows have equal names.  Neighbouring windows mostly
share their name; such a run of windows is a segment of text.  Four steps
follow, each on evenly dealt rows:

1. Segments are matched by name.  Equal segments are settled at once: all
   but the first are repeats.  A name with a single segment is unique.
2. What is left are segments that differ but share a name.  Their text is cut
   out and sorted into shards by name.
3. Each shard builds a suffix array (Larsson and Sadakane's refinement) and
   common prefixes (Kasai's recurrence).  Windows next to each other in it
   with a common prefix of ``LENGTH`` are equal; all but the first repeat.
4. A very common name may fill many shards.  The first occurrences of its
   windows are merged across shards by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from civicbeat.llm.shingles import mixed, powers
from civicbeat.sources.storage import stage

LENGTH = 100  # bytes of a repeated string
NAME = 36  # bytes of the substrings that name it
PIECE = 1 << 20  # bytes that are hashed at once
KNOWN = 64  # different segments of one name in one task that are matched with other tasks; more are settled as shared
SHARD = 1 << 21  # bytes of a suffix array
FIELDS = {"name": np.uint64, "hash": np.uint64, "doc": np.int64, "at": np.int64, "windows": np.uint8}

_BASE = 0xC2B2AE3D27D4EB4F
_VALUES = np.random.default_rng(8).integers(1, 1 << 63, (2, 256)).astype(np.uint64)


class Sums:
    """Hashes of any substrings of a text, by running sums."""

    up = down = np.empty(0, np.uint64)

    def __init__(self, data: np.ndarray, kind: int = 0):
        if len(Sums.up) <= len(data):
            Sums.up = powers(np.uint64(_BASE), max(len(data), PIECE))
            Sums.down = powers(np.uint64(pow(_BASE, -1, 1 << 64)), max(len(data), PIECE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[kind][data] * Sums.up[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * Sums.down[start] + (end - start).astype(np.uint64))


def segments(pieces: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
    """The segments of pieces of text (document, offset, bytes; under ``PIECE`` in all), in the order of ``FIELDS``."""
    data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    sums, n = Sums(data), len(data)
    names = mixed((sums.sums[NAME:] - sums.sums[:-NAME]) * Sums.down[:n - NAME + 1])
    # The smallest hash with its place, the leftmost if it occurs twice.
    least = (names & ~np.uint64(PIECE - 1)) | np.arange(len(names), dtype=np.uint64)
    span, have = LENGTH - NAME + 1, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    lengths = np.array([len(p[2]) for p in pieces])
    ends = np.cumsum(lengths)
    marks = np.zeros(n + LENGTH, np.int32)  # windows that would go on into the next piece
    np.add.at(marks, np.maximum(ends - LENGTH + 1, 0), 1)
    np.add.at(marks, ends, -1)
    inside = np.cumsum(marks[:n]) == 0
    starts = np.flatnonzero(inside[:len(least)])
    place = (least[starts] & np.uint64(PIECE - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    windows = np.diff(np.append(first, len(starts)))
    start, piece = starts[first], np.searchsorted(ends, starts[first], "right")
    docs, offsets = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
    return [names[place[first]], sums.hash(start, start + windows + LENGTH - 1), docs[piece],
            start - (ends - lengths)[piece] + offsets[piece], windows.astype(np.uint8)]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before in any column."""
    return np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])[:len(columns[0])]


def matched(rows: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Rows by name, hash and place; which repeat an equal segment; how many different segments their name has."""
    order = np.lexsort((rows[3], rows[2], rows[1], rows[0]))
    rows = [r[order] for r in rows]
    new, again = changes(rows[0]), ~changes(rows[0], rows[1])
    # The same place twice is one document that the table holds twice.
    again &= changes(rows[2], rows[3])
    group = np.cumsum(new) - 1
    different = np.bincount(group, changes(rows[0], rows[1])) if len(group) else group
    return rows, again, different[group].astype(np.int64)


def name_segments(documents: DataFrame, parts: int) -> DataFrame:
    """Packed segments of all documents, dealt to ``parts`` by name, and those that a task could settle by itself."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, pieces, size = [[np.empty(0, kind)] for kind in FIELDS.values()], [], 0

        def add() -> None:
            nonlocal pieces, size
            for column, values in zip(found, segments(pieces)):
                column.append(values)
            pieces, size = [], 0

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                raw = text.as_py().encode("utf-8", "replace")
                step = PIECE // 2
                for at in range(0, len(raw) - LENGTH + 1, step - LENGTH + 1):
                    piece = raw[at:at + step]
                    if size + len(piece) >= PIECE:
                        add()
                    pieces.append((doc.as_py(), at, piece))
                    size += len(piece)
        if pieces:
            add()
        rows, again, different = matched([np.concatenate(c) for c in found])
        # Copies do not count: a task sends at least ``KNOWN`` different segments of a name before it settles the rest.
        variant = np.cumsum(changes(rows[0], rows[1]))
        nth = variant - np.maximum.accumulate(np.where(changes(rows[0]), variant, 0))
        state = np.where(again, 1, np.where((different > KNOWN) & (nth >= KNOWN), 2, 0)).astype(np.uint8)
        part = np.where(state == 0, (rows[0] >> np.uint64(20)) % np.uint64(parts), np.arange(len(again)) % parts).astype(np.int32)
        order = np.lexsort((rows[3], rows[2], part))
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
            if end > start:
                own = [r[order[start:end]] for r in [*rows, state]]
                own[2] = np.diff(own[2], prepend=0)  # small numbers, which shuffle files compress
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i], pa.int32()), *(pa.array([c.tobytes()]) for c in own)], ["part", *FIELDS, "state"])

    schema = "part int, name binary, hash binary, doc binary, at binary, windows binary, state binary"
    return documents.where(F.octet_length("text") >= LENGTH).select("doc_id", "text").mapInArrow(find, schema)


def match_segments(packed: DataFrame) -> DataFrame:
    """Segments that repeat an earlier one (``shared`` false) and those that share a name with different ones (true)."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[np.empty(0, kind)] for kind in [*FIELDS.values(), np.uint8]]
        for batch in batches:
            for row in range(batch.num_rows):
                for column, kind, name in zip(columns, [*FIELDS.values(), np.uint8], [*FIELDS, "state"]):
                    values = np.frombuffer(batch[name][row].as_buffer(), kind)
                    column.append(np.cumsum(values) if name == "doc" else values)
        *rows, state = (np.concatenate(c) for c in columns)
        rest, again, different = matched([r[state == 0] for r in rows])
        out = []
        for own, repeat in (([r[again] for r in rest], True), ([r[~again & (different > 1)] for r in rest], False),
                            ([r[state == 1] for r in rows], True), ([r[state == 2] for r in rows], False)):
            out.append([own[2], own[3], own[4].astype(np.int32), *(np.where(repeat, np.uint64(0), x).view(np.int64) for x in own[:2]),
                        np.full(len(own[0]), not repeat)])
        table = [np.concatenate(c) for c in zip(*out)]
        for i in range(0, len(table[0]), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[i:i + 50_000]) for c in table],
                                             ["doc_id", "at", "windows", "name", "hash", "shared"])

    return packed.repartition("part").mapInArrow(
        match, "doc_id bigint, at bigint, windows int, name bigint, hash bigint, shared boolean")


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The places of a text in the order of the suffixes that start there.

    All are sorted by eight bytes.  The rank of what follows then refines
    groups of equal suffixes, doubling the sorted length in every round.
    """
    n, width = len(text), 8
    padded = np.concatenate([text, np.zeros(width, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(changes(key[order]), np.arange(n), 0))
    while True:
        # Only suffixes in groups of two or more are sorted again; a group keeps its places.
        sizes = np.bincount(rank[:n], minlength=n)
        places = np.flatnonzero(sizes[rank[order]] > 1)
        if not len(places):
            return order
        open_ = order[places]
        key = rank[open_] * (n + 1) + rank[np.minimum(open_ + width, n)] + 1
        by = np.argsort(key)
        order[places] = open_[by]
        key = key[by]
        group = rank[order[places]]
        fresh = np.where(changes(key), places, 0)
        rank[order[places]] = np.maximum(np.maximum.accumulate(fresh), group)
        width *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each place in the text, the common prefix (up to ``LENGTH``) with the suffix before it in ``order``.

    Kasai's recurrence: one place further on, the common prefix is shorter by
    one at most.  It runs along all segments of the text side by side.
    """
    n = len(text)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text.astype(np.int16), np.full(LENGTH + 1, -1, np.int16)])
    padded_too = padded.copy()
    padded_too[n:] = -2  # past the end nothing is equal
    common, have = np.zeros(n, np.int16), np.zeros(len(start), np.int64)
    for step in range(size.max(initial=0)):
        active = np.flatnonzero(size > step)
        at = start[active] + step
        length, other = np.maximum(have[active] - 1, 0), before[at]
        go = np.flatnonzero(length < LENGTH)
        while len(go):
            go = go[padded[at[go] + length[go]] == padded_too[other[go] + length[go]]]
            length[go] += 1
            go = go[length[go] < LENGTH]
        have[active] = common[at] = length
    return common


def runs(doc: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Windows as runs: document, first window, and number of windows that follow each other."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(doc) != 0)])[:len(doc)])
    last = np.append(cut[1:], len(doc))[:len(cut)] - 1
    return [doc[cut], at[cut], at[last] - at[cut] + 1]


def compare_shard(part: pa.Table, open_names: np.ndarray, parts: int) -> pa.RecordBatch:
    """Runs of repeated windows, and the first occurrences that other shards may have too.

    The latter are packed by hash, in one row for each of ``parts``.
    """
    column = part["segment"].combine_chunks()
    text = np.frombuffer(b"".join(x.as_py() for x in column), np.uint8)
    windows = part["windows"].to_numpy().astype(np.int64)
    size = windows + LENGTH - 1
    start = np.cumsum(size) - size
    order = suffix_array(text)
    common = common_prefixes(text, order, start, size)
    segment = np.repeat(np.arange(len(start)), windows)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    is_window = np.zeros(len(text), bool)
    is_window[start[segment] + place] = True
    doc, at = np.zeros((2, len(text)), np.int64)
    doc[is_window], at[is_window] = part["doc_id"].to_numpy()[segment], part["at"].to_numpy()[segment] + place
    # Runs of a common prefix of LENGTH are equal strings, though some may lie across two segments.
    group = np.cumsum(common[order] < LENGTH)
    use = is_window[order]
    order, group = order[use], group[use]
    by = np.lexsort((at[order], doc[order], group))
    order, group = order[by], group[by]
    again = ~changes(group)
    # The same place twice is one document that the table holds twice.
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    again &= (doc[order] != doc[order[first]]) | (at[order] != at[order[first]])
    repeat = np.zeros(len(text), bool)
    repeat[order[again]] = True
    found = runs(doc[repeat], at[repeat])
    is_open = np.zeros(len(text), bool)
    is_open[start[segment] + place] = np.isin(part["name"].to_numpy()[segment], open_names)
    ask = np.flatnonzero(is_open & ~repeat)
    hashes = [Sums(text, kind).hash(ask, ask + LENGTH).view(np.int64) for kind in (0, 1)]
    to = (hashes[0] & 0xFFFFFFFF) % parts
    order = np.argsort(to, kind="stable")
    packed = np.stack([*hashes, doc[ask], at[ask]], 1)[order]
    used, first = np.unique(to[order], return_index=True)
    blobs = [x.tobytes() for x in np.split(packed, first[1:])] if len(used) else []
    nothing = [None] * len(used)
    return pa.RecordBatch.from_arrays(
        [*(pa.array([*x.tolist(), *nothing], pa.int64()) for x in found),
         pa.array([None] * len(found[0]) + used.tolist(), pa.int32()), pa.array([None] * len(found[0]) + blobs, pa.binary())],
        ["doc_id", "at", "windows", "part", "packed"])


def compare_segments(cut: DataFrame, parts: int) -> DataFrame:
    """Step three on ``cut`` (name, hash, doc_id, at, windows, segment), in shards of whole names where they fit."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in (batch.slice(i, 1_000) for i in range(0, batch.num_rows, 1_000)):
                waiting.append(part)
                size += part["segment"].nbytes
                if size >= SHARD:
                    table = pa.Table.from_batches(waiting)
                    yield compare_shard(table, table["name"].take([0, len(table) - 1]).to_numpy(), parts)
                    waiting, size = [], 0
        if waiting:
            table = pa.Table.from_batches(waiting)
            yield compare_shard(table, table["name"].take([0, len(table) - 1]).to_numpy(), parts)

    return cut.repartitionByRange("name", "hash").sortWithinPartitions("name", "hash").mapInArrow(
        compare, "doc_id bigint, at bigint, windows bigint, part int, packed binary")


def merge_shards(packed: DataFrame) -> DataFrame:
    """Runs of windows that some other shard has at an earlier place."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 4) for batch in batches for x in batch["packed"]]
        h1, h2, doc, at = np.concatenate([np.empty((0, 4), np.int64), *blobs]).T
        order = np.lexsort((at, doc, h2, h1))
        new = np.flatnonzero(changes(h1[order], h2[order]))
        first = order[new[np.searchsorted(new, np.arange(len(order)), "right") - 1]] if len(order) else order
        later = (doc[order] != doc[first]) | (at[order] != at[first])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in runs(doc[order][later], at[order][later])],
                                         ["doc_id", "at", "windows"])

    return packed.select("part", "packed").repartition("part").mapInArrow(merge, "doc_id bigint, at bigint, windows bigint")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: sorted, maximal runs of bytes (``start``, ``end``) that repeat earlier ones."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stage(match_segments(name_segments(documents, parts)), "segments")
    wanted = found.where("shared").groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "windows", "name", "hash")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                lists = part["wanted"]
                fields = lists.flatten().flatten()
                at, windows = (c.to_numpy() for c in fields[:2])
                owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                raw = [t.encode("utf-8", "replace") for t in part["text"].to_pylist()]
                cuts = [raw[o][a:a + w + LENGTH - 1] for o, a, w in zip(owner.tolist(), at.tolist(), windows.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(owner)), *fields,
                     pa.array(cuts, pa.binary())], ["doc_id", "at", "windows", "name", "hash", "segment"])

    texts = documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id")
    compared = stage(compare_segments(stage(texts.mapInArrow(
        cut, "doc_id bigint, at bigint, windows int, name bigint, hash bigint, segment binary"), "shared_segments"), parts), "compared")
    windows = found.where("not shared").select("doc_id", "at", "windows").union(
        compared.where("part is null").select("doc_id", "at", "windows")).union(
        merge_shards(compared.where("part is not null")))
    return windows.groupBy("doc_id").agg(F.collect_list(F.struct(
        F.col("at").alias("start"), (F.col("at") + F.col("windows") + LENGTH - 1).alias("end"))).alias("spans"))


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching (start, end) rows as one."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], 1)


def without_repeats(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's bytes, removed bytes and spans, the digest and text of what remains, and ``keep`` columns.

    Only the first occurrence of a passage stays.  A null text counts as
    empty.  Ids must name one text each; a row that is in the table twice is
    one document.  Where a cut falls inside a character, ``text`` loses all of
    it; counts and digest are those of the exact bytes.
    """
    spans = repeated_spans(documents)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            rows = []
            starts, ends = (c.to_numpy() for c in part["spans"].flatten().flatten())
            all_spans, at = np.stack([starts, ends], 1), 0
            for text, n in zip(part["text"], part["spans"].value_lengths().fill_null(0).to_pylist()):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                gone = joined_spans(all_spans[at:at + n])
                at += n
                kept = b"".join(raw[a:b] for a, b in zip([0, *gone[:, 1]], [*gone[:, 0], len(raw)]))
                rows.append((len(raw), len(raw) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if text.is_valid else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in carried), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], schema.names)

    carried = ["doc_id", *keep]
    schema = documents.select(*carried).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(name, LongType())
    schema.add("kept_sha256", StringType()).add("text", StringType())
    return documents.select(*carried, "text").join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(clean, schema)


def document_repeats(documents: DataFrame) -> DataFrame:
    """What the removal of repeated passages takes from every document, and the digest of what it leaves."""
    return without_repeats(documents).drop("text")
