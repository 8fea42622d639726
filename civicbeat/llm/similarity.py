"""Near-duplicate texts: a Jaccard join on word shingles through MinHash banding.

Texts meet if they share all hashes of a band.  Bands are as long as they can
be for pairs at the similarity asked for to meet in one of them with the
target recall.  What meets is verified on the exact sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.llm.linking import linked, with_copies
from civicbeat.llm.shingles import mixed, shingles
from civicbeat.sources.storage import stage

LONGEST = 16


def prefix_length(trees: int, similarity: float, recall: float) -> int:
    """The longest prefix by which a pair of this similarity meets in one of the trees with the target recall."""
    length = LONGEST
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def prefixes(texts: list[str | None], trees: int, length: int, seed: int) -> list[np.ndarray | None]:
    """For each text with words, the hashed signature prefix in every tree; the tree's number leads each key."""
    hashes, runs = shingles(texts)
    some = np.flatnonzero(runs)
    if not len(some):
        return [None] * len(texts)
    starts = (np.cumsum(runs) - runs)[some]
    factors = np.random.default_rng(seed).integers(1, 1 << 63, (trees, length)).astype(np.uint64) | np.uint64(1)
    keys = np.zeros((len(some), trees), np.uint64)
    for tree in range(trees):
        for factor in factors[tree]:
            keys[:, tree] = mixed(keys[:, tree] + np.minimum.reduceat(hashes * factor, starts))
    keys = (keys >> np.uint64(8)).astype(np.int64) + (np.arange(trees) << 56)
    out: list[np.ndarray | None] = [None] * len(texts)
    for row, key in zip(some, keys):
        out[row] = key
    return out


def common(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many hashes each two of ``n`` sets share; ``owner`` is the set of each hash, none of which repeats in it."""
    order = np.argsort(hashes, kind="stable")
    values, owner = hashes[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new & shared)[shared] - 1
    out = np.zeros((n, n), np.float32)
    for low in range(0, column[-1] + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((n, 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        out += has @ has.T
    return out


def link_texts(documents: DataFrame, similarity: float = 0.8, trees: int = 24, recall: float = 0.999,
               seed: int = 0) -> DataFrame:
    """``doc_id``, ``n_links`` (other documents of at least this similarity) and ``class_id`` of every document.

    A class is what links reach, named by its smallest id.  Equal texts are
    compared once and counted as often as they occur.  Null texts and texts
    without words are linked with nothing.  Different texts under one id are
    taken for the same document.
    """
    length = prefix_length(trees, similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 250) for b in batches for i in range(0, b.num_rows, 250)):
            keys = prefixes(part["text"].to_pylist(), trees, length, seed)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["h1"], part["h2"], pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "h1", "h2", "keys"])

    hashed = documents.select("doc_id", "text", *(F.xxhash64(F.lit(i), "text").alias(f"h{i}") for i in (1, 2)))
    signed = stage(hashed.mapInArrow(sign, "doc_id bigint, h1 bigint, h2 bigint, keys array<bigint>"), "signatures")
    has_words = F.col("keys").isNotNull()
    rows = signed.select("doc_id", *(F.when(has_words, F.col(h)).alias(h) for h in ("h1", "h2")))
    items = signed.where(has_words).groupBy("h1", "h2").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.first("keys").alias("keys")).drop("h1", "h2")

    def similar(table: pa.Table, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = [(np.empty(0, int), np.empty(0, int))]
        for start, end in zip(starts, [*starts[1:], table.num_rows]):
            hashes, runs = shingles(table["text"].slice(start, end - start).to_pylist())
            sets = [np.unique(x) for x in np.split(hashes, np.cumsum(runs)[:-1])]
            sizes = np.array([len(x) for x in sets])
            shared = common(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
            union = sizes[:, None] + sizes - shared
            p, q = np.nonzero(np.triu(shared >= similarity * union - 1e-6, 1))
            pairs.append((p + start, q + start))
        return tuple(np.concatenate(x) for x in zip(*pairs))

    texts = documents.select(F.col("doc_id").alias("id"), "text")
    found = linked(stage(items, "different_texts"), texts, similar, rows_at_once=1_024)
    return with_copies(rows, ["h1", "h2"], found, "doc_id").select(
        "doc_id", "n_links", F.col("component").alias("class_id"))


def document_classes(documents: DataFrame) -> DataFrame:
    """Every document's links at similarity 0.8, its class, and whether it is the one that stays."""
    return link_texts(documents).withColumn("kept", F.col("doc_id") == F.col("class_id"))
