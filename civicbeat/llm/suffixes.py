"""Suffix arrays over the words of many texts at once.

Texts stand behind each other, each with an alphabet and an end mark of its
own, so a suffix only ever equals suffixes of its own text.  Sorting doubles
the compared length in every round and looks only at groups that are still
equal (Larsson and Sadakane).  The ranks of every round are kept: equal ranks
mean equal runs of 1, 2, 4, ... words, which gives common prefixes without
looking at words again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CHUNK = 1 << 20  # bytes of the texts that are sorted together; a longer text is sorted alone


class Suffixes:
    """``order``: where the suffixes start, sorted; ``ranks[k]``: per place, the first row in ``order`` of its 2**k words."""

    def __init__(self, texts: list[list[str]]):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes + 1)  # just behind each text's end mark
        self.starts = self.ends - sizes - 1
        n = int(self.ends[-1]) if len(texts) else 0
        words = pa.array(list(chain.from_iterable(texts)), pa.string()).dictionary_encode()
        key = np.full(n, len(words.dictionary), np.int64)
        inside = np.ones(n, bool)
        inside[self.ends - 1] = False
        key[inside] = words.indices.to_numpy()
        key += np.repeat(np.arange(len(texts)), sizes + 1) * (len(words.dictionary) + 1)
        self.order = np.argsort(key, kind="stable").astype(np.int32)
        rank = self._heads(key[self.order], np.arange(n))
        self.ranks = [rank]
        while True:
            places = np.flatnonzero(np.bincount(rank, minlength=n)[rank[self.order]] > 1)
            if not len(places):
                break
            width = 1 << (len(self.ranks) - 1)
            open_ = self.order[places]
            # Equal suffixes never reach an end mark within the compared words, so there is always a next rank.
            key = rank[open_].astype(np.int64) * n + rank[open_ + width]
            by = np.argsort(key, kind="stable")
            self.order[places] = open_[by]
            rank = self._heads(key[by], places, rank)
            self.ranks.append(rank)

    def _heads(self, key: np.ndarray, places: np.ndarray, rank: np.ndarray | None = None) -> np.ndarray:
        """The ranks after the suffixes at ``places`` of the order, which now have ``key``, were sorted by it."""
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        rank = np.empty(len(key), np.int32) if rank is None else rank.copy()
        rank[self.order[places]] = np.maximum.accumulate(np.where(new, places, 0))
        return rank

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            same += (self.ranks[k][a + same] == self.ranks[k][b + same]).astype(np.int64) << k
        return same

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``; ``a`` is the smaller."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            at = a - same - (1 << k)
            fits = at >= 0
            at = np.where(fits, at, 0)
            other = np.where(fits, b - same - (1 << k), 0)
            same += (fits & (self.ranks[k][at] == self.ranks[k][other])).astype(np.int64) << k
        return same

    def longest_repeats(self) -> np.ndarray:
        """Per place, how many words from there on occur once more in the same text.

        That is the value of the deepest longest-common-prefix interval that
        holds the suffix, and so the larger common prefix with its two
        neighbours in the order.
        """
        n = len(self.order)
        common = np.zeros(n + 1, np.int64)
        near = np.flatnonzero(self.ranks[0][self.order[1:]] == self.ranks[0][self.order[:-1]]) + 1
        common[near] = self.ahead(self.order[near - 1], self.order[near])
        longest = np.empty(n, np.int64)
        longest[self.order] = np.maximum(common[:-1], common[1:])
        return longest


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], list[list[str]]]]:
    """Slices of the batches, of about ``CHUNK`` bytes of text each, with every whole text (null: empty) and its words."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + CHUNK, "right")))
            part = batch.slice(at, end - at)
            texts = [t or "" for t in part["text"].to_pylist()]
            yield part, texts, [WORD.findall(t) for t in texts]
            at = end
