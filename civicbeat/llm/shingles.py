"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import re

import numpy as np

WORDS = 5  # in a shingle
# Marks and spaces beyond ASCII, and characters of scripts written without spaces: Thai to Khmer, kana, Han.
_MARKS = re.compile("[\x80-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7\u2000-\u206f\u2190-\u2bff\u3000-\u3004\u3008-\u3020\uff00-\uff0f]+")
_SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def plain(text: str | None) -> str:
    """The text in lower case, with spaces between its words."""
    text = (text or "").lower()
    return text if text.isascii() else _SPACELESS.sub(r" \g<0> ", _MARKS.sub(" ", text))


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, text after text, and how many each text has.

    Words are runs of letters and digits in lower case; in scripts written
    without spaces every character is one.  A text with one to
    four words has one shingle of all of them; null texts and texts without
    words have none.
    """
    raw = [plain(t).encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    inside = _LETTERS[data]
    begin = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    end = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * powers(_BASE, len(data))[:-1], dtype=np.uint64)])
    words = mixed((sums[end] - sums[begin]) * powers(_INVERSE, len(data))[begin])
    ends = np.searchsorted(begin, np.cumsum([len(r) + 1 for r in raw]))
    n_words = np.diff(ends, prepend=0)
    room = np.where((n_words > 0) & (n_words < WORDS), WORDS, n_words)
    padded = np.zeros(room.sum(), np.uint64)
    padded[np.arange(len(words)) + np.repeat(np.cumsum(room - n_words) - (room - n_words), n_words)] = words
    runs = np.maximum(room - WORDS + 1, 0)
    if not runs.sum():
        return np.empty(0, np.uint64), runs
    at = np.arange(runs.sum()) + np.repeat(np.cumsum(room - runs) - (room - runs), runs)
    total = np.zeros(len(at), np.uint64)
    for i, factor in enumerate(powers(_INVERSE, WORDS)[1:]):
        total += padded[at + i] * factor
    return mixed(total), runs
