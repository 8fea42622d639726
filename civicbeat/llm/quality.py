"""Quality rules for texts, the strictest on passages that a text repeats.

The suffix array of a text's words puts equal passages next to each other.
Its longest-common-prefix intervals tell for every place how long a passage
from there on occurs once more.  Where that reaches further than from the
place before, a maximal repeated passage starts.  Rules limit the longest of
them and the share of the text that their united spans cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from civicbeat.llm.suffixes import WORD, Suffixes, word_batches

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words of the windows behind n_repeat_words
PASSAGE = 15  # words of a repeated passage; phrases and headings are shorter
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "passage_words"]


def covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """How many of the places before each one (and before the end) lie in some span."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, start, 1)
    np.add.at(marks, start + length, -1)
    return np.concatenate([[0], np.cumsum(np.cumsum(marks[:n]) > 0)])


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)] if "\n" in text else []
    return len(lines) - len(set(lines))


def measure_texts(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), passage: int = PASSAGE) -> DataFrame:
    """``keep`` columns and what the rules look at, for every whole text; a null text counts as empty.

    ``n_words`` and ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines``; ``n_repeat_words`` (words in five-word windows that the
    text has twice or more); ``longest_repeat`` (words); ``passages``, the
    maximal repeated passages of at least ``passage`` words with start and
    length; and ``passage_words``, the words that these cover.
    """
    schema = documents.select(*keep).schema
    for name in COUNTS:
        schema.add(name, LongType())
    schema.add("passages", DataType.fromDDL("array<struct<start:bigint,length:bigint>>"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, split in word_batches(batches):
            words = Suffixes(split)
            n, begin, end = len(words.order), words.starts, words.ends - 1
            repeat = words.longest_repeats()
            often = np.flatnonzero(repeat >= WINDOW)
            windows = covered(often, repeat[often], n)
            reach = np.arange(n) + repeat
            new = (repeat >= passage) & (reach > np.concatenate([[0], reach[:-1]]))
            start = np.flatnonzero(new)
            spans = covered(start, repeat[start], n)
            owner = np.searchsorted(words.ends, start, "right")
            counts = [
                end - begin, [sum(map(len, t)) for t in split], [sum(map(t.count, SYMBOLS)) for t in texts],
                [repeated_lines(t) for t in texts], windows[end] - windows[begin],
                np.maximum.reduceat(repeat, begin), spans[end] - spans[begin]]
            passages = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(start - begin[owner]), pa.array(repeat[start])], ["start", "length"]))
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in keep), *(pa.array(x, pa.int64()) for x in counts), passages], schema.names)

    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measure, schema)


def too_plain() -> Column:
    """Texts of under ten words, or with over a fifth of their words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def repeats_itself(max_share: float = 0.1, max_words: int = 40) -> Column:
    """Texts with a repeated passage over ``max_words`` words, or with over ``max_share`` of their words in such passages."""
    return (F.col("longest_repeat") > max_words) | (F.col("passage_words") > max_share * F.col("n_words"))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Every document's measures, whether the basic rules reject it, and whether it stays after all rules."""
    failed = too_plain()
    return measure_texts(documents).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~repeats_itself()).alias("kept"))
