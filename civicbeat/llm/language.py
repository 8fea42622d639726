"""Language identification by known words first, then by ever shorter character n-grams.

A model holds, per language, the frequency of the commonest words and of
character n-grams within words.  A known word is judged by its own
frequencies.  An unseen word is read from left to right, taking at each place
the longest known n-gram.  Words add up to the language of the whole text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.llm.workers import per_worker
from civicbeat.sources.storage import stage

WORDS = re.compile(r"[^\W\d_]+")  # also of fractions, raised digits and the like, which are no letters
UNKNOWN = "und"
LONGEST = 5  # characters of the longest n-gram
REMEMBERED = 32 << 20  # bytes of unseen words and their scores that a worker keeps before it starts afresh
CELLS = 5_000_000  # frequencies in a model's table of words, and as many in that of n-grams


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


class WordScores(dict):
    """Row number of each word in ``table``, which holds its log share of every language; unseen words are added.

    What has no letter gets -1.
    """

    def __init__(self, languages: list[str], words: tuple[pa.Array, np.ndarray], grams: tuple[pa.Array, np.ndarray]):
        super().__init__((w, i) for i, w in enumerate(words[0].to_pylist()))
        self.languages, self.known = languages, len(self)
        self.grams, self.gram_logs = {g: i for i, g in enumerate(grams[0].to_pylist())}, grams[1]
        self.table = self.shares(words[1])
        self.filled, self.kept = self.known, 0  # rows of the table in use, bytes of unseen words
        self.added: list[list[int]] = []  # n-grams of words that wait for their rows

    def shares(self, logs: np.ndarray) -> np.ndarray:
        logs = logs - logs.max(1, initial=-np.inf, keepdims=True)
        return logs - np.log(np.exp(logs).sum(1, keepdims=True))

    def __missing__(self, word: str) -> int:
        self.kept += sys.getsizeof(word) + 150 + 8 * len(self.languages)  # with the dict's and the table's share
        if not has_letter(word):
            self[word] = -1
            return -1
        text, at, found = f"<{word}>", 0, []
        while at < len(text):
            size = LONGEST
            while size and text[at:at + size] not in self.grams:
                size -= 1
            if size:
                found.append(self.grams[text[at:at + size]])
            at += size or 1
        row = self[word] = self.filled + len(self.added)
        self.added.append(found)
        return row

    def settle(self) -> None:
        """Give the words that wait their rows: the summed log frequencies of their n-grams."""
        need = self.filled + len(self.added)
        if need > len(self.table):
            more = max(need - len(self.table), len(self.table) // 4, 1_000)
            self.table = np.concatenate([self.table, np.zeros((more, len(self.languages)))])
        logs = np.zeros((len(self.added), len(self.languages)))
        sizes = [len(x) for x in self.added]
        np.add.at(logs, np.repeat(np.arange(len(sizes)), sizes), self.gram_logs[np.fromiter(chain.from_iterable(self.added), np.int64)])
        self.table[self.filled:need] = self.shares(logs)
        self.filled, self.added = need, []

    def judge(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each whole text, its language and the mean share that its words give to it; ``und`` without letters."""
        words = [WORDS.findall(t.lower()) if t and self.languages else [] for t in texts]
        rows = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64)
        if self.added:
            self.settle()
        sizes = np.array([len(w) for w in words], np.int64)
        if (rows < 0).any():
            sizes = np.bincount(np.repeat(np.arange(len(words)), sizes)[rows >= 0], minlength=len(words))
            rows = rows[rows >= 0]
        logs, found, at = self.table[rows], [], 0
        for n in sizes.tolist():
            if n:
                own = logs[at:at + n]
                best = int(own.sum(0).argmax())
                found.append((self.languages[best], float(np.exp(own[:, best]).mean())))
            else:
                found.append((UNKNOWN, 0.0))
            at += n
        if self.kept > REMEMBERED:
            for word in list(islice(self, self.known, None)):
                del self[word]
            self.filled, self.kept, self.table = self.known, 0, self.table[:self.known]
        return found


def fit_languages(labelled: DataFrame, sample_documents: int = 4_000, max_entries: int = 100_000) -> tuple:
    """A model from rows with ``text`` and ``lang``: languages, word frequencies and n-gram frequencies.

    About ``sample_documents`` different texts are read, as many of each
    language where there are enough but one at least, chosen by a hash of the
    text, so the model is the same in every run.  The commonest ``max_entries``
    words and as many n-grams are kept; with very many languages fewer, so
    that a table has ``CELLS`` frequencies at most.  Rows without text or
    language teach nothing.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"), F.min(F.xxhash64("text")).alias("least")).toArrow()
    if not len(sizes):
        return [], *[(pa.array([], pa.string()), np.zeros((0, 0)))] * 2
    languages = sorted(sizes["lang"].to_pylist())
    quota = max(1, sample_documents // len(languages))
    chosen = labelled.sparkSession.createDataFrame(sizes).select(
        "lang", "least", F.least(F.lit(1.0), quota / F.col("texts")).alias("share"))
    code = F.xxhash64("text")
    sample = rows.join(F.broadcast(chosen), "lang").where(
        (F.pmod(code, F.lit(1_000_003)) < F.col("share") * 1_000_003) | (code == F.col("least"))).select("text", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                words.update((lang, w) for w in WORDS.findall(text.lower()) if has_letter(w))
        grams: Counter = Counter()
        for (lang, word), n in words.items():
            text = f"<{word}>"
            for size in range(1, LONGEST + 1):
                for i in range(len(text) - size + 1):
                    grams[lang, text[i:i + size]] += n
        for is_word, counts in ((True, words), (False, grams)):
            items = list(counts.items())
            for i in range(0, len(items), 100_000):
                part = items[i:i + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([is_word] * len(part)), pa.array([k[0] for k, _ in part]), pa.array([k[1] for k, _ in part]),
                     pa.array([n for _, n in part], pa.int64())], ["is_word", "lang", "entry", "n"])

    entries = stage(
        sample.mapInArrow(count, "is_word boolean, lang string, entry string, n bigint")
        .groupBy("is_word", "entry", "lang").agg(F.sum("n").alias("n")).groupBy("is_word", "entry")
        .agg(F.sum("n").alias("n"), F.collect_list("lang").alias("langs"), F.collect_list("n").alias("counts")), "entries")

    def table(is_word: bool) -> tuple[pa.Array, np.ndarray]:
        top = entries.where(F.col("is_word") == is_word).orderBy(F.desc("n"), "entry").limit(
            min(max_entries, CELLS // len(languages))).select("entry", "langs", "counts").toArrow().combine_chunks()
        counts = np.zeros((len(top), len(languages)))
        langs = top["langs"].combine_chunks()
        row = np.repeat(np.arange(len(top)), langs.value_lengths().to_numpy())
        counts[row, np.searchsorted(languages, langs.flatten().to_pylist())] = top["counts"].combine_chunks().flatten().to_numpy()
        return top["entry"].combine_chunks(), np.log((counts + 0.5) / (counts.sum(0) + 0.5 * (len(counts) + 1)))

    return languages, table(True), table(False)


def identify_languages(texts: DataFrame, model: tuple, text: str = "text", language: str = "lang_pred",
                       score: str = "score") -> DataFrame:
    """``texts`` with the language of every whole text and a score from 0 to 1.

    Null texts and texts without a letter get ``und`` and 0.  Other columns
    are kept; columns that bear the names of the results are replaced.
    """
    shared = per_worker(texts.sparkSession, WordScores, *model)
    kept = [f for f in texts.schema.fields if f.name not in (language, score)]
    carried = [f.name for f in kept]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value()
        for part in (batch.slice(i, 200) for batch in batches for i in range(0, batch.num_rows, 200)):
            found = scores.judge(part[text].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in carried), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], [*carried, language, score])

    schema = texts.select(*carried).schema.add(language, "string").add(score, "double")
    return texts.select(*carried).mapInArrow(judge, schema)


def document_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, from a model that never saw the fifth held out by the id's checksum."""
    folded = documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit_languages(folded.where(~F.col("held_out")).select("text", "lang"))
    return identify_languages(folded.select("doc_id", "held_out", "text"), model).drop("text")
