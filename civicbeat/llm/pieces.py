"""Subword encoding with a SentencePiece vocabulary, and decoding back to the exact text.

An Aho-Corasick automaton over all pieces reports, for every end position,
each piece that ends there: the node reached and everything on its output
links.  One pass over the text relaxes the best score of each position by
them (Viterbi), and the best path back gives the pieces.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import chain
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType
from sentencepiece import sentencepiece_model_pb2 as proto

from civicbeat.llm.workers import per_worker

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # how vocabularies write a space
REMEMBERED = 48 << 20  # bytes of chunks and their pieces that a worker keeps before it starts afresh


class PieceModel(dict):
    """Encoder and decoder for the bytes of a ``.model`` file; as a dict, it remembers the pieces of chunks.

    Unigram vocabularies bring log probabilities.  Merge vocabularies only
    bring an order, and a piece's log probability is taken from it by Zipf's
    law.  Characters without a piece are written as their UTF-8 bytes.  The
    text is not normalised, so decoding returns it exactly.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.kept = 0  # bytes remembered
        spec = proto.ModelProto.FromString(model)
        kind = proto.ModelProto.SentencePiece
        unigram = spec.trainer_spec.model_type == proto.TrainerSpec.UNIGRAM
        self.prefix = " " if spec.normalizer_spec.add_dummy_prefix else ""
        self.automaton, self.bytes, self.plain = ahocorasick.Automaton(), {}, [b""] * len(spec.pieces)
        lowest, pieces = 0.0, []
        for i, piece in enumerate(spec.pieces):
            if piece.type == kind.BYTE:
                self.bytes[int(piece.piece[3:5], 16)] = i
                self.plain[i] = bytes([int(piece.piece[3:5], 16)])
            elif piece.type in (kind.NORMAL, kind.USER_DEFINED) and piece.piece:
                text = piece.piece.replace(SPACE, " ")
                score = piece.score if unigram else -math.log(i + 1)
                self.automaton.add_word(text, (len(text), score, i))
                self.plain[i], lowest = text.encode(), min(lowest, score)
                pieces.append(text)
        self.characters = frozenset(p for p in pieces if len(p) == 1)
        self.unknown_id, self.unknown = max(spec.trainer_spec.unk_id, 0), lowest - 10
        self.automaton.make_automaton()
        # No piece goes on after a space that follows something else, or over a
        # line break, so chunks cut there can be encoded one by one.
        whole = any(re.search(r"[^ ] |\n.|.\n", p, re.S) for p in pieces)
        self.chunks = re.compile(r"(?s).+" if whole else r" *[^ \n]+| +|\n")

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        size = len(chunk)
        best, via, length_of = [0.0] + [-math.inf] * size, [-1] * (size + 1), [1] * (size + 1)
        strange = None if self.characters.issuperset(chunk) else iter(range(1, size + 1))
        settled = 0
        for last, (length, score, piece) in self.automaton.iter(chunk):
            while strange and settled < last:  # a character that no piece reaches stands for itself
                settled = next(strange)
                best[settled] = max(best[settled], best[settled - 1] + self.unknown)
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], via[last + 1], length_of[last + 1] = score, piece, length
        found, end = [], size
        while end:
            if via[end] >= 0:
                found.append(via[end])
            else:
                found += [self.bytes.get(b, self.unknown_id) for b in reversed(chunk[end - 1].encode("utf-8", "replace"))]
            end -= length_of[end]
        ids = tuple(reversed(found))
        if size <= 100:
            self.kept += getsizeof(chunk) + getsizeof(ids) + 100  # the dict's own share
            if self.kept > REMEMBERED:
                self.clear()
                self.kept = 0
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        chunks = self.chunks.findall(self.prefix + text)
        return np.fromiter(chain.from_iterable(map(self.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.plain.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[len(self.prefix):]


def read_model(path: str | None = None) -> bytes:
    """The vocabulary at ``path``, by default the 32,000-piece one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, the ids of each whole text's pieces, their number, and whether they decode to the text.

    A null text has null ids, no pieces and nothing to restore (null); an
    empty one has an empty list.
    """
    shared = per_worker(documents.sparkSession, PieceModel, model)
    names = [*keep, "token_ids", "n_tokens", "restored"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value()
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part["text"].to_pylist()
                ids = [None if t is None else pieces.encode(t) for t in texts]
                ends = np.cumsum([0, *(0 if x is None else len(x) for x in ids)])
                flat = np.concatenate([np.empty(0, np.int32), *(x for x in ids if x is not None)])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32(), mask=np.array([*(x is None for x in ids), False])), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in keep), lists, pa.array(np.diff(ends), pa.int64()),
                     pa.array([None if t is None else pieces.decode(x) == t for t, x in zip(texts, ids)], pa.bool_())], names)

    schema = documents.select(*keep).schema.add("token_ids", ArrayType(IntegerType())).add("n_tokens", LongType()).add(
        "restored", BooleanType())
    return documents.select(*keep, "text").mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The texts of ``token_ids``; null ids give a null text."""
    shared = per_worker(encoded.sparkSession, PieceModel, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value()
        for batch in batches:
            texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else None for x in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    return encoded.select(*keep, "token_ids").mapInArrow(decode, encoded.select(*keep).schema.add("text", StringType()))
