"""Operators for training data against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicbeat.llm import language, licences, mixing, nearest, pieces, repeats, sharding, similarity, vectors, warc
from civicbeat.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sz", "ow", "chy", "lu"]}


def words(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Near and exact copies, a shared passage, a periodic and a very long text, empty and null ones, odd characters."""
    rng = random.Random(3)
    passage = words(rng, "aa", 60)
    rows = [words(rng, "aa" if i % 3 else "bb", rng.randint(20, 200)) for i in range(40)]
    rows += [rows[0], rows[0], rows[1] + " more", rows[2] + "\n" + passage, passage, "é" + passage[3:], "ab" * 400, "",
             None, "one two", "漢字 ▁ 😀\x00\n\n  x ", "!!! 123", words(rng, "bb", 9000), passage * 3]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 3, t, "bb" if i % 3 == 0 else "aa" if i % 7 else None, [None, "s1", "s2", "s1"][i % 4], 0, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_hilbert_curve_visits_every_cell_in_single_steps(spark):
    cells = spark.range(8 ** 3).selectExpr("cast(id div 64 as int) x", "cast(id div 8 % 8 as int) y", "cast(id % 8 as int) z")
    path = cells.withColumn("h", sharding.hilbert_index(["x", "y", "z"], 3)).orderBy("h").collect()
    assert [r.h for r in path] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_gapless(documents, texts):
    rows = sharding.document_shards(documents, 7).collect()
    by = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(x == list(range(len(x))) for x in by) and max(map(len, by)) - min(map(len, by)) <= 1
    assert {r.doc_id: r.size for r in rows} == {i * 3: len((t or "").encode()) + 8 for i, t in enumerate(texts)}


def test_mix_reaches_its_targets(documents, texts):
    rows = mixing.mixed_sizes(documents, block_words=16).collect()
    sizes = {i * 3: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken <= 3 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 0.05 * target + 64
    assert sorted(rows) == sorted(mixing.mixed_sizes(documents, block_words=16).collect())
    mixed = mixing.mixed_documents(documents, block_words=16)
    assert mixed.columns == documents.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(r.taken for r in rows)


def test_jaccard_join_finds_all_links(documents, texts):
    sets = {}
    for i, t in enumerate(texts):
        if w := re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower()):
            sets[i * 3] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))}
    links = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r.doc_id: r for r in similarity.link_texts(documents).collect()}
    assert len(got) == len(texts) and links
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in x for x in links) for i in got}
    assert all(got[a].class_id == got[b].class_id for a, b in links)


def test_near_copies_in_scripts_without_spaces_and_with_other_marks(spark):
    """Made-up rows of random characters: each second one differs from the one before in a character or in its marks."""
    rng = random.Random(2)
    han = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(120))
    latin = words(rng, "aa", 40)
    rows = [han, han[:60] + "。" + han[61:], latin, latin.replace(" ", "\u2003"), han[::-1], "«" + latin[::-1] + "»"]
    got = similarity.link_texts(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == [0, 0, 2, 2, 4, 5]


def left_by_brute_force(texts):
    """Bytes, removed bytes, spans and digest of every text, by looking at all strings of 100 bytes."""
    seen, want = set(), {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(raw[s:s + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i * 3] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return want


@pytest.mark.parametrize("shard, known", [(1 << 21, 64), (2_000, 2)])
def test_repeats_match_brute_force(spark, documents, texts, monkeypatch, shard, known):
    monkeypatch.setattr(repeats, "SHARD", shard)  # small shards have to be merged
    monkeypatch.setattr(repeats, "KNOWN", known)
    assert {r[0]: tuple(r[1:]) for r in repeats.document_repeats(documents).collect()} == left_by_brute_force(texts)


def test_repeats_of_a_common_passage_with_many_copies_of_one_context(spark):
    rng = random.Random(11)
    passage = words(rng, "aa", 60)[:100]
    variants = [words(rng, "bb", 40)[:80] + passage + words(rng, "bb", 40)[:80] for _ in range(repeats.KNOWN + 1)]
    names, hashes, docs, *_ = repeats.segments([(i, 0, t.encode()) for i, t in enumerate(variants)])
    values, counts = np.unique(names, return_counts=True)
    shared = names == values[counts.argmax()]
    assert len(set(hashes[shared])) == len(variants)
    least = docs[shared][hashes[shared].argmin()]
    texts = variants + [variants[least]] * repeats.KNOWN
    data = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    assert {r[0]: tuple(r[1:]) for r in repeats.document_repeats(data).collect()} == left_by_brute_force(texts)


def test_pieces_restore_every_text_and_have_the_best_score(documents, texts):
    data = pieces.read_model()
    rows = pieces.encode_texts(documents, data)
    assert {r.restored for r in rows.collect()} == {True, None}
    assert {r.doc_id: r.text for r in pieces.decode_texts(rows, data).collect()} == {i * 3: t for i, t in enumerate(texts)}
    sentencepiece = pytest.importorskip("sentencepiece")
    spec = pieces.proto.ModelProto.FromString(data)
    spec.trainer_spec.model_type = pieces.proto.TrainerSpec.UNIGRAM
    for i, piece in enumerate(spec.pieces):
        if piece.type in (1, 4):
            piece.type, piece.score = 1, -math.log(i + 1)
    library, ours = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString()), pieces.PieceModel(data)
    for text in texts[:40]:
        a, b = ours.encode(text).tolist(), library.encode(text)
        assert abs(sum(math.log(i + 1) for i in a) - sum(math.log(i + 1) for i in b)) < 1e-2


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, lang, 30), lang) for i in range(60) for lang in SYLLABLES]
    data = spark.createDataFrame(rows + [(99, None, "aa"), (98, "12 !", None), (97, "½ ² ①", None)],
                                 "id long, text string, lang string")
    model = language.fit_languages(data.where("id < 40"))
    got = language.identify_languages(data.where("id >= 40"), model).collect()
    assert all(r.lang_pred == r.lang for r in got if r.id < 97) and all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in got if r.id >= 97] == ["und"] * 3
    untaught = language.fit_languages(data.limit(0))
    assert untaught[0] == [] and {r.lang_pred for r in language.identify_languages(data, untaught).collect()} == {"und"}


def test_every_language_is_learned_and_copies_do_not_crowd_out_others(spark):
    names = {f"l{i:03}": chr(0x4E00 + i) for i in range(501)}
    rows = [(f"{letter * 3} {letter * 2}{n}", lang) for lang, letter in names.items() for n in range(3)]
    rows += [("aaa aab", "copied")] * 3_000 + [(f"zz{'xyzw'[i % 4]} zz", "copied") for i in range(4)]
    data = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_languages(data)
    asked = spark.createDataFrame([(letter * 3, lang) for lang, letter in names.items()] + [("zzx", "copied")], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in language.identify_languages(asked, model).collect())


def test_scores_and_pieces_stay_the_same_when_workers_forget(spark, monkeypatch):
    texts = [words(random.Random(i), "aa" if i % 2 else "bb", 40) for i in range(60)]
    model = language.fit_languages(spark.createDataFrame([(t, "ab"[i % 2]) for i, t in enumerate(texts[:6])], "text string, lang string"))
    data = pieces.read_model()
    found = language.WordScores(*model).judge(texts), [pieces.PieceModel(data).encode(t).tolist() for t in texts]
    monkeypatch.setattr(language, "REMEMBERED", 2_000)
    monkeypatch.setattr(pieces, "REMEMBERED", 2_000)
    scores, short = language.WordScores(*model), pieces.PieceModel(data)
    assert ([x for t in texts for x in scores.judge([t])], [short.encode(t).tolist() for t in texts]) == found
    assert len(scores) < scores.known + 60 and len(short) < 60


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16))
    x[200:260] = x[7] + rng.normal(scale=0.05, size=(60, 16))
    x[260:270] = x[8]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(300, None), (301, [0.0] * 16), (302, [math.nan] * 16), (303, [None] * 16), (304, [1.0, 2.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), x


def test_vector_links_match_brute_force(embeddings):
    frame, x = embeddings
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in vectors.embedding_links(frame).collect()}
    assert [got[i].n_links for i in range(300)] == near.sum(1).tolist()
    assert got[230].component_id == 7 and got[265].component_id == 8
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 305))


def test_top_k_matches_brute_force(embeddings):
    frame, x = embeddings
    steps = np.floor(x * 256)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.embedding_neighbours(frame.where("vec_id < 300")).collect()}
    for q in range(0, 300, 50):
        best = sorted((-int(steps[q] @ steps[i]), i) for i in range(300) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_archives_round_trip_and_damage_is_named(spark, tmp_path):
    html = ["<p>" + "x" * 200, "<p>" + "x" * 200, "short", "short", None, "é\r\n\r\nWARC/1.1\r\n" * 20]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    folder = new_work_dir(spark, "archives")
    warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert [got[i].record_type for i in range(6)] == ["response", "revisit"] + ["response"] * 4 and got[1].refers_to == 0
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].problem) == (len(raw), hashlib.sha256(raw).hexdigest(), None)
        assert i == 1 or bytes(got[i].payload) == raw
    whole = warc.record(1, "u", "text", hashlib.sha256(b"text").hexdigest(), None, "d")
    (tmp_path / "a.warc.gz").write_bytes(whole + whole[:-20])
    assert [r.problem for r in warc.read_archives(spark, str(tmp_path)).collect()] == [None, "cut off"]


def test_long_archives_are_divided(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 500)
    monkeypatch.setattr(warc, "ARCHIVE", 2_000)
    pages = spark.range(60).selectExpr("id as page_id", "'u' as url", "sha2(string(id), 512) as html").coalesce(1)
    folder = new_work_dir(spark, "archives")
    warc.write_archives(pages, folder)
    files = spark.read.format("binaryFile").load(folder)
    assert files.count() > 5 and files.agg(F.max("length")).first()[0] < 6_000
    got = warc.read_archives(spark, folder).orderBy("page_id").collect()
    assert [(r.page_id, r.problem) for r in got] == [(i, None) for i in range(60)]


def test_columns_that_are_named_like_results_or_steps(spark):
    rows = spark.range(50).selectExpr("id", "id % 7 as shard", "'c' as curve", "id as slot", "id as rank")
    placed = sharding.hilbert_shards(rows, ["shard", "id"], 5, ties=["id"])
    assert sorted(placed.columns) == sorted(rows.columns) and placed.select("shard", "slot").distinct().count() == 50
    assert placed.where("id <> rank").count() == 0 and {r.shard for r in placed.collect()} == set(range(5))
    names = ["directory", "best", "near", "above", "given", "file", "key", "notice", "license"]
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License."), ("a/b.py", "")], "path string, text string")
    got = licences.file_licences(files.select("*", *(F.lit(n).alias(n) for n in names)))
    assert {(r.path, r.license, r.inherited_from, r.directory, r.best, r.file) for r in got.collect()} == {
        ("a/LICENSE", "MIT", None, "directory", "best", "file"), ("a/b.py", "MIT", "a", "directory", "best", "file")}
    assert licences.file_licences(files.limit(0)).count() == 0


def test_licences_come_from_notices_then_from_directories_above(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "nothing here"), ("a/b/y.py", None),
            ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("d/x.py", "a licence to talk about cats and dogs"),
            ("a/b/c/d/COPYING", "Licensed under CC BY-NC 4.0."), ("a/b/c/d/e/f.py", "")]
    got = {r.path: (r.license, r.inherited_from) for r in licences.file_licences(
        spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.py": ("MIT", "a"), "a/b/y.py": ("MIT", "a"), "a/b/z.py": ("Apache-2.0", None),
        "d/x.py": (None, None), "a/b/c/d/COPYING": ("CC-BY-NC-4.0", None), "a/b/c/d/e/f.py": ("CC-BY-NC-4.0", "a/b/c/d")}


def test_licence_texts_and_wrapped_headers_are_recognised(spark):
    texts = dict(reversed(licences.licence_texts()))  # the first of each licence is its whole text
    gpl = """#!/bin/sh
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
echo
"""
    bsd = "/*\n * Copyright 2020 A. Nyone\n *\n * " + texts["BSD-3-Clause"].replace("\n", "\n * ") + "\n */\nint x;"
    rows = [(f"{name}/LICENSE", f"Copyright 2020 A. Nyone\n\n{text}") for name, text in texts.items()]
    rows += [("MIT/own/LICENSE.txt", "All rights reserved. Ask us before you use a licence of this."), ("MIT/own/a/x.c", "int x;"),
             ("MIT/license.py", "x = 1"), ("MIT/y.py", "y = 1"), ("two.sh", gpl.format(2)), ("three.sh", gpl.format(3)), ("x.c", bsd)]
    got = {r.path: r.license for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {f"{name}/LICENSE": name for name in texts} | {
        "MIT/own/LICENSE.txt": None, "MIT/own/a/x.c": None, "MIT/license.py": "MIT", "MIT/y.py": "MIT",
        "two.sh": "GPL-2.0", "three.sh": "GPL-3.0", "x.c": "BSD-3-Clause"}


def test_empty_tables_give_empty_results(documents, embeddings, spark):
    none, no_vectors = documents.limit(0), embeddings[0].limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for out in (sharding.document_shards(none), mixing.mixed_sizes(none), mixing.mixed_documents(none),
                similarity.document_classes(none), repeats.document_repeats(none), language.document_languages(none),
                vectors.embedding_links(no_vectors), nearest.embedding_neighbours(no_vectors), warc.archived_pages(pages)):
        assert out.count() == 0
