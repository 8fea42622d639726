"""The corpus pipeline, stage after stage, on rows made up here: odd ones, clashing column names, and none at all."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civicbeat.session import new_work_dir

#: Names that stages use for themselves.
CLASHES = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "size", "target", "taken", "row_id", "before", "block",
           "kept", "class_id", "score", "lang_pred", "held_out", "weight", "slot", "id", "n"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    word = lambda lang: "".join(rng.choices({"aa": ["ka", "to", "mi"], "bb": ["sz", "ow", "lu"]}[lang], k=rng.randint(1, 4)))
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    passage = text("aa", 60)
    rows = [(text(lang, rng.randint(30, 120)), lang) for lang in ("aa", "bb") for _ in range(40)]
    rows += [rows[0]] * 30 + [(rows[1][0] + " more", "aa")] + [(text("bb", 40) + "\n" + passage, "bb") for _ in range(5)]
    rows += [(None, "aa"), ("", None), ("12 34 !", None), ("½", "aa"), (text("aa", 9_000), None), ("one", "aa"), ("漢字かな交じり文", "bb")]
    frame = spark.createDataFrame([(i, t, lang, ["hot", "hot", None, "b"][i % 4], None) for i, (t, lang) in enumerate(rows)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    return frame.withColumns({c: F.lit(c) for c in CLASHES}).repartition(5)


def test_stages_keep_columns_and_do_their_work(spark, documents):
    folder = new_work_dir(spark, "corpus")
    documents.write.parquet(f"{folder}/documents.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, apply in corpus_pipeline.STAGES:
        out = corpus_pipeline.stage(apply(spark, docs, folder), name)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.schema.names == docs.schema.names
            assert all(out.where(F.col(c).isNull() | (F.col(c) != c)).isEmpty() for c in CLASHES)
        docs, left[name] = out, {r.doc_id for r in out.select("doc_id").collect()}
    ids = {r.doc_id for r in documents.select("doc_id").collect()}
    assert ids - left["language"] == {116, 117, 118, 119}  # without a letter
    assert left["language"] - left["near_duplicates"] == set(range(80, 111))  # copies of the first two
    assert left["near_duplicates"] - left["repeats"] == set()
    assert docs.where("not restored").isEmpty() and docs.count() > 0


def test_an_empty_table_passes_all_stages(spark, documents):
    folder = new_work_dir(spark, "corpus")
    documents.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
