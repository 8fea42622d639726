"""From raw documents to token ids: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicbeat.llm import language, mixing, pieces, repeats, similarity
from civicbeat.sources.storage import stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without any go."""
    found = language.identify_languages(docs, language.fit_languages(docs), language="__language", score="__score")
    return found.where(F.col("__language") != language.UNKNOWN).withColumn("lang", F.col("__language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    surplus = similarity.document_classes(docs).where("not kept").select("doc_id")
    return docs.join(surplus.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents of which nothing is left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("__others"))  # their names may be those of results
    left = repeats.without_repeats(packed, keep=("__others",)).where("n_removed < n_bytes")
    return left.select("doc_id", "text", F.length("text").cast("bigint").alias("n_chars"), "__others.*").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take of every source what its weight allows; documents may come whole, in part, or several times."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    return pieces.encode_texts(docs, pieces.read_model(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", remove_repeats),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
