"""The operators as jobs on the tables ``documents``, ``embeddings`` and ``pages`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicbeat.llm import language, mixing, nearest, pieces, quality, repeats, sharding, similarity, vectors, warc, whitening


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of all documents, cut from a Hilbert curve over source, size and id."""
    return sharding.document_shards(_documents(spark, folder))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links, groups, and the one of each group to keep."""
    return vectors.embedding_links(_embeddings(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword pieces, checked by decoding them."""
    return pieces.encode_texts(_documents(spark, folder), pieces.read_model())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share most of their five-word runs: links, classes, and the one of each class to keep."""
    return similarity.document_classes(_documents(spark, folder))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    return warc.archived_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    return nearest.embedding_neighbours(_embeddings(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    return repeats.document_repeats(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, judged by a model that did not see the held-out fifth."""
    return language.document_languages(_documents(spark, folder))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return mixing.mixed_sizes(_documents(spark, folder))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it stays."""
    return quality.judge_documents(_documents(spark, folder))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whitened_embeddings(_embeddings(spark, folder))
