"""State of incremental jobs in Parquet tables partitioned by ``bucket``, a hash of the key.

A micro-batch reads the buckets that its keys fall in, merges, and replaces
just those.  Structured Streaming's checkpoint keeps the progress and delivers
a batch again if a run stopped before its end.  So that this is harmless even
halfway through a replacement, merged buckets are first staged below the
state's folder, under the batch's number; a batch that finds them there only
repeats the replacement, which may happen any number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicbeat.sources.storage import remove_folders

# Buckets of a state.  More of them narrow what a small batch rewrites; large ones are written by several tasks.
BUCKETS = 16


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_state(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame | None = None) -> DataFrame:
    """The stored rows; with ``keys``, which has a ``bucket``, only those of its buckets."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
    if keys is not None:
        stored = stored.where(F.col("bucket").isin([r["bucket"] for r in keys.select("bucket").distinct().collect()]))
    return stored.drop("bucket")


def is_staged(spark: SparkSession, root: str, batch_id: int, tables: list[str]) -> bool:
    """Whether an earlier run has merged this batch completely, but may not have replaced all buckets."""
    return all(_exists(spark, f"{root}/merged/{batch_id}/{name}/_SUCCESS") for name in tables)


def replace_buckets(spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame] | list[str]) -> None:
    """Replace, in the tables below ``root``, the buckets that the merged ``tables`` have rows of.

    Give only the tables' names for a batch that ``is_staged``.
    """
    staged = f"{root}/merged/{batch_id}"
    if isinstance(tables, dict):
        for name, merged in tables.items():
            merged.write.mode("overwrite").parquet(f"{staged}/{name}")
    for name in tables:
        # Rows of one bucket are written together; adaptive execution deals large buckets to several tasks.
        (spark.read.parquet(f"{staged}/{name}").hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{root}/{name}"))
    if isinstance(tables, dict):
        remove_folders(spark, [staged])
