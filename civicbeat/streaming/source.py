"""Landed feeds read as streams of files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _files(spark: SparkSession, landing_path: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a landed feed: a folder of Parquet files, or a
    single Parquet file (then its folder is watched for that file name)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(landing_path)


def start_stream(spark: SparkSession, landing_path: str, checkpoint: str, schema: T.StructType,
                 apply: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Give ``apply`` every batch of new files with its number: until caught up, or every ``processing_time``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    writer = _files(spark, landing_path, schema, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def run_stream(spark: SparkSession, landing_path: str, checkpoint: str, schema: T.StructType,
               apply: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    start_stream(spark, landing_path, checkpoint, schema, apply, max_files_per_trigger).awaitTermination()
