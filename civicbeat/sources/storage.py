"""Staging and published tables.

``stage`` cuts lineage by writing a DataFrame as Parquet below the shared
folder and reading it back.  Later stages then reuse the stored columns
(with statistics and predicate pushdown) instead of recomputing the plan, and
a lost executor only costs the work since the last stage.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicbeat.session import new_work_dir

T = TypeVar("T")

_OPEN = threading.local()  # each thread's collectors, the innermost last


@contextmanager
def collect_stages():
    """Collect the folders that ``stage`` creates inside the block, in this thread."""
    made: list[str] = []
    collectors = _OPEN.__dict__.setdefault("collectors", [])
    collectors.append(made)
    try:
        yield made
    finally:
        collectors.pop()


def side_by_side(*work: Callable[[], T]) -> list[T]:
    """Run independent pieces of work at once, so that small Spark jobs don't wait for each other; their results in order."""
    with ThreadPoolExecutor(max(1, len(work))) as pool:
        return [future.result() for future in [pool.submit(w) for w in work]]


def stage(df: DataFrame, name: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the shared root and read it back."""
    spark = spark or df.sparkSession
    folder = new_work_dir(spark, "stage")
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    for made in _OPEN.__dict__.get("collectors", []):
        made.append(folder)
    return spark.read.parquet(path)


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders this process created (never paths from arguments or data)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)


def publish_table(df: DataFrame, name: str, folder: str) -> tuple[DataFrame, int]:
    """Replace the contents of the catalog table ``name``; return them as stored, and their number of rows.

    The contents go to a new folder below ``folder``.  Only when they are
    complete does the table switch to it, so whoever opened the table before
    can still finish reading the old ones.  Old folders stay until whoever
    runs the warehouse deletes them.  Rows are counted while writing.
    """
    spark, path = df.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    observation = Observation(f"rows_written:{name}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    stored = spark.read.parquet(path)
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]} LOCATION '{folder}'")
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return stored, int(observation.get["rows"])
