"""Weather pages parsed continuously into daily station readings.

Each micro-batch of landed pages is classified once: unusable pages go to the
quarantine with their reason.  Of the valid ones, a table keeps the latest
fetch of every request with its readings, in buckets of stations; a fetch that
is overtaken, even by one that arrived before it, goes to the quarantine too.
Daily values are recomputed for the buckets that a batch touched, so the daily
table always equals the batch computation over every page landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicbeat import settings
from civicbeat.functions.dates import local_day
from civicbeat.functions.numbers import celsius_tenths_to_fahrenheit, divide_by_inch
from civicbeat.plans.extract import REQUEST_KEYS, classify_pages
from civicbeat.sources.landing import WEATHER_PAGES_SCHEMA
from civicbeat.streaming.source import run_stream, start_stream
from civicbeat.streaming.state import BUCKETS, bucket_of, is_staged, read_state, replace_buckets

PAGES_SCHEMA = T.StructType([
    *[f for f in WEATHER_PAGES_SCHEMA.fields if f.name in ("page_id", *REQUEST_KEYS, "fetched_at")],
    T.StructField("readings", T.ArrayType(T.StructType([
        T.StructField("day", T.DateType()), T.StructField("value", T.DoubleType())]))),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("prcp", T.DoubleType()),
])
REJECT_COLUMNS = ["page_id", "station_id", "datatype_id", "year", "fetched_at"]


def _readings() -> F.Column:
    """The day and value of every result of the page's own datatype."""
    field = lambda r, name, kind: F.try_variant_get(r, f"$.{name}", kind)
    own = F.filter("results", lambda r: field(r, "datatype", "string") == F.col("datatype_id"))
    return F.transform(own, lambda r: F.struct(
        local_day(field(r, "date", "string").try_cast("timestamp_ntz")).alias("day"), field(r, "value", "double").alias("value")))


def apply_page_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    if is_staged(spark, root, batch_id, ["pages", "daily"]):
        return replace_buckets(spark, root, batch_id, ["pages", "daily"])
    classified = classify_pages(batch).withColumn("readings", _readings()).select(
        *[f.name for f in PAGES_SCHEMA.fields], "reason").persist()
    try:
        valid = classified.where(F.col("reason").isNull()).drop("reason")
        bucket = bucket_of("station_id", BUCKETS)
        both = read_state(spark, f"{root}/pages", PAGES_SCHEMA, valid.select(bucket)).unionByName(valid)
        latest = both.groupBy(*REQUEST_KEYS).agg(F.max("fetched_at").alias("__latest"))
        same = [both[k].eqNullSafe(latest[k]) for k in REQUEST_KEYS]
        known = both.join(latest, same).select(both["*"], "__latest").withColumn("overtaken", F.col("fetched_at") < F.col("__latest"))
        classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS, "reason").unionByName(
            known.where("overtaken").select(*REJECT_COLUMNS, F.lit("superseded").alias("reason"))).write.mode(
            "overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        used = known.where("not overtaken").drop("__latest", "overtaken")
        value = F.col("r.value")
        daily = used.select("station_id", "datatype_id", F.explode("readings").alias("r")).where("r.day is not null").groupBy(
            "station_id", F.col("r.day").alias("date")).agg(
            F.avg(F.when(F.col("datatype_id") == settings.TEMPERATURE, celsius_tenths_to_fahrenheit(value))).alias("temp"),
            F.avg(F.when(F.col("datatype_id") == settings.PRECIPITATION, divide_by_inch(value))).alias("prcp"))
        # A row without a date replaces the readings of a bucket that has none left.
        daily = daily.unionByName(valid.select("station_id").distinct(), allowMissingColumns=True)
        replace_buckets(spark, root, batch_id, {"pages": used.withColumn("bucket", bucket), "daily": daily.withColumn("bucket", bucket)})
    finally:
        classified.unpersist()


def start_weather_stream(spark: SparkSession, landing_path: str, state_dir: str,
                         processing_time: str = "1 minute",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the daily table up to date as pages land; returns the running query.

    The daily table is ``read_weather_daily(spark, state_dir)`` at any time.
    """
    return start_stream(spark, landing_path, f"{state_dir}/checkpoint", WEATHER_PAGES_SCHEMA,
                        lambda batch, n: apply_page_batch(spark, state_dir, batch, n), max_files_per_trigger, processing_time)


def read_weather_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily table written so far by a weather stream."""
    return read_state(spark, f"{state_dir}/daily", DAILY_SCHEMA).where(F.col("date").isNotNull())


def weather_stream(spark: SparkSession, landing_path: str, state_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the page stream over everything landed so far; return the daily table."""
    run_stream(spark, landing_path, f"{state_dir}/checkpoint", WEATHER_PAGES_SCHEMA,
               lambda batch, n: apply_page_batch(spark, state_dir, batch, n), max_files_per_trigger)
    return read_weather_daily(spark, state_dir)


def stream_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Pages the stream set aside: unusable ones and superseded fetches."""
    return spark.read.parquet(f"{state_dir}/rejects").drop("batch_id")
