"""Incremental incident jobs: the stored current state, daily district
counts, and the incident fact appended per batch, each fed by the landing
read as a stream of files.

All three rest on the same merge rule as the batch extract: per
``unique_key`` the version with the greatest ``updated_on`` wins, repeated
deliveries change nothing, and a late version replaces an earlier one
whenever it arrives.  A run without new files reads no incidents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicbeat import settings
from civicbeat.functions.dates import day_key, utc_day
from civicbeat.operators.joins import measured_lookup
from civicbeat.operators.keys import ranked_ids
from civicbeat.operators.quality import drop_missing
from civicbeat.operators.versions import latest_of_repeated, latest_per_key
from civicbeat.plans.extract import CODE_COLUMNS, EXTRACT_COLUMNS, INCIDENT_COLUMNS, LOCATION_COLUMNS
from civicbeat.sources.landing import INCIDENT_RECORDS_SCHEMA
from civicbeat.sources.storage import collect_stages, remove_folders, stage
from civicbeat.streaming.source import run_stream, start_stream
from civicbeat.streaming.state import BUCKETS, bucket_of, is_staged, read_state, replace_buckets


# ------------------------------------------------------ stored current state

def merge_incidents(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, buckets: int = BUCKETS) -> None:
    """Merge one batch of deliveries into the stored current incidents."""
    if is_staged(spark, root, batch_id, ["incidents"]):
        return replace_buckets(spark, root, batch_id, ["incidents"])
    stored = read_state(spark, f"{root}/incidents", INCIDENT_RECORDS_SCHEMA, batch.select(bucket_of("unique_key", buckets)))
    merged = latest_per_key(stored.unionByName(batch), ["unique_key"], "updated_on",
                            [c for c in INCIDENT_COLUMNS if c != "unique_key"])
    replace_buckets(spark, root, batch_id, {"incidents": merged.withColumn("bucket", bucket_of("unique_key", buckets))})


def upsert_incidents(spark: SparkSession, landing_path: str, state_dir: str, buckets: int = BUCKETS,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge all newly landed files into the current incidents stored at ``state_dir``; return these.

    Files are merged in the order they landed, ``max_files_per_trigger`` at
    once.  ``buckets`` must be the same in every run.
    """
    run_stream(spark, landing_path, f"{state_dir}/checkpoint", INCIDENT_RECORDS_SCHEMA,
               lambda batch, n: merge_incidents(spark, state_dir, batch, n, buckets), max_files_per_trigger)
    return read_state(spark, f"{state_dir}/incidents", INCIDENT_RECORDS_SCHEMA)


# ------------------------------------------------- daily counts from a stream

CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("updated_on", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("district", T.LongType()),
    T.StructField("arrest", T.BooleanType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("district", T.LongType()),
    T.StructField("incidents", T.LongType()),
    T.StructField("arrests", T.LongType()),
])


def _year() -> F.Column:
    return F.year("day").alias("bucket")


def apply_count_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch into the stored contributions and counts.

    Only incidents whose incoming version is newer than the stored one
    change the counts: their old contribution is subtracted and the new one
    added, so a revision moves an incident rather than counting it twice.
    Counts are stored by year, and only the years concerned are rewritten.
    """
    if is_staged(spark, root, batch_id, ["contributions", "counts"]):
        return replace_buckets(spark, root, batch_id, ["contributions", "counts"])
    incoming = latest_per_key(
        batch.select("unique_key", "updated_on", utc_day(F.col("date")).alias("day"), "district", "arrest"),
        ["unique_key"], "updated_on", ["updated_on", "day", "district", "arrest"])
    stored = read_state(spark, f"{root}/contributions", CONTRIBUTION_SCHEMA, batch.select(bucket_of("unique_key", BUCKETS)))
    both = stored.withColumn("sign", F.lit(-1)).unionByName(incoming.withColumn("sign", F.lit(1)))
    # Per incident: the stored contribution, and the one that holds from now on (the stored one, unless a newer came).
    one = F.struct("updated_on", -F.col("sign"), "day", "district", "arrest")
    pairs = both.groupBy("unique_key").agg(
        F.max(F.when(F.col("sign") < 0, one)).alias("old"), F.max(one).alias("new"))
    changes = pairs.where(F.col("old").isNull() | (F.col("old.updated_on") < F.col("new.updated_on"))).select(F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("c")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("c"))))).where(
        "c is not null").select("c.day", "c.district", F.col("sign").cast("bigint").alias("incidents"),
                                F.when(F.col("c.arrest"), F.col("sign")).otherwise(0).cast("bigint").alias("arrests"))
    changes = changes.groupBy("day", "district").agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))
    changes = changes.persist()
    try:
        counts = read_state(spark, f"{root}/counts", COUNTS_SCHEMA, changes.select(_year())).unionByName(changes).groupBy(
            "day", "district").agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))
        replace_buckets(spark, root, batch_id, {
            "contributions": pairs.select("unique_key", "new.updated_on", "new.day", "new.district", "new.arrest",
                                          bucket_of("unique_key", BUCKETS)),
            "counts": counts.withColumn("bucket", _year())})
    finally:
        changes.unpersist()


def start_daily_district_counts(spark: SparkSession, landing_path: str, state_dir: str,
                                processing_time: str = "1 minute",
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the district counts up to date as files land; returns the running query.

    The current counts are ``read_district_counts(spark, state_dir)`` at any time.
    """
    return start_stream(spark, landing_path, f"{state_dir}/checkpoint", INCIDENT_RECORDS_SCHEMA,
                        lambda batch, n: apply_count_batch(spark, state_dir, batch, n), max_files_per_trigger, processing_time)


def read_district_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The district counts stored by a counting stream."""
    return read_state(spark, f"{state_dir}/counts", COUNTS_SCHEMA).where("incidents > 0")


def daily_district_counts(spark: SparkSession, landing_path: str, state_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the counting stream over everything landed so far; return the counts."""
    run_stream(spark, landing_path, f"{state_dir}/checkpoint", INCIDENT_RECORDS_SCHEMA,
               lambda batch, n: apply_count_batch(spark, state_dir, batch, n), max_files_per_trigger)
    return read_district_counts(spark, state_dir)


# --------------------------------------------------- incident fact appending

SEEN_SCHEMA = T.StructType([T.StructField("unique_key", T.LongType()),
                            T.StructField("updated_on", T.TimestampType())])
LOCATION_DIM_SCHEMA = T.StructType(
    [T.StructField("location_id", T.LongType())]
    + [f for f in INCIDENT_RECORDS_SCHEMA.fields if f.name in LOCATION_COLUMNS])
CODE_DIM_SCHEMA = T.StructType(
    [T.StructField("code_id", T.LongType())]
    + [f for f in INCIDENT_RECORDS_SCHEMA.fields if f.name in CODE_COLUMNS])
APPENDED_FACT_SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("updated_on", T.TimestampType()),
    T.StructField("date_id", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("code_id", T.LongType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("description", T.StringType()),
])


def _log(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """What the batches (``before`` a given one) have written to ``path``, a folder for each."""
    batches = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        written = spark.read.schema(batches).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)
    return (written if before is None else written.where(F.col("batch_id") < before)).drop("batch_id")


def _new_keys(dim: DataFrame, rows: DataFrame, columns: list[str], id_col: str, name: str) -> DataFrame:
    """The key tuples of ``rows`` that ``dim`` lacks, numbered after its largest id in key order."""
    keys = rows.select(*columns).distinct()
    cond = None
    for c in columns:
        term = keys[c].eqNullSafe(dim[c])
        cond = term if cond is None else cond & term
    top = dim.agg(F.coalesce(F.max(id_col), F.lit(settings.FIRST_SURROGATE_ID - 1)).alias("m")).first()["m"]
    return ranked_ids(keys.join(dim, cond, "left_anti"), columns, id_col, start=int(top) + 1, name=f"stream_{name}")


def apply_fact_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Append the newly landed incident versions of one micro-batch to the fact.

    A version is appended when it is newer than every version seen before;
    it is kept when it lies in the warehouse's date range and has no missing
    value.  Unknown places and offence codes are appended to the dimensions,
    whose ids never change.
    """
    if is_staged(spark, root, batch_id, ["seen"]):
        return replace_buckets(spark, root, batch_id, ["seen"])
    with collect_stages() as made:
        _append_facts(spark, root, batch, batch_id)
    remove_folders(spark, made)


def _append_facts(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    # Stored once, since the dimensions, the fact and the state all read it.
    latest = stage(latest_of_repeated(batch, "unique_key", "updated_on", ["updated_on"] + EXTRACT_COLUMNS), "latest")
    seen = read_state(spark, f"{root}/seen", SEEN_SCHEMA, latest.select(bucket_of("unique_key", BUCKETS)))
    newer = latest.join(seen.withColumnRenamed("updated_on", "__seen"), "unique_key", "left") \
        .where(F.col("__seen").isNull() | (F.col("updated_on") > F.col("__seen"))).drop("__seen")
    in_range = newer.where((F.col("date") >= F.lit(settings.INCIDENT_START))
                           & (F.col("date") < F.lit(settings.INCIDENT_END)))
    placed = stage(drop_missing(in_range, EXTRACT_COLUMNS), "placed")
    # The large dimension comes last, so that its join runs once.
    for name, schema, columns, id_col in (("crime_code_dim", CODE_DIM_SCHEMA, CODE_COLUMNS, "code_id"),
                                          ("location_dim", LOCATION_DIM_SCHEMA, LOCATION_COLUMNS, "location_id")):
        known = _log(spark, f"{root}/{name}", schema, before=batch_id)
        added = f"{root}/{name}/batch_id={batch_id}"
        _new_keys(known, placed, columns, id_col, name).write.mode("overwrite").parquet(added)
        placed = measured_lookup(placed, known.unionByName(spark.read.schema(schema).parquet(added)), columns, id_col)
    fact = placed.select("unique_key", "updated_on", day_key(utc_day(F.col("date"))).alias("date_id"),
                         "location_id", "code_id", "arrest", "domestic", "description")
    fact.write.mode("overwrite").parquet(f"{root}/fact/batch_id={batch_id}")
    now = latest_per_key(seen.unionByName(latest.select("unique_key", "updated_on")), ["unique_key"], "updated_on", ["updated_on"])
    replace_buckets(spark, root, batch_id, {"seen": now.withColumn("bucket", bucket_of("unique_key", BUCKETS))})


def incident_fact_stream(spark: SparkSession, landing_path: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the appending stream over everything landed so far; return the
    appended fact rows (one per appended incident version)."""
    run_stream(spark, landing_path, f"{state_dir}/checkpoint", INCIDENT_RECORDS_SCHEMA,
               lambda batch, n: apply_fact_batch(spark, state_dir, batch, n), max_files_per_trigger)
    return _log(spark, f"{state_dir}/fact", APPENDED_FACT_SCHEMA)
