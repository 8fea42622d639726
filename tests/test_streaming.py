import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import data_dir
from civicbeat.functions.dates import utc_day
from civicbeat.plans import extract
from civicbeat.sources.landing import Landing
from civicbeat.streaming import incidents
from civicbeat.streaming.incidents import daily_district_counts, upsert_incidents
from civicbeat.streaming import state as stored
from civicbeat.streaming.weather import weather_stream
from tests.compare import diff


@pytest.fixture(scope="module")
def records(spark):
    return Landing(data_dir("odd")).incident_records(spark)


def _expected_counts(records):
    current = extract.current_incidents(records)
    return current.groupBy(utc_day(F.col("date")).alias("day"), "district").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest")).alias("arrests"))


def test_counts_stream_in_many_batches_with_restart(spark, records, scratch_dir):
    landing = f"{scratch_dir}/landing"
    # Random split so that later versions often arrive before earlier ones.
    shuffled = records.withColumn("__part", (F.rand(7) * 6).cast("int"))
    first = shuffled.where(F.col("__part") < 3).drop("__part")
    second = shuffled.where(F.col("__part") >= 3).drop("__part")
    first.repartition(3).write.parquet(landing)
    state = f"{scratch_dir}/state"
    daily_district_counts(spark, landing, state, max_files_per_trigger=1)
    second.repartition(3).write.mode("append").parquet(landing)
    second.limit(50).write.mode("append").parquet(landing)  # re-delivered rows
    got = daily_district_counts(spark, landing, state, max_files_per_trigger=1).collect()
    assert diff(got, _expected_counts(records).collect()) is None


def test_upsert_merges_rows_that_land_late_with_old_versions(spark, records, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    half = F.pmod(F.xxhash64("unique_key", "updated_on"), F.lit(2))
    records.where(half == 0).coalesce(2).write.parquet(landing)
    upsert_incidents(spark, landing, state)
    records.where(half == 1).coalesce(2).write.mode("append").parquet(landing)
    got = upsert_incidents(spark, landing, state).collect()
    assert diff(got, extract.current_incidents(records).collect()) is None


@pytest.mark.parametrize("stops_after", ["nothing", "a staged merge", "half a replacement"])
def test_upsert_equals_current_state_after_stops_and_growth(spark, records, scratch_dir, monkeypatch, stops_after):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    cutoff = records.agg(F.percentile_approx("updated_on", 0.5)).first()[0]
    records.where(F.col("updated_on") < F.lit(cutoff)).coalesce(1).write.parquet(landing)
    upsert_incidents(spark, landing, state)
    records.where(F.col("updated_on") >= F.lit(cutoff)).coalesce(1).write.mode("append").parquet(landing)
    replace = stored.replace_buckets

    def stops(spark, root, batch_id, tables):
        if stops_after != "nothing":
            for name, merged in tables.items():
                merged.write.parquet(f"{root}/merged/{batch_id}/{name}")
        if stops_after == "half a replacement":  # some buckets are gone when the run ends
            for bucket in (1, 2, 3):
                shutil.move(f"{root}/incidents/bucket={bucket}", f"{scratch_dir}/lost-{bucket}")
        raise InterruptedError

    monkeypatch.setattr(incidents, "replace_buckets", stops)
    with pytest.raises(StreamingQueryException):
        upsert_incidents(spark, landing, state)
    monkeypatch.setattr(incidents, "replace_buckets", replace)
    got = upsert_incidents(spark, landing, state).collect()
    assert diff(got, extract.current_incidents(records).collect()) is None


def test_a_run_without_new_files_reads_no_incidents(spark, records, scratch_dir, monkeypatch):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    records.limit(500).coalesce(1).write.parquet(landing)
    first = upsert_incidents(spark, landing, state).collect()
    monkeypatch.setattr(incidents, "merge_incidents", None)  # any batch would fail
    assert diff(upsert_incidents(spark, landing, state).collect(), first) is None


def test_weather_stream_newest_valid_fetch_wins_whatever_the_order(spark, scratch_dir):
    pages = Landing(data_dir("odd")).weather_pages(spark)
    landing = f"{scratch_dir}/pages"
    newest_first = pages.withColumn("__b", F.dense_rank().over(Window.orderBy(F.col("fetched_at").desc())) % 4)
    for b in range(4):
        newest_first.where(F.col("__b") == b).drop("__b").coalesce(1).write.mode("append").parquet(landing)
    got = weather_stream(spark, landing, f"{scratch_dir}/state", max_files_per_trigger=1).collect()
    assert diff(got, extract.weather_daily(pages).collect()) is None


def test_upsert_rewrites_only_touched_buckets(spark, records, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    records.coalesce(1).write.parquet(landing)
    before = set(upsert_incidents(spark, landing, state, buckets=64).inputFiles())
    records.limit(1).write.mode("append").parquet(landing)
    after = upsert_incidents(spark, landing, state, buckets=64)
    assert len(before) == 64 and len(before - set(after.inputFiles())) == 1
    assert diff(after.collect(), extract.current_incidents(records).collect()) is None


def test_large_buckets_are_written_by_several_tasks(spark, scratch_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    rows = spark.range(0, 200_000, 1, 8).select(F.xxhash64("id").alias("unique_key"), F.lit(0).alias("bucket"))
    try:
        spark.conf.set(size, "200k")
        stored.replace_buckets(spark, scratch_dir, 1, {"state": rows})
    finally:
        spark.conf.set(size, before)
    current = stored.read_state(spark, f"{scratch_dir}/state", rows.drop("bucket").schema)
    assert len(current.inputFiles()) > 1
    assert current.distinct().count() == 200_000


def test_weather_stream_resumes_after_a_stop(spark, scratch_dir):
    pages = Landing(data_dir("odd")).weather_pages(spark)
    landing = f"{scratch_dir}/pages"
    state = f"{scratch_dir}/state"
    half = pages.withColumn("__h", F.col("page_id") % 2)
    half.where("__h = 0").drop("__h").coalesce(2).write.parquet(landing)
    weather_stream(spark, landing, state, max_files_per_trigger=1)  # stops when caught up
    half.where("__h = 1").drop("__h").coalesce(2).write.mode("append").parquet(landing)
    got = weather_stream(spark, landing, state, max_files_per_trigger=1).collect()
    assert diff(got, extract.weather_daily(pages).collect()) is None
    from civicbeat.streaming.weather import stream_rejects

    rejected = {r.page_id: r.reason for r in stream_rejects(spark, state).collect()}
    expected = {r.page_id: r.reason for r in extract.page_rejects(extract.classify_pages(pages)).collect()}
    assert rejected == expected


def test_continuous_counting_picks_up_new_files(spark, records, scratch_dir):
    from civicbeat.streaming.incidents import read_district_counts, start_daily_district_counts

    landing = f"{scratch_dir}/landing"
    state = f"{scratch_dir}/state"
    shuffled = records.withColumn("__part", (F.rand(3) * 2).cast("int"))
    shuffled.where("__part = 0").drop("__part").coalesce(1).write.parquet(landing)
    query = start_daily_district_counts(spark, landing, state, processing_time="1 second")
    try:
        query.processAllAvailable()
        shuffled.where("__part = 1").drop("__part").coalesce(1).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_district_counts(spark, state).collect()
    assert diff(got, _expected_counts(records).collect()) is None


def test_weather_stream_later_page_without_results_removes_the_readings(spark, scratch_dir):
    pages = Landing(data_dir("odd")).weather_pages(spark)
    used = extract.weather_daily(pages).select("station_id").first()[0]
    own = pages.where(F.col("station_id") == used)
    emptied = own.where("http_status = 200").dropDuplicates(["station_id", "datatype_id", "year", "page_no"]).withColumns({
        "page_id": F.col("page_id") + 1_000_000_000, "fetched_at": F.lit("2030-01-01").cast("timestamp"),
        "body": F.lit('{"metadata": {}, "results": []}')})
    landing = f"{scratch_dir}/pages"
    own.coalesce(1).write.parquet(landing)
    assert weather_stream(spark, landing, f"{scratch_dir}/state").count() > 0
    emptied.coalesce(1).write.mode("append").parquet(landing)
    both = spark.read.parquet(landing)
    got = weather_stream(spark, landing, f"{scratch_dir}/state").collect()
    assert diff(got, extract.weather_daily(both).collect()) is None
