"""Reports whose answers are not fixed values, checked by their properties."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicbeat import jobs
from civicbeat.operators import profile
from civicbeat.operators.quality import drop_missing
from civicbeat.plans import extract
from civicbeat.plans.extract import CODE_COLUMNS, LOCATION_COLUMNS
from civicbeat.plans.model import Warehouse
from civicbeat.sources.landing import Landing
from tests.compare import diff
from tests.helpers import data_dir


def test_approx_distinct_within_five_percent(spark):
    wh = Warehouse.open(spark, data_dir("odd"))
    got = jobs.profile_approx_distinct(spark, data_dir("odd")).collect()
    tables = wh.tables()
    assert len(got) == sum(len(df.columns) for df in tables.values())
    for r in got:
        df = tables[r.table_name]
        exact = df.select(F.count_distinct(F.col(r.column_name))).first()[0]
        assert math.floor(0.95 * exact) <= r.approx_distinct <= math.ceil(1.05 * exact), r
        assert r.row_count == df.count()


def test_approx_quartiles_rank_error(spark):
    records = Landing(data_dir("odd")).incident_records(spark)
    got = {r.column_name: r for r in profile.quartiles(records, exact=False).collect()}
    assert len(got) == 10
    for name, r in got.items():
        vals = sorted(x[0] for x in records.select(F.nanvl(F.col(name).cast("double"), F.lit(None)))
                      .where(F.col(name).isNotNull()).collect() if x[0] is not None and not math.isnan(x[0]))
        n = len(vals)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert q in set(vals)
            below = sum(1 for v in vals if v <= q)
            above = sum(1 for v in vals if v >= q)
            assert below >= p * n - 0.01 * n and above >= (1 - p) * n - 0.01 * n


def test_preview_has_at_most_five_rows_per_table(spark):
    rows = jobs.preview_head(spark, data_dir("sf0.001")).collect()
    per_table = {}
    for r in rows:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + 1
    assert set(per_table) == {"date_dim", "crime_code_dim", "location_dim", "incident_fact",
                              "unemployment_fact", "graduation_rate_fact", "weather_fact"}
    assert all(1 <= n <= 5 for n in per_table.values())


def _natural(fact, loc_dim, code_dim, extra=()):
    return (fact.join(loc_dim, "location_id").join(code_dim, "code_id")
            .select(*extra, "date_id", "arrest", "domestic", "description", *LOCATION_COLUMNS, *CODE_COLUMNS))


def test_appended_fact_matches_the_batch_fact_by_natural_keys(spark, scratch_dir):
    from civicbeat.streaming.incidents import CODE_DIM_SCHEMA, LOCATION_DIM_SCHEMA, incident_fact_stream

    records = Landing(data_dir("odd")).incident_records(spark)
    landing = f"{scratch_dir}/landing"
    # Later versions land in a later file, so each batch brings newer versions.
    ordered = records.withColumn("__b", F.ntile(3).over(Window.orderBy("updated_on")))
    for b in (1, 2, 3):
        ordered.where(F.col("__b") == b).drop("__b").coalesce(1).write.mode("append").parquet(landing)
    state = f"{scratch_dir}/state"
    appended = incident_fact_stream(spark, landing, state, max_files_per_trigger=1)
    loc = spark.read.schema(LOCATION_DIM_SCHEMA).parquet(f"{state}/location_dim")
    code = spark.read.schema(CODE_DIM_SCHEMA).parquet(f"{state}/crime_code_dim")
    assert loc.select("location_id").distinct().count() == loc.count()
    # Each incident's appended versions are distinct and the newest one is
    # the incident's current version whenever that version is clean and in range.
    versions = appended.groupBy("unique_key", "updated_on").count()
    assert versions.where("count > 1").count() == 0
    newest = appended.withColumn("__r", F.row_number().over(
        Window.partitionBy("unique_key").orderBy(F.col("updated_on").desc()))).where("__r = 1").drop("__r")
    wh = Warehouse(spark, data_dir("odd"))
    current_keys = extract.current_incidents(records, ["updated_on"] + extract.EXTRACT_COLUMNS)
    clean_current = drop_missing(extract.incidents_in_range(current_keys).select("*"), extract.EXTRACT_COLUMNS)
    assert newest.count() >= clean_current.count()
    got = _natural(newest.join(current_keys.select("unique_key", "updated_on"), ["unique_key", "updated_on"],
                               "left_semi"), loc, code).collect()
    want = _natural(wh.incident_fact, wh.location_dim, wh.crime_code_dim).collect()
    assert diff(got, want) is None
