import datetime as dt
import math

from pyspark.sql import functions as F

from civicbeat.operators import profile
from civicbeat.operators.keys import ranked_ids
from civicbeat.operators.quality import cleaning_stats, drop_missing, keep_missing
from civicbeat.operators.star import StarModel, star_query
from civicbeat.operators.trend import with_trend
from civicbeat.operators.versions import latest_per_key


def test_latest_per_key_picks_greatest_version(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 3, None), (1, 2, "c"), (2, 5, "x"), (2, 5, "x"), (3, 1, "z")],
        "k long, v long, payload string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "v", ["v", "payload"]).collect())
    assert got == [(1, 3, None), (2, 5, "x"), (3, 1, "z")]


def test_cleaning_stats_counts_cells_rows_and_repeats(spark):
    rows = [(1.0, "a"), (1.0, "a"), (1.0, "a"), (None, None), (float("nan"), "b"), (2.0, "b")]
    df = spark.createDataFrame(rows, "x double, s string")
    r = cleaning_stats(df, ["x", "s"], ["s"]).first()
    assert (r.rows_in, r.null_cells, r.rows_dropped, r.rows_out) == (6, 3, 2, 4)
    assert r.duplicate_rows == 2
    assert r.duplicate_keys == 2  # keys a, a, a, b among survivors
    assert drop_missing(df, ["x", "s"]).count() == 4
    rejected = keep_missing(df, ["x", "s"]).orderBy("s").collect()
    assert sorted(tuple(r.null_columns) for r in rejected) == [("x",), ("x", "s")]


def test_cleaning_stats_without_key(spark):
    df = spark.createDataFrame([(1,), (1,), (1,)], "x long")
    r = cleaning_stats(df, ["x"]).first()
    assert (r.rows_in, r.rows_dropped, r.duplicate_rows, r.duplicate_keys) == (3, 0, 2, None)


def test_ranked_ids_independent_of_partitioning(spark):
    values = [(f"k{i % 37:02d}", float(i % 5)) for i in range(200)]
    df = spark.createDataFrame(values, "a string, b double").distinct()
    one = ranked_ids(df.coalesce(1), ["a", "b"], "id", 1000).orderBy("id").collect()
    seven = ranked_ids(df.repartition(7), ["a", "b"], "id", 1000).orderBy("id").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in seven]
    ids = [r.id for r in one]
    assert ids == list(range(1000, 1000 + len(ids)))
    keys = [(r.a, r.b) for r in one]
    assert keys == sorted(keys)


def test_ranked_ids_orders_by_code_point_with_nulls_first(spark):
    df = spark.createDataFrame([("b",), ("B",), ("é",), (None,), (" a",)], "s string")
    got = [r.s for r in ranked_ids(df, ["s"], "id", 0).orderBy("id").collect()]
    assert got == [None, " a", "B", "b", "é"]


def test_quartiles_and_moments(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    q = profile.quartiles(df, ["v"]).first()
    assert (q.p25, q.p50, q.p75) == (1.75, 2.5, 4.75)
    m = profile.moments(df, ["v"]).first()
    assert (m.n, m.mean, m.std, m.min, m.max) == (4, 4.0, 4.08, 1.0, 10.0)
    approx = profile.quartiles(df, ["v"], exact=False).first()
    assert approx.p25 in (1.0, 2.0) and approx.p50 in (2.0, 3.0) and approx.p75 in (3.0, 10.0)


def test_storage_size_counts_utf8_bytes(spark):
    df = spark.createDataFrame([("a", 1), ("é", None), (None, 3)], "s string, n long")
    rows = {r.column_name: r for r in profile.storage_size(df).collect()}
    assert rows["s"].col_memory * 1048576 == 3
    assert rows["n"].col_memory * 1048576 == 24
    assert math.isclose(rows["s"].pct_of_total_memory + rows["n"].pct_of_total_memory, 100.0)
    assert rows["n"].col_data_type == "bigint"


def test_profile_of_text_only_table_has_null_statistics(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    r = profile.profile_table(df).first()
    assert r["count"] == 3 and r.non_null_values == 2 and r.unique_values_count == 2
    assert r.mean is None and r.p50 is None and r["max"] is None


def test_trend_skips_null_points(spark):
    pts = spark.createDataFrame([("m", 0.0, 1.0), ("m", 1.0, 3.0), ("m", 2.0, None), ("m", 3.0, 7.0),
                                 ("flat", 5.0, 1.0), ("flat", 5.0, 2.0)], "s string, x double, y double")
    rows = {(r.s, r.x): r for r in with_trend(pts, ["s"], "x", "y").collect()}
    assert math.isclose(rows[("m", 0.0)].slope, 2.0) and math.isclose(rows[("m", 0.0)].intercept, 1.0)
    assert math.isclose(rows[("m", 2.0)].fitted, 5.0)
    assert rows[("flat", 5.0)].slope is None and rows[("flat", 5.0)].fitted is None


def _toy_model(spark):
    facts = spark.createDataFrame(
        [("20190101", None, 1000, 1000, True, False, "d", None, None, None, "incident_fact"),
         ("20190101", None, 1001, 1000, False, False, "d", None, None, None, "incident_fact"),
         ("20190102", None, 1000, 1001, None, False, "d", None, None, None, "incident_fact"),
         ("20190101", 4.5, None, None, None, None, None, None, None, None, "unemployment_fact"),
         ("20190103", 4.5, None, None, None, None, None, None, None, None, "unemployment_fact")],
        "date_id string, unemployment_rate double, location_id long, code_id long, arrest boolean, "
        "domestic boolean, description string, grad_rate double, temp double, prcp double, table_name string")
    from civicbeat.plans.dimensions import date_dim
    loc = spark.createDataFrame([(1000, "STREET", 1, 1, 1, 111, "B1", 41.0, -87.0, 1.0, 2.0),
                                 (1001, "PARK", 1, 2, 1, 112, "B2", 41.1, -87.1, 1.0, 2.0)],
                                "location_id long, location_description string, community_area long, "
                                "district long, ward long, beat long, block string, latitude double, "
                                "longitude double, x_coordinate double, y_coordinate double")
    codes = spark.createDataFrame([(1000, "14", "DAMAGE"), (1001, "18", "NARCOTICS")],
                                  "code_id long, fbi_code string, primary_type string")
    return StarModel(facts, date_dim(spark), loc, codes)


def test_star_query_joins_only_named_dimensions(spark):
    model = _toy_model(spark)
    by_month = star_query(model, [("full_date", "month")],
                          [("crimes", "count", "code_id"), ("rate", "max", "unemployment_rate")]).collect()
    assert [(r.month_start, r.crimes, r.rate) for r in by_month] == [(dt.date(2019, 1, 1), 3, 4.5)]
    by_district = star_query(model, ["district"], [("pct", "pct_true", "arrest"), ("n", "count_rows")])
    got = sorted((r.district, r.pct, r.n) for r in by_district.collect())
    assert got == [(1, 100.0, 2), (2, 0.0, 1)]  # the NULL arrest counts in neither side
    place = star_query(model, ["ward"], [("place", "attr", "location_description")]).first()
    assert place.place == "*"
    only_nulls = star_query(model, ["primary_type"], [("pct", "pct_true", "arrest")],
                            [("primary_type", "==", "NARCOTICS")]).first()
    assert only_nulls.pct is None


def test_lookup_splits_heavy_keys_and_matches_plain_join(spark):
    from civicbeat.operators import joins

    rows = spark.createDataFrame([("hot", 1)] * 500 + [(f"k{i}", i) for i in range(50)] + [(None, 7)] * 3,
                                 "key string, v long")
    dim = spark.createDataFrame([(1000 + i, k) for i, k in enumerate(["hot", None] + [f"k{i}" for i in range(50)])],
                                "id long, key string")
    counts = rows.groupBy("key").count()
    size, total = joins.key_totals(counts, "count")
    # 52 keys: two slots of 8 bytes each and 143 characters.
    assert (size, total) == (975, 553)
    heavy = joins.heavy_keys(counts, ["key"], "count", total, share=0.1)
    assert sorted(r.key for r in heavy.collect()) == ["hot"]
    split = joins.lookup_id(rows, dim, ["key"], "id", heavy=heavy)
    plain = joins.lookup_id(rows, dim, ["key"], "id")
    whole = joins.lookup_id(rows, dim, ["key"], "id", dim_bytes=size)
    def rows_of(df):
        return sorted((str(r.key), r.v, r.id) for r in df.collect())

    want = rows_of(plain)
    assert len(want) == 553
    assert rows_of(split) == want
    assert rows_of(whole) == want


def test_forecast_has_twelve_months_even_without_a_fit(spark):
    from civicbeat.plans.kpis import forecast

    one = spark.createDataFrame([(dt.date(2019, 1, 1), 5, 4.0)], "month_start date, crime_count long, unemployment_rate double")
    rows = forecast(one).collect()
    assert len(rows) == 12 and all(r.forecast is None and r.slope is None for r in rows)
    assert rows[0].month_start == dt.date(2020, 1, 1) and rows[-1].month_start == dt.date(2020, 12, 1)
    none = one.where("false")
    assert forecast(none).count() == 12
    two = spark.createDataFrame([(dt.date(2019, 1, 1), 1, None), (dt.date(2019, 1, 3), 5, None)],
                                "month_start date, crime_count long, unemployment_rate double")
    r = forecast(two).first()
    assert math.isclose(r.slope, 2.0) and math.isclose(r.forecast, r.intercept + 2.0 * 18262)
