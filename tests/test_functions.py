import datetime as dt
import math

from pyspark.sql import functions as F

from civicbeat.functions import (
    calendar_columns,
    celsius_tenths_to_fahrenheit,
    day_key,
    divide_by_inch,
    parse_decimal_text,
    parse_integer_text,
    round2_half_even,
    utc_day,
    web_mercator_x,
    web_mercator_y,
)
from civicbeat.plans.dimensions import date_dim


def test_calendar_first_days(spark):
    rows = date_dim(spark).orderBy("full_date").limit(5).collect()
    got = [(r.date_id, r.year_week, r.year_day, r.week_day, r.day_name, r.day_is_weekday) for r in rows]
    assert got == [
        ("20050101", 0, 1, "6", "Saturday", 0),
        ("20050102", 1, 2, "0", "Sunday", 0),
        ("20050103", 1, 3, "1", "Monday", 1),
        ("20050104", 1, 4, "2", "Tuesday", 1),
        ("20050105", 1, 5, "3", "Wednesday", 1),
    ]
    first = rows[0]
    assert (first.year, first.fiscal_year, first.fiscal_qtr, first.month, first.month_name) == (
        2005, 2005, "1", 1, "January")


def test_calendar_size_and_week_edges(spark):
    cal = date_dim(spark)
    assert cal.count() == 7306
    picked = cal.where(F.col("full_date").isin(dt.date(2005, 1, 1), dt.date(2012, 2, 29), dt.date(2012, 12, 31)))
    got = sorted((r.full_date, r.year_week, r.year_day) for r in picked.collect())
    assert got == [(dt.date(2005, 1, 1), 0, 1), (dt.date(2012, 2, 29), 9, 29), (dt.date(2012, 12, 31), 53, 31)]


def test_calendar_columns_types(spark):
    df = spark.createDataFrame([(dt.date(2019, 2, 1),)], "d date").select(*calendar_columns(F.col("d")))
    assert df.schema.simpleString() == (
        "struct<date_id:string,full_date:date,year:bigint,year_week:bigint,year_day:bigint,"
        "fiscal_year:bigint,fiscal_qtr:string,month:bigint,month_name:string,week_day:string,"
        "day_name:string,day_is_weekday:bigint>")


def test_unit_conversions_match_logged_values(spark):
    df = spark.createDataFrame([(-33, 122), (-106, 0), (-56, 0), (-50, 0), (-133, 0), (0, 254)], "t long, p long")
    rows = df.select(celsius_tenths_to_fahrenheit(F.col("t")).alias("f"), divide_by_inch(F.col("p")).alias("i")).collect()
    assert [round(r.f, 5) for r in rows[:5]] == [26.06, 12.92, 21.92, 23.0, 8.06]
    assert round(rows[0].i, 5) == 4.80315
    assert rows[5].i == 10.0


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-1.005,), (None,)], "x double")
    got = [r.r for r in df.select(round2_half_even(F.col("x")).alias("r")).collect()]
    assert got[0] == 0.12 and got[2] == 2.5 and got[4] is None


def test_spreadsheet_number_parsing(spark):
    df = spark.createDataFrame(
        [(" 76.6% ",), ("0.548",), ("n/a",), ("",), (None,), ("81.0 ",), ("1e5",), ("-3.",), (".5",)], "t string")
    got = [r.v for r in df.select(parse_decimal_text(F.col("t")).alias("v")).collect()]
    assert got == [76.6, 0.548, None, None, None, 81.0, None, -3.0, 0.5]
    ints = [r.v for r in df.select(parse_integer_text(F.lit(" 2011 ")).alias("v")).limit(1).collect()]
    assert ints == [2011]


def test_utc_day_ignores_session_zone(spark):
    instant = dt.datetime(2019, 2, 1, 23, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert df.select(day_key(utc_day(F.col("ts")))).first()[0] == "20190201"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_web_mercator(spark):
    df = spark.createDataFrame([(0.0, 0.0), (41.88, -87.63)], "lat double, lon double")
    rows = df.select(web_mercator_x(F.col("lon")).alias("x"), web_mercator_y(F.col("lat")).alias("y")).collect()
    assert abs(rows[0].x) < 1e-9 and abs(rows[0].y) < 1e-9
    r = 6378137.0
    assert math.isclose(rows[1].x, r * math.radians(-87.63))
    assert math.isclose(rows[1].y, r * math.log(math.tan(math.pi / 4 + math.radians(41.88) / 2)))


def test_calendar_matches_strftime_on_every_day(spark):
    import duckdb

    from tests.compare import diff

    want = duckdb.sql("""
        SELECT strftime(d, '%Y%m%d'), d, year(d), CAST(strftime(d, '%U') AS BIGINT), day(d), year(d),
               CAST(quarter(d) AS VARCHAR), month(d), strftime(d, '%B'), strftime(d, '%w'), strftime(d, '%A'),
               CASE WHEN dayofweek(d) IN (0, 6) THEN 0 ELSE 1 END
        FROM (SELECT CAST(unnest(generate_series(DATE '2005-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS d)
    """).fetchall()
    assert diff([tuple(r) for r in date_dim(spark).collect()], want) is None
