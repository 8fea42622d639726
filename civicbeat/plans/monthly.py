"""The incident warehouse loaded month by month of ``updated_on``, with ids that never change.

Four Parquet tables, partitioned by ``load_month``, hold what each load added:

* ``incidents``: the latest version of every incident delivered in the month;
* ``location_dim`` and ``crime_code_dim``: places and offences not seen before;
* ``incident_fact``: the facts of new and revised incidents, which replace
  those of earlier loads; ``removed`` marks a fact that has no successor.

The tables as they stood after any load are thus still there.  All months that
have landed since the last run are loaded by one Spark job, not one by one:
within it, an incident's versions follow each other by month.  The load log is
written last.  A month missing there is loaded anew, which rewrites the same
rows, so a stop neither loses nor repeats a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicbeat import settings
from civicbeat.functions.dates import day_key, month_start, utc_day
from civicbeat.operators.joins import measured_lookup
from civicbeat.operators.keys import ranked_ids
from civicbeat.operators.quality import any_missing
from civicbeat.operators.versions import latest_per_key
from civicbeat.plans.extract import CODE_COLUMNS, EXTRACT_COLUMNS, INCIDENT_COLUMNS, LOCATION_COLUMNS
from civicbeat.sources.landing import INCIDENT_RECORDS_SCHEMA
from civicbeat.sources.storage import stage

# The large dimension comes last, so that its join runs once.
DIMENSIONS = {"crime_code_dim": ("code_id", CODE_COLUMNS), "location_dim": ("location_id", LOCATION_COLUMNS)}
LOG = "load_month date, delivered bigint, new_incidents bigint, revised_incidents bigint, fact_rows bigint, location_rows bigint, code_rows bigint"
FACT = ("unique_key bigint, date_id string, location_id bigint, code_id bigint, arrest boolean, domestic boolean, "
        "description string, removed boolean, load_month date")


def _schema(table: str) -> T.StructType:
    if table == "load_log":
        return T.StructType.fromDDL(LOG)
    if table == "incident_fact":
        return T.StructType.fromDDL(FACT)
    names = INCIDENT_COLUMNS if table == "incidents" else DIMENSIONS[table][1]
    own = [] if table == "incidents" else [T.StructField(DIMENSIONS[table][0], T.LongType())]
    return T.StructType([*own, *[INCIDENT_RECORDS_SCHEMA[c] for c in names], T.StructField("load_month", T.DateType())])


def read_loads(spark: SparkSession, folder: str, table: str, until: dt.date | None) -> DataFrame:
    """What the loads up to the month ``until`` added to ``table`` (None: no load yet)."""
    schema = _schema(table)
    if until is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{table}").where(F.col("load_month") <= until).select(*schema.names)


def last_load(spark: SparkSession, folder: str) -> dt.date | None:
    try:
        return spark.read.schema(_schema("load_log")).parquet(f"{folder}/load_log").agg(F.max("load_month")).first()[0]
    except AnalysisException:  # no log yet
        return None


def stored_fact(spark: SparkSession, folder: str, until: dt.date | None = None) -> DataFrame:
    """The incident fact as it stood after the load of ``until`` (default: the last one), one row per incident."""
    rows = read_loads(spark, folder, "incident_fact", until or last_load(spark, folder))
    return latest_per_key(rows, ["unique_key"], "load_month").where("not removed").drop("removed", "load_month")


def _add(rows: DataFrame, folder: str, table: str) -> None:
    # Months of a table are written together; adaptive execution deals large ones to several tasks.
    rows.hint("rebalance", "load_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "load_month").parquet(f"{folder}/{table}")


def load_months(spark: SparkSession, records: DataFrame, folder: str, before: dt.date | None = None) -> DataFrame:
    """Load all months after the last load (and ``before`` a given one); return the whole load log.

    A month must have landed completely when it is loaded: deliveries for a
    month that is in the log are not looked at again.
    """
    done = last_load(spark, folder)
    month = month_start(utc_day(F.col("updated_on")))
    landed = records.select("*", month.alias("load_month"))
    landed = landed.where(F.lit(True) if done is None else F.col("load_month") > done).where(
        F.lit(True) if before is None else F.col("load_month") < before)
    packed = F.struct("updated_on", *[c for c in INCIDENT_COLUMNS if c not in ("unique_key", "updated_on")])
    # Dealt by incident once, which serves the merge within a month and the comparison of months.
    new = landed.repartition("unique_key").groupBy("unique_key", "load_month").agg(F.max(packed).alias("v"), F.count(F.lit(1)).alias("delivered")).select(
        *[F.col("unique_key") if c == "unique_key" else F.col(f"v.{c}").alias(c) for c in INCIDENT_COLUMNS], "load_month", "delivered")
    known = latest_per_key(read_loads(spark, folder, "incidents", done), ["unique_key"], "load_month")
    fits = ((F.col("date") >= F.lit(settings.INCIDENT_START)) & (F.col("date") < F.lit(settings.INCIDENT_END))
            & ~any_missing(records, EXTRACT_COLUMNS))
    by_load = Window.partitionBy("unique_key").orderBy("load_month")
    changes = stage(
        new.unionByName(known, allowMissingColumns=True).withColumn("fits", F.coalesce(fits, F.lit(False)))
        .withColumn("had", F.lag("fits").over(by_load)).where("delivered is not null"), "changes")
    if changes.isEmpty():
        return read_loads(spark, folder, "load_log", done)

    facts, added = changes.where("fits"), {}
    for table, (id_col, columns) in DIMENSIONS.items():
        dim = read_loads(spark, folder, table, done)
        keys = facts.groupBy(*columns).agg(F.min("load_month").alias("load_month"))
        same = F.lit(True)
        for c in columns:
            same = same & keys[c].eqNullSafe(dim[c])
        start = dim.agg(F.max(id_col)).first()[0] or settings.FIRST_SURROGATE_ID - 1
        # Numbered by month, then key, so ids don't depend on how many months a run loads.
        added[table] = ranked_ids(keys.join(dim, same, "left_anti"), ["load_month", *columns], id_col, start + 1, name=table)
        _add(added[table], folder, table)
        facts = measured_lookup(facts, dim.unionByName(added[table]).drop("load_month"), columns, id_col)
    rows = facts.select("unique_key", day_key(utc_day(F.col("date"))).alias("date_id"), "location_id", "code_id", "arrest", "domestic",
                        "description", F.lit(False).alias("removed"), "load_month")
    _add(rows.unionByName(changes.where("had and not fits").select("unique_key", F.lit(True).alias("removed"), "load_month"),
                          allowMissingColumns=True), folder, "incident_fact")
    _add(changes.select(*INCIDENT_COLUMNS, "load_month"), folder, "incidents")

    # A row per month from here on.
    log = changes.groupBy("load_month").agg(
        F.sum("delivered").alias("delivered"), F.count_if(F.col("had").isNull()).alias("new_incidents"),
        F.count("had").alias("revised_incidents"),
        F.sum(F.col("fits").cast("bigint") - F.coalesce(F.col("had"), F.lit(False)).cast("bigint")).alias("fact_rows"))
    for table, name in (("location_dim", "location_rows"), ("crime_code_dim", "code_rows")):
        log = log.join(added[table].groupBy("load_month").agg(F.count(F.lit(1)).alias(name)), "load_month", "left")
    earlier = read_loads(spark, folder, "load_log", done).orderBy(F.desc("load_month")).first()
    so_far = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    _add(log.withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) + F.lit(earlier[c] if earlier else 0)
                          for c in ("fact_rows", "location_rows", "code_rows")}), folder, "load_log")
    return read_loads(spark, folder, "load_log", last_load(spark, folder))
