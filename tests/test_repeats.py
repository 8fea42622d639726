"""The incident fact without repeated incidents."""

import datetime as dt

from civicbeat.plans.extract import EXTRACT_COLUMNS
from civicbeat.plans.model import Warehouse


def test_repeats_are_dropped_without_a_shuffle_of_their_own(spark):
    # Made up for the test: one incident twice, and others that differ from it in the hour or the place only.
    first = (True, False, "SIMPLE", "BATTERY", "08B", "STREET", 1, 2, 3, 4, "1XX A ST", 41.5, -87.5, 1.0, 2.0,
             dt.datetime(2015, 5, 1, 10))
    rows = [first, first, (*first[:-1], dt.datetime(2015, 5, 1, 11)), (*first[:9], 5, *first[10:])]
    warehouse = Warehouse(spark, "unused", staged=False)
    kinds = ["boolean"] * 2 + ["string"] * 4 + ["long"] * 4 + ["string"] + ["double"] * 4 + ["timestamp"]
    warehouse.__dict__["incidents"] = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(EXTRACT_COLUMNS, kinds)))
    fact = warehouse.incident_fact_once
    assert sorted(map(tuple, fact.collect())) == [
        ("20150501", 1000, 1000, True, False, "SIMPLE"), ("20150501", 1000, 1000, True, False, "SIMPLE"),
        ("20150501", 1001, 1000, True, False, "SIMPLE")]
    plan = fact._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "hashpartitioning" in line and "description" in line]
