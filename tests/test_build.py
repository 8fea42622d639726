import pytest
from civicbeat.plans.kpis import arrest_rate, crimes_vs_unemployment
from civicbeat.plans.model import Warehouse
from tests.compare import diff
from tests.helpers import data_dir

TABLES = ["date_dim", "crime_code_dim", "location_dim", "incident_fact", "unemployment_fact",
          "graduation_rate_fact", "weather_fact"]


def test_release_removes_only_the_models_own_stages(spark):
    import os

    wh = Warehouse(spark, data_dir("sf0.001"))
    n = wh.incident_fact.count()
    assert n > 0 and len(wh._staged) >= 3
    folders = list(wh._staged)
    assert all(os.path.isdir(f) for f in folders)
    wh.release()
    assert not any(os.path.exists(f) for f in folders)
    assert os.path.isdir(data_dir("sf0.001"))


def test_a_changed_schema_and_an_empty_refresh_replace_a_table(spark, scratch_dir):
    from civicbeat.sources.storage import publish_table

    for df in (spark.range(5), spark.range(3).selectExpr("id", "'x' as more"), spark.range(0).selectExpr("id", "'x' as more")):
        stored, rows = publish_table(df, "changing", scratch_dir)
        table = spark.table("changing")
        assert (table.columns, table.count(), rows) == (df.columns, df.count(), df.count()) and stored.count() == rows
