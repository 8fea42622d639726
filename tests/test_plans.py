"""Plan checks: every job's physical plan stays on Spark's built-in operators.

No cartesian products or nested-loop joins (every join is an equi-join), and
no Python UDF evaluation (all expressions run in the JVM).
"""

import pytest

from civicbeat.cli import registry
from tests.helpers import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(registry()))
def test_plan_has_no_forbidden_operators(spark, name):
    df = registry()[name](spark, data_dir("sf0.001"))
    text = _plan_text(df)
    found = [op for op in FORBIDDEN if op in text]
    assert not found, f"{name}: {found}"


def test_kpi_plan_prunes_indicator_branches_and_broadcasts_the_calendar(spark):
    from civicbeat import jobs

    text = _plan_text(jobs.kpi_arrest_rate(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    # The fact is read as staged, and only the period's part of it.
    assert "GreaterThanOrEqual(date_id," in text and "LessThanOrEqual(date_id," in text
    # The inner join on location_id removes the indicator facts from the union.
    assert "unemployment_fact" not in text and "weather_fact" not in text


def test_landing_filters_reach_the_scan(spark):
    from civicbeat.plans import extract
    from civicbeat.sources.landing import Landing

    land = Landing(data_dir("sf0.001"))
    text = _plan_text(extract.extract_unemployment(land.labor_series(spark)))
    assert "EqualTo(series_id,LAUCT9917000000000003)" in text.split("PushedFilters")[1]
    text = _plan_text(extract.extract_weather(land.weather_pages(spark)))
    assert "EqualTo(station_id,STN:CITY00001)" in text
    # Only the columns the extract needs are read from the incident landing.
    text = _plan_text(extract.extract_incidents(land.incident_records(spark)))
    assert "case_number" not in text and "iucr" not in text
