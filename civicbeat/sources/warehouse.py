"""Opening the published warehouse.

The batch build publishes seven tables in one database of the catalog.
``open_warehouse`` opens them by name, and ``stored_star`` assembles the
analysis model (the fact union of the four stored facts and the three
dimensions) so every KPI can run from the stored tables instead of the landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicbeat.operators.star import DimensionStats, StarModel
from civicbeat.plans.facts import fact_union

WAREHOUSE = "warehouse"  # the database's name unless told otherwise
TABLES = ("date_dim", "crime_code_dim", "location_dim", "incident_fact", "unemployment_fact",
          "graduation_rate_fact", "weather_fact")


def open_warehouse(spark: SparkSession, database: str = WAREHOUSE) -> dict[str, DataFrame]:
    """The seven warehouse tables by name."""
    return {name: spark.table(f"{database}.{name}") for name in TABLES}


def stored_star(spark: SparkSession, database: str = WAREHOUSE) -> StarModel:
    """The analysis model over the stored warehouse tables.

    The two keyed dimensions are measured, so joins broadcast them when their
    size allows; of larger ones the ids that hold many facts are found first.
    """
    t = open_warehouse(spark, database)
    facts = fact_union(t["incident_fact"], t["unemployment_fact"], t["graduation_rate_fact"], t["weather_fact"])
    return StarModel(facts, t["date_dim"], t["location_dim"], t["crime_code_dim"],
                     DimensionStats.measured(t["incident_fact"], t["location_dim"], "location_id"),
                     DimensionStats.measured(t["incident_fact"], t["crime_code_dim"], "code_id"))
