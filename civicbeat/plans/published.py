"""The warehouse for publication: no repeated incidents, ids in order of first appearance, precipitation in true inches."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicbeat import settings
from civicbeat.operators.keys import ranked_ids
from civicbeat.plans import clean as cleaning
from civicbeat.plans import extract
from civicbeat.plans.build import publish_model_tables
from civicbeat.plans.extract import CODE_COLUMNS, EXTRACT_COLUMNS, LOCATION_COLUMNS
from civicbeat.plans.model import Warehouse
from civicbeat.sources.storage import collect_stages
from civicbeat.sources.warehouse import open_warehouse

PUBLISHED = "city_warehouse"


class PublishedWarehouse(Warehouse):
    """As ``Warehouse``, but incidents that are equal in all extracted columns count once, with the smallest ``unique_key``."""

    @cached_property
    def incidents_extract(self) -> DataFrame:
        current = extract.current_incidents(self.landing.incident_records(self.spark), EXTRACT_COLUMNS)
        return self._fix(extract.incidents_in_range(current, columns=["unique_key", *EXTRACT_COLUMNS]), "incidents")

    @cached_property
    def incidents(self) -> DataFrame:
        cleaned = cleaning.clean(self.incidents_extract, cleaning.INCIDENT_RULE)
        return cleaned.groupBy(*EXTRACT_COLUMNS).agg(F.min("unique_key").alias("unique_key"))

    @cached_property
    def weather(self) -> DataFrame:
        # The feed has tenths of a millimetre; the extract takes them for whole ones.
        return cleaning.clean(self.weather_extract, cleaning.WEATHER_RULE).withColumn("prcp", F.col("prcp") / 10)

    def _by_first_appearance(self, columns: list[str], id_col: str) -> DataFrame:
        keys = self.incidents.groupBy(*columns).agg(F.min("unique_key").alias("first"), F.count(F.lit(1)).alias("rows"))
        with collect_stages() as made:
            out = ranked_ids(keys, ["first"], id_col, settings.FIRST_SURROGATE_ID, name=id_col)
        self._staged += made
        return out.drop("first")

    @cached_property
    def _numbered_codes(self) -> DataFrame:
        return self._by_first_appearance(CODE_COLUMNS, "code_id")

    @cached_property
    def _numbered_locations(self) -> DataFrame:
        return self._by_first_appearance(LOCATION_COLUMNS, "location_id")


def incidents_with_indicators(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row of the incident fact with the largest value that each indicator has for its day (NULL: none)."""
    out = tables["incident_fact"]
    for name, values in (("weather_fact", ["temp", "prcp"]), ("unemployment_fact", ["unemployment_rate"]),
                         ("graduation_rate_fact", ["grad_rate"])):
        # At most a row per day of the calendar.
        by_day = tables[name].groupBy("date_id").agg(*[F.max(v).alias(v) for v in values])
        out = out.join(F.broadcast(by_day), "date_id", "left")
    return out


def publish_warehouse(spark: SparkSession, landing_dir: str, folder: str, database: str = PUBLISHED) -> DataFrame:
    """Publish the seven tables in ``database`` and return every incident with its day's indicators, from them."""
    wh = PublishedWarehouse(spark, landing_dir)
    wh.extracts()  # counts and checks all four before any write
    publish_model_tables(wh, database, folder)
    return incidents_with_indicators(open_warehouse(spark, database))
