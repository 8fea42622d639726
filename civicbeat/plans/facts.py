"""The four facts and the fact union of the analysis model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.functions.dates import day_key, local_day, utc_day
from civicbeat.operators.joins import lookup_id
from civicbeat.plans.extract import CODE_COLUMNS, LOCATION_COLUMNS

@dataclass(frozen=True)
class KeyStats:
    """Measured bytes of a dimension and its heavy keys (None when unknown)."""

    size: int | None = None
    heavy: DataFrame | None = None


INCIDENT_FACT_COLUMNS = ["date_id", "location_id", "code_id", "arrest", "domestic", "description"]
UNION_COLUMNS = [
    "date_id", "unemployment_rate", "location_id", "code_id", "arrest", "domestic", "description",
    "grad_rate", "temp", "prcp", "table_name",
]
FACT_TABLE_NAMES = {
    "incident": "incident_fact",
    "unemployment": "unemployment_fact",
    "graduation": "graduation_rate_fact",
    "weather": "weather_fact",
}


def incident_fact(cleaned: DataFrame, location_dim: DataFrame, code_dim: DataFrame,
                  location_keys: "KeyStats | None" = None, code_keys: "KeyStats | None" = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Each cleaned incident with its UTC day key, location id and code id, and the columns ``keep``.

    ``location_keys`` and ``code_keys`` carry each dimension's measured size
    and its heavy keys, which decide how the lookups avoid skewed shuffles
    (see ``operators.joins``).
    """
    lk = location_keys or KeyStats()
    ck = code_keys or KeyStats()
    # The codes first: their few columns need not travel with the places' join.
    with_code = lookup_id(cleaned, code_dim, CODE_COLUMNS, "code_id", ck.heavy, ck.size)
    with_both = lookup_id(with_code, location_dim, LOCATION_COLUMNS, "location_id", lk.heavy, lk.size)
    return with_both.select(day_key(utc_day(F.col("date"))).alias("date_id"), "location_id", "code_id",
                            "arrest", "domestic", "description", *keep)


def unemployment_fact(cleaned: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each month's rate on every calendar day of that month."""
    months = cleaned.select(F.year("date").cast("bigint").alias("year"),
                            F.month("date").cast("bigint").alias("month"), "unemployment_rate")
    days = F.broadcast(date_dim.select("date_id", "year", "month"))
    return months.join(days, ["year", "month"]).select("date_id", "unemployment_rate")


def graduation_fact(cleaned: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each year's rate on every calendar day of that year."""
    days = F.broadcast(date_dim.select("date_id", "year"))
    return cleaned.join(days, "year").select("date_id", "grad_rate")


def weather_fact(cleaned: DataFrame) -> DataFrame:
    """Each cleaned daily reading with its day key; days without one stay absent."""
    return cleaned.select(day_key(local_day(F.col("date"))).alias("date_id"), "temp", "prcp")


def fact_union(incident: DataFrame, unemployment: DataFrame, graduation: DataFrame,
               weather: DataFrame) -> DataFrame:
    """All four facts stacked by name, NULL-padded and tagged with ``table_name``."""
    parts = [
        incident.withColumn("table_name", F.lit(FACT_TABLE_NAMES["incident"])),
        unemployment.withColumn("table_name", F.lit(FACT_TABLE_NAMES["unemployment"])),
        graduation.withColumn("table_name", F.lit(FACT_TABLE_NAMES["graduation"])),
        weather.withColumn("table_name", F.lit(FACT_TABLE_NAMES["weather"])),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    types = {"date_id": "string", "unemployment_rate": "double", "location_id": "bigint",
             "code_id": "bigint", "arrest": "boolean", "domestic": "boolean", "description": "string",
             "grad_rate": "double", "temp": "double", "prcp": "double", "table_name": "string"}
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in UNION_COLUMNS])
