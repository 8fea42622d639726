"""How late incidents reach the landing.

Reports are recorded after the incident happened, sometimes months or years
later, so a recent period's counts keep growing after the fact.  Knowing how
many incidents of a year arrived late tells how far recent KPI values can
still move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.functions.dates import utc_day

LATE_AFTER_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000


def late_arrivals_by_year(records: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC year of the incident's current date: incidents, those first
    delivered more than ``late_after_days`` days after that date, their
    percentage, and the average and largest delay in days."""
    per_incident = records.groupBy("unique_key").agg(
        F.min("updated_on").alias("first_seen"),
        F.max(F.struct("updated_on", "date"))["date"].alias("date"),
    ).select(
        F.year(utc_day(F.col("date"))).cast("bigint").alias("year"),
        ((F.unix_micros("first_seen") - F.unix_micros("date")) / F.lit(_MICROS_PER_DAY)).alias("delay_days"))
    late = F.col("delay_days") > F.lit(late_after_days)
    return per_incident.groupBy("year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(late).alias("late_incidents"),
        (F.count_if(late) * F.lit(100.0) / F.count(F.lit(1))).alias("pct_late"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )
