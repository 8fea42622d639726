"""Filling missing places and areas of incidents from others on the same block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicbeat.functions.numbers import nan_to_null
from civicbeat.sources.storage import stage

POSITION = ["latitude", "longitude", "x_coordinate", "y_coordinate"]
AREAS = ["district", "ward", "community_area"]
STREET = ["block", "beat"]


def _most_frequent(known: DataFrame, value: Column, name: str) -> DataFrame:
    """Per block and beat the most frequent ``value``; a tie goes to the smallest."""
    counted = known.groupBy(*STREET, value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*STREET).agg(F.min(F.struct(-F.col("n"), F.col("value")))["value"].alias(name))


def repair_incidents(incidents: DataFrame) -> DataFrame:
    """``incidents`` with missing values filled from rows of the same block and beat.

    The four position columns are replaced together when one of them is
    missing; the three areas are filled one by one.  NaN counts as missing.
    Filled values never serve as a source, and values without a source stay
    as they are.  ``repaired`` tells whether anything was filled.
    """
    rows = stage(incidents, "incidents_to_repair")
    no_position = F.lit(False)
    for c in POSITION:
        no_position = no_position | nan_to_null(F.col(c)).isNull()
    lacking = no_position
    for c in AREAS:
        lacking = lacking | F.col(c).isNull()

    # Only incidents that lack something meet the sources; the rest stay where they are.
    broken = rows.where(lacking)
    filled = broken.join(_most_frequent(rows.where(~no_position), F.struct(*POSITION), "__position"), STREET, "left")
    for c in AREAS:
        filled = filled.join(_most_frequent(rows.where(F.col(c).isNotNull()), F.col(c), f"__{c}"), STREET, "left")
    position_found = no_position & F.col("__position").isNotNull()
    repaired = position_found
    for c in AREAS:
        repaired = repaired | (F.col(c).isNull() & F.col(f"__{c}").isNotNull())
    new = {c: F.when(position_found, F.col(f"__position.{c}")).otherwise(F.col(c)) for c in POSITION}
    new |= {c: F.coalesce(F.col(c), F.col(f"__{c}")) for c in AREAS}
    filled = filled.select(*[new.get(c, F.col(c)).alias(c) for c in rows.columns], repaired.alias("repaired"))
    return rows.where(~lacking).withColumn("repaired", F.lit(False)).unionByName(filled)
