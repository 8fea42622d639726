"""Cleaning of the four extracts and the cleaning report.

Cleaning drops rows with a missing tested value (NULL, or NaN in a floating
column) and keeps repeated rows: identical incident rows may be separate
events, and repeated indicator keys are reported, not resolved.  The report
counts, per feed, missing cells, dropped rows, surviving rows, and surplus
whole-row and key repeats among the survivors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.operators.quality import cleaning_stats, drop_missing, keep_missing
from civicbeat.plans.extract import EXTRACT_COLUMNS


@dataclass(frozen=True)
class FeedRule:
    """How a feed is cleaned: the tested columns and the time key, if any."""

    feed: str
    tested: tuple[str, ...]
    key: tuple[str, ...] | None


INCIDENT_RULE = FeedRule("incidents", tuple(EXTRACT_COLUMNS), None)
WEATHER_RULE = FeedRule("weather", ("temp", "prcp"), ("date",))
UNEMPLOYMENT_RULE = FeedRule("unemployment", ("unemployment_rate",), ("date",))
GRADUATION_RULE = FeedRule("graduation", ("grad_rate",), ("year",))
RULES = {r.feed: r for r in (INCIDENT_RULE, WEATHER_RULE, UNEMPLOYMENT_RULE, GRADUATION_RULE)}

REPORT_COLUMNS = ["feed", "rows_in", "null_cells", "rows_dropped", "rows_out", "duplicate_rows",
                  "duplicate_keys"]


def clean(extract: DataFrame, rule: FeedRule) -> DataFrame:
    """The extract without rows that miss a tested value; repeats kept."""
    return drop_missing(extract, rule.tested)


def rejects(extract: DataFrame, rule: FeedRule) -> DataFrame:
    """The rows ``clean`` drops, with ``null_columns`` naming what was missing."""
    return keep_missing(extract, rule.tested)


def dedup_rows(cleaned: DataFrame) -> DataFrame:
    """Optional cleaning mode: whole-row repeats kept once."""
    return cleaned.dropDuplicates()


def feed_report(extract: DataFrame, rule: FeedRule) -> DataFrame:
    """The one-row cleaning report of one feed."""
    stats = cleaning_stats(extract, rule.tested, rule.key)
    return stats.select(F.lit(rule.feed).alias("feed"), *stats.columns)


def cleaning_report(extracts: dict[str, DataFrame]) -> DataFrame:
    """One report row per feed present in ``extracts`` (keyed by feed name)."""
    out = None
    for feed, df in extracts.items():
        part = feed_report(df, RULES[feed])
        out = part if out is None else out.unionByName(part)
    return out.select(*REPORT_COLUMNS)
