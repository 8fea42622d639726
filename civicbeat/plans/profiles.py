"""Profiles of the extracts and of the raw incident landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.operators.profile import profile_table

INDICATOR_MEASURES = {
    "weather": ["temp", "prcp"],
    "unemployment": ["unemployment_rate"],
    "graduation": ["grad_rate"],
}


def extract_profiles(extracts: dict[str, DataFrame], exact: bool = True) -> dict[str, DataFrame]:
    """The 17-field profile of every extract (indicators: measure columns only)."""
    out = {}
    for feed, df in extracts.items():
        out[feed] = profile_table(df, INDICATOR_MEASURES.get(feed), exact=exact)
    return out


def indicator_profiles(extracts: dict[str, DataFrame], exact: bool = True) -> DataFrame:
    """Profiles of the three indicator extracts, stacked with a ``feed`` column."""
    out = None
    for feed, columns in INDICATOR_MEASURES.items():
        prof = profile_table(extracts[feed], columns, exact=exact)
        part = prof.select(F.lit(feed).alias("feed"), *prof.columns)
        out = part if out is None else out.unionByName(part)
    return out
