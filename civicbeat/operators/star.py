"""The star query: dimensions, measures and filters over the analysis model.

Every KPI sheet has the same shape: take the fact union, join the
dimensions that the sheet's fields come from, keep the rows inside the
filters, group by the sheet's dimensions and aggregate its measures.  Only
the dimensions a sheet names are joined: an inner join to a dimension drops
the fact rows that have no key for it (indicator rows have no location or
code), so joining unused dimensions would change the answer.

A sheet is declared with plain field names, so the needed joins are known
without inspecting expressions:

    star_query(model,
               dimensions=["district"],
               measures=[("percentage_arrested", "pct_true", "arrest")],
               filters=[("full_date", "between", (date(2019, 1, 1), date(2019, 2, 1)))])

Measure kinds: count, count_rows, count_distinct, sum, avg, min, max,
attr (the single value or '*'), count_true, count_false, pct_true
(100 * true / non-NULL), count_eq (rows whose field equals a value, given as
a 4th element) and count_if (rows whose field meets a condition, given as a
4th element ``(operator, value)`` with the operators of filters).  Filter operators: ==, !=, <, <=, >, >=,
between (inclusive), in, not_null.  Dimension fields may be
``(name, "month"|"year")`` to truncate a date to the month or year start.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicbeat.operators import joins
from civicbeat.operators.joins import heavy_keys, join_attributes, key_totals, table_bytes
from civicbeat.sources.storage import stage

FACT_FIELDS = (
    "date_id", "unemployment_rate", "location_id", "code_id", "arrest", "domestic",
    "description", "grad_rate", "temp", "prcp", "table_name",
)
DATE_FIELDS = (
    "full_date", "year", "year_week", "year_day", "fiscal_year", "fiscal_qtr", "month",
    "month_name", "week_day", "day_name", "day_is_weekday",
)
LOCATION_FIELDS = (
    "location_description", "community_area", "district", "ward", "beat", "block",
    "latitude", "longitude", "x_coordinate", "y_coordinate",
)
CODE_FIELDS = ("fbi_code", "primary_type")


@dataclass(frozen=True)
class DimensionStats:
    """What is known about a dimension: the bytes of its values and the ids
    that hold a large share of fact rows (both optional)."""

    size: int | None = None
    heavy_ids: DataFrame | None = None

    @classmethod
    def measured(cls, facts: DataFrame, dim: DataFrame, id_col: str) -> "DimensionStats":
        """Measure a stored dimension; if it is too large to broadcast, also
        find the ids that hold a large share of the stored facts."""
        size = table_bytes(dim)
        if size <= joins.BROADCAST_MAX_BYTES:
            return cls(size)
        counts = facts.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("__rows"))
        counts = stage(counts, f"{id_col}_counts")
        return cls(size, heavy_keys(counts, [id_col], "__rows", key_totals(counts, "__rows")[1]))


@dataclass(frozen=True)
class StarModel:
    """The analysis model: the fact union and its three dimensions, with
    optional size facts that let joins avoid skewed shuffles."""

    facts: DataFrame
    date_dim: DataFrame
    location_dim: DataFrame
    crime_code_dim: DataFrame
    location_stats: DimensionStats = DimensionStats()
    code_stats: DimensionStats = DimensionStats()


def _field_name(field) -> str:
    return field[0] if isinstance(field, tuple) else field


def _dimension_column(field) -> Column:
    if isinstance(field, tuple):
        name, grain = field
        alias = {"month": "month_start", "year": "year_start"}.get(grain, f"{name}_{grain}")
        return F.trunc(F.col(name), grain).alias(alias)
    return F.col(field)


def _measure(kind: str, field: str | None, extra=None) -> Column:
    c = F.col(field) if field else None
    if kind == "count":
        return F.count(c)
    if kind == "count_rows":
        return F.count(F.lit(1))
    if kind == "count_distinct":
        return F.count_distinct(c)
    if kind == "sum":
        return F.sum(c)
    if kind == "avg":
        return F.avg(c)
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    if kind == "attr":
        lo, hi = F.min(c), F.max(c)
        return F.when(lo.isNull(), F.lit(None).cast("string")).when(lo == hi, lo.cast("string")).otherwise(F.lit("*"))
    if kind == "count_true":
        return F.count_if(c)
    if kind == "count_false":
        return F.count_if(~c)
    if kind == "pct_true":
        return F.try_divide(F.count_if(c) * F.lit(100.0), F.count(c))
    if kind == "count_eq":
        return F.count_if(c == F.lit(extra))
    if kind == "count_if":
        return F.count_if(_filter(field, *extra))
    raise ValueError(f"unknown measure kind {kind!r}")


def _filter(field: str, op: str, value=None) -> Column:
    c = F.col(field)
    if op == "==":
        return c == F.lit(value)
    if op == "!=":
        return c != F.lit(value)
    if op == "<":
        return c < F.lit(value)
    if op == "<=":
        return c <= F.lit(value)
    if op == ">":
        return c > F.lit(value)
    if op == ">=":
        return c >= F.lit(value)
    if op == "between":
        lo, hi = value
        return c.between(F.lit(lo), F.lit(hi))
    if op == "in":
        return c.isin(list(value))
    if op == "not_null":
        return c.isNotNull()
    raise ValueError(f"unknown filter operator {op!r}")


def star_rows(model: StarModel, fields: Sequence[str]) -> DataFrame:
    """The fact union joined to exactly the dimensions owning ``fields``.

    The calendar has a fixed size (one row per day of its range), so it is
    broadcast.  The location and code dimensions are broadcast when their
    measured size allows; otherwise their heavy ids are matched by broadcast
    and the rest by shuffle (see ``operators.joins``), and without size facts
    the planner decides at run time.
    """
    needed = set(fields)
    rows = model.facts
    if needed & set(DATE_FIELDS):
        rows = rows.join(F.broadcast(model.date_dim.select("date_id", *DATE_FIELDS)), "date_id")
    if needed & set(LOCATION_FIELDS):
        st = model.location_stats
        rows = join_attributes(rows, model.location_dim, "location_id", st.heavy_ids, st.size)
    if needed & set(CODE_FIELDS):
        st = model.code_stats
        rows = join_attributes(rows, model.crime_code_dim, "code_id", st.heavy_ids, st.size)
    return rows


def _day_key_filter(op: str, value):
    """A calendar filter on ``full_date`` restated on the facts' ``date_id``.

    ``date_id`` is ``yyyyMMdd`` text, whose order is the order of the days, so
    a range of days is a range of keys.  Applied to the fact side it reaches
    the scan of a stored fact (row-group and file pruning on ``date_id``);
    the calendar join still applies the original filter.
    """
    def key(d):
        return d.strftime("%Y%m%d")
    if op == "between":
        return ("date_id", "between", (key(value[0]), key(value[1])))
    if op in ("==", "<", "<=", ">", ">="):
        return ("date_id", op, key(value))
    return None


def star_query(model: StarModel, dimensions: Sequence, measures: Sequence[tuple],
               filters: Sequence[tuple] = ()) -> DataFrame:
    """Group the model rows inside ``filters`` by ``dimensions`` and compute ``measures``."""
    fields = [_field_name(d) for d in dimensions]
    fields += [m[2] for m in measures if len(m) > 2 and m[2]]
    fields += [f[0] for f in filters]
    facts = model.facts
    for f in filters:
        if f[0] == "full_date":
            derived = _day_key_filter(f[1], f[2] if len(f) > 2 else None)
            if derived is not None:
                facts = facts.where(_filter(*derived))
    rows = star_rows(replace(model, facts=facts), fields)
    for f in filters:
        rows = rows.where(_filter(*f))
    aggs = [_measure(m[1], m[2] if len(m) > 2 else None, m[3] if len(m) > 3 else None).alias(m[0])
            for m in measures]
    return rows.groupBy(*[_dimension_column(d) for d in dimensions]).agg(*aggs)
