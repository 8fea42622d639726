"""Which columns of a table determine others, and which identify a row.

A set of columns determines another column unless some group of rows that
agree in the set differs in that column.  Each group shows which columns are
constant in it; no part of these determines any column that varies there.
There are at most ``2 ** columns`` different such findings, so they fit on
the driver however large the table is.  Findings and guesses alternate: the
smallest sets that no finding speaks against are tested on all rows, which
confirms them or brings new findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.operators.joins import HEAVY_SHARE

_ROWS_PER_TASK = 500_000  # rows times sets that a task groups, so that they fit its memory


def _grouped(rows: DataFrame, columns: Sequence[str], sets: list[int], dealt_by: int, total: int) -> DataFrame:
    """The groups of ``rows`` by each of ``sets``: ``set``, ``constant`` (its constant columns) and ``rows``.

    If all ``sets`` contain the columns of ``dealt_by``, rows that agree in any
    of them agree in these too.  So the rows are shuffled once, by these columns,
    and then grouped by every set where they are.  NULLs equal each other and
    differ from everything else.
    """
    keys = ["__set"]
    if dealt_by:
        tasks = -(-total * len(sets) // _ROWS_PER_TASK)
        rows = rows.withColumn("__dealt", F.xxhash64(*[F.col(c) for i, c in enumerate(columns) if dealt_by >> i & 1]))
        rows, keys = rows.repartition(tasks, "__dealt"), ["__set", "__dealt"]
    each = rows.withColumn("__set", F.explode(F.lit(sets)))
    members = [F.when(F.col("__set").bitwiseAND(1 << i) != 0, F.col(c)).alias(f"__in_{i}") for i, c in enumerate(columns)]
    constant = F.lit(0)
    for i, c in enumerate(columns):
        same = F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(F.lit(0), F.count(F.lit(1)))
        constant = constant + F.when(same, F.lit(1 << i)).otherwise(0)
    groups = each.groupBy(*keys, *members).agg(constant.alias("constant"), F.count(F.lit(1)).alias("rows"))
    return groups.select(F.col("__set").alias("set"), "constant", "rows")


def _dealings(sets: list[int], largest: dict[int, int]) -> dict[int, list[int]]:
    """Which of ``sets`` to group after dealing the rows by which set tested before (0: none).

    ``largest`` has the rows of the largest group by each tested set.  Rows are
    """
    limit = max(largest.get(0, 0) * HEAVY_SHARE, _ROWS_PER_TASK / len(sets))
    fit = [s for s, rows in largest.items() if s and rows <= limit]
    left, out = set(sets), {}
    while left:
        best = max(fit, key=lambda f: sum(f & s == f for s in left), default=0)
        if not any(best & s == best for s in left):
            best = 0
        out[best] = sorted(s for s in left if best & s == best)
        left -= set(out[best])
    return out


def _constant_columns(rows: DataFrame, columns: Sequence[str], sets: list[int], largest: dict[int, int]) -> set[int]:
    """The columns that are constant in a group of several rows, for every such group by one of ``sets``.

    Sets of columns are bit masks throughout.  The size of each set's largest group is added to ``largest``.
    """
    parts = [_grouped(rows, columns, served, dealt_by, largest.get(0, 0)) for dealt_by, served in _dealings(sets, largest).items()]
    found = reduce(DataFrame.unionByName, parts).groupBy("set").agg(
        F.collect_set(F.when(F.col("rows") > 1, F.col("constant"))).alias("findings"), F.max("rows").alias("largest")).collect()
    largest.update({r["set"]: r["largest"] for r in found})
    return {f for r in found for f in r["findings"]}


def _smallest(width: int, dependent: int, findings: set[int]) -> list[int]:
    """The smallest sets that no finding forbids to determine the column with bit ``dependent`` (0: the whole row)."""
    against = [f for f in findings if not f & dependent] if dependent else list(findings)
    against = [f for f in against if not any(f != g and f & g == f for g in against)]
    found: list[int] = []
    for s in sorted(range(1 << width), key=int.bit_count):
        if not s & dependent and not any(s & f == f for f in found) and not any(s & f == s for f in against):
            found.append(s)
    return found


def column_dependencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and smallest set that determines it: ``dependent`` and ``determinants``.

    ``rows`` must be distinct in ``columns``.  Sets that identify a row have
    ``dependent`` NULL.  A column with one value throughout is determined by
    the empty set.  The work doubles with each further column: meant for
    tables of up to about 15.
    """
    bits = [1 << i for i in range(len(columns))]
    everything, findings, tested = (1 << len(columns)) - 1, set(), set()
    largest: dict[int, int] = {}
    while True:
        found = {d: _smallest(len(columns), d, findings) for d in (*bits, 0)}
        new = sorted({s for sets in found.values() for s in sets} - tested - {everything})
        if not new:
            break
        findings |= _constant_columns(rows, columns, new, largest)
        tested |= set(new)
    names = lambda s: [c for c, b in zip(columns, bits) if s & b]
    listed = [(names(d)[0] if d else None, names(s)) for d, sets in found.items() for s in sets]
    return rows.sparkSession.createDataFrame(listed, "dependent string, determinants array<string>")
