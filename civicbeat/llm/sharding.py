"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised to a few bits: numbers by their quantiles, so every
cell range holds about as many rows, and strings by a hash.  The cells of one
row are a point in a cube, and the row's place on the Hilbert curve through
that cube is its sort key.  Neighbours on the curve are neighbours in every
column, so a run of the curve covers a small range of all of them and readers
can skip whole shards by any of the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from civicbeat.operators.keys import ranked_ids


def curve_tables(dims: int) -> tuple[list[int], list[int]]:
    """The curve's state machine: next state and digit for each ``state * 2**dims + cell``.

    A state is an orientation of the curve inside one cube: its entry corner
    and its direction.  The digit says which sub-cube of the cube comes when.
    """
    corners, mask = 1 << dims, (1 << dims) - 1

    def rotate(bits: int, by: int) -> int:
        by %= dims
        return ((bits << by) | (bits >> (dims - by))) & mask

    def trailing_ones(i: int) -> int:
        return ((i ^ (i + 1)).bit_length() - 1) % dims

    follow, digits = [], []
    for state in range(corners * dims):
        entry, direction = divmod(state, dims)
        for cell in range(corners):
            gray = rotate(cell ^ entry, dims - direction - 1)
            digit = gray
            for shift in range(1, dims):
                digit ^= gray >> shift
            first = 0 if digit == 0 else (2 * ((digit - 1) // 2)) ^ ((digit - 1) // 2)
            turn = 0 if digit == 0 else trailing_ones(digit - 1 if digit % 2 == 0 else digit)
            follow.append((entry ^ rotate(first, direction + 1)) * dims + (direction + turn + 1) % dims)
            digits.append(digit)
    return follow, digits


def hilbert_index(cells: Sequence[str], bits: int) -> Column:
    """Place on the Hilbert curve of the point whose coordinates (0 to 2**bits - 1) are in ``cells``."""
    dims = len(cells)
    follow, digits = curve_tables(dims)
    corner = " + ".join(f"shiftleft(shiftright(`{c}`, b) & 1, {dims - 1 - i})" for i, c in enumerate(cells))
    at = f"a.s * {1 << dims} + {corner} + 1"
    table = {k: f"array({', '.join(map(str, v))})" for k, v in (("follow", follow), ("digits", digits))}
    return F.expr(
        f"aggregate(sequence({bits - 1}, 0, -1), named_struct('s', 0, 'h', 0L), (a, b) -> named_struct("
        f"'s', element_at({table['follow']}, {at}), "
        f"'h', a.h * {1 << dims} + element_at({table['digits']}, {at}))).h")


def quantised(df: DataFrame, columns: Sequence[str], bits: int) -> dict[str, Column]:
    """A cell number from 0 to 2**bits - 1 for each column; nulls are in cell 0."""
    cells, top = 1 << bits, {}
    numeric = [c for c in columns if isinstance(df.schema[c].dataType, NumericType)]
    if numeric:
        shares = [i / cells for i in range(1, cells)]
        top = df.agg(*(F.percentile_approx(c, shares, 1000).alias(c) for c in numeric)).first().asDict()

    def cell(c: str) -> Column:
        if c in numeric:
            passed = F.filter(F.lit(top[c] or []).cast("array<double>"), lambda cut: cut < F.col(c))
            return F.when(F.col(c).isNull(), 0).otherwise(F.size(passed))
        return F.when(F.col(c).isNull(), 0).otherwise(F.pmod(F.xxhash64(c), F.lit(cells)).cast("int"))

    return {c: cell(c) for c in columns}


def hilbert_shards(df: DataFrame, columns: Sequence[str], shards: int, bits: int = 6,
                   ties: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``curve`` (place on the curve), ``shard`` (from 0) and ``slot`` (from 0, gapless in its shard).

    Shards are runs of the curve whose row counts differ by one at most.
    ``ties`` order rows of the same cell, which a single common value may
    fill with any number of rows; such a cell is cut like any other run.
    Repeated rows each get a slot of their own.  An empty table stays empty.
    Columns of ``df`` that are named like one of the three results are replaced by them,
    after they have served as ``columns``.
    """
    cells = quantised(df, columns, bits)
    placed = df.withColumns({f"__cell{i}": cells[c] for i, c in enumerate(columns)})
    placed = placed.withColumn("curve", hilbert_index([f"__cell{i}" for i in range(len(columns))], bits))
    ranked = ranked_ids(placed.drop(*(f"__cell{i}" for i in range(len(columns)))), ["curve", *ties], "__rank",
                        name="curve_order")
    n = max(ranked.count(), 1)
    shard = F.floor(F.col("__rank") * shards / F.lit(n)) if n * shards >= 1 << 52 else F.expr(f"__rank * {shards} div {n}")
    return (
        ranked.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("__rank") - F.expr(f"(shard * {n}L + {shards - 1}) div {shards}"))
        .drop("__rank")
    )


def document_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Every document's shard by source, size and id, with its size and the checksum of its text.

    ``size`` is the text's UTF-8 length plus eight bytes of length prefix; a
    null text counts as empty.  The text itself is read once and not moved.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return hilbert_shards(rows, ["source", "size", "doc_id"], shards, ties=["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
