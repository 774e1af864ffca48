"""Keyed scans in arrival order that stay parallel when one key holds most of the rows.

Running maxima, "previous row" lookups, carry-forward of the last readable value and running
counts all need the rows of one key in order. A plain ``Window.partitionBy(key)`` sends every
row of a key to one task, so a garage holding a third of all readings would serialise the
job. ``keyed_scan`` splits each key's rows into blocks of consecutive arrival order:

1. summarise every (key, block) with an ordinary partial/final aggregate;
2. scan the (much smaller) block summaries of each key to get what all earlier blocks carry;
3. put that carry before the rows of its block and finish with a window inside each block.

Every window partition is then bounded by the block size, whatever the key skew. Rows are sorted
only after they are dealt out by block, so a task's memory does not follow the size of its input file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default block sizes: rows of arrival order per block, and seconds per block for time order.
DEFAULT_BLOCK_ROWS = 1 << 20
DEFAULT_BLOCK_SECONDS = 3600


def id_block(col: str, rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block of an increasing integer arrival column (id, seq)."""
    return F.floor(F.col(col) / F.lit(rows))


def time_block(col: str, seconds: int = DEFAULT_BLOCK_SECONDS) -> Column:
    """Block of a wall-clock timestamp column, for scans ordered by time first (seconds since
    1970-01-01 on the wall clock, so the session time zone does not matter)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, F.col(col).cast("timestamp_ntz")) / F.lit(seconds))


@dataclass(frozen=True)
class Scan:
    """One scanned output column.

    how: 'max' (greatest value), 'last' (most recent non-NULL value) or 'sum'.
    inclusive: include the current row (otherwise only strictly earlier rows count).
    """
    out: str
    how: str
    value: Column
    inclusive: bool = False


def _within(how: str, col: str, frame) -> Column:
    if how == "max":
        return F.max(col).over(frame)
    if how == "last":
        return F.last(col, ignorenulls=True).over(frame)
    if how == "sum":
        return F.sum(col).over(frame)
    raise ValueError(how)


def _summary(how: str, col: str, order_struct: Column) -> Column:
    if how == "max":
        return F.max(col)
    if how == "last":
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order_struct))
    if how == "sum":
        return F.sum(col)
    raise ValueError(how)


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], block: Column,
               scans: list[Scan]) -> DataFrame:
    """Add one column per ``Scan``, aggregated over the earlier rows of the same key.

    ``order`` must be unique within a key and ``block`` non-decreasing along it. ``keys`` may
    be empty for a scan over the whole table (global numbering).
    """
    blk, own = "__blk", "__own"
    vals = [f"__v{i}" for i in range(len(scans))]
    d = df.withColumn(blk, block)
    for name, sc in zip(vals, scans):
        d = d.withColumn(name, sc.value)
    order_struct = F.struct(*[F.col(c) for c in order])

    # The last value of a block is found by sorting, which a reading task would do over its whole file.
    dealt = d.repartition(*keys, blk) if any(sc.how == "last" for sc in scans) else d
    summaries = dealt.groupBy(*keys, blk).agg(*[_summary(sc.how, v, order_struct).alias(v) for v, sc in zip(vals, scans)])
    across = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = summaries.select(*keys, blk, *[_within(sc.how, v, across).alias(v) for v, sc in zip(vals, scans)])

    # Rows without a key or block start afresh: nothing is carried to them.
    both = d.withColumn(own, F.lit(True)).unionByName(
        carries.dropna(subset=[*keys, blk]).withColumn(own, F.lit(False)), allowMissingColumns=True)
    inside = Window.partitionBy(*keys, blk).orderBy(own, *[F.col(c) for c in order])
    for v, sc in zip(vals, scans):
        found = _within(sc.how, v, inside.rowsBetween(Window.unboundedPreceding, 0 if sc.inclusive else -1))
        both = both.withColumn(sc.out, F.coalesce(found, F.lit(0)) if sc.how == "sum" else found)
    return both.filter(own).drop(blk, own, *vals)


def with_previous(df: DataFrame, keys: list[str], order: list[str], block: Column,
                  cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + col`` holding each column of the immediately preceding row of the key
    (NULL for the first row), plus ``prefix + '_exists'``."""
    packed = F.struct(F.lit(True).alias("__exists"), *[F.col(c).alias(c) for c in cols])
    out = keyed_scan(df, keys, order, block, [Scan("__prev", "last", packed)])
    for c in cols:
        out = out.withColumn(prefix + c, F.col("__prev")[c])
    return out.withColumn(prefix + "_exists", F.coalesce(F.col("__prev")["__exists"], F.lit(False))).drop("__prev")


def with_global_index(df: DataFrame, order: list[str], block: Column, out: str = "row_index",
                      start: Column | int = 1) -> DataFrame:
    """Consecutive numbers ``start, start+1, ...`` in ``order`` without a single-task window:
    per-block counts are prefix-summed, then numbered inside each block."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = keyed_scan(df, [], order, block, [Scan("__n", "sum", F.lit(1).cast("long"), inclusive=True)])
    return numbered.withColumn(out, (start_col + F.col("__n") - 1).cast("long")).drop("__n")
