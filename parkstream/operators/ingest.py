"""Ingest rules: which observations enter the stored series.

Garage readings are monotonic per garage: a reading enters only when its time is strictly after
everything stored and everything seen earlier for that garage. Shuttle polls enter the change
log only when the time to departure jumps up or becomes unavailable. Both rules depend on
arrival order and are computed with block-decomposed keyed scans, so a hot key stays parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkstream.functions.timefmt import weekday_name
from parkstream.operators.sequential import Scan, id_block, keyed_scan, with_global_index

# Value of "previous ETA" before a stop's first poll, and of the carried ETA before any reading.
FIRST_PREVIOUS_ETA = -1000
INITIAL_ETA = 0
# Rise in minutes above which a new ETA counts as a change.
ETA_JUMP = 2
# Width of the stored ETA buckets in minutes.
ETA_BUCKET = 5


def stored_high_water(stored: DataFrame, key: str = "name", time: str = "time") -> DataFrame:
    """Greatest stored time per key (trailing spaces removed), a partial/final aggregate."""
    return stored.groupBy(F.rtrim(F.col(key)).alias(key)).agg(F.max(time).alias("__stored_max"))


def new_readings(batch: DataFrame, stored: DataFrame, order: list[str] | None = None,
                 block: Column | None = None) -> DataFrame:
    """Rows of ``batch`` newer than the garage's stored maximum and than every earlier batch
    row of that garage (in ``order``, default page seq then position)."""
    order = order or ["seq", "position"]
    block = block if block is not None else id_block(order[0])
    b = batch.withColumn("name", F.rtrim(F.col("name")))
    b = keyed_scan(b, ["name"], order, block, [Scan("__batch_max", "max", F.col("time"))])
    b = b.join(stored_high_water(stored), "name", "left")
    newer = ((F.col("__stored_max").isNull() | (F.col("time") > F.col("__stored_max")))
             & (F.col("__batch_max").isNull() | (F.col("time") > F.col("__batch_max"))))
    return b.filter(newer).drop("__stored_max", "__batch_max")


def monotonic_history(readings: DataFrame, block: Column | None = None) -> DataFrame:
    """Stored readings that would pass the monotonic rule when replayed in id order from an
    empty table: time strictly after every earlier reading of the garage, kept or not."""
    r = readings.withColumn("name", F.rtrim(F.col("name")))
    r = keyed_scan(r, ["name"], ["id"], block if block is not None else id_block("id"),
                   [Scan("__prior_max", "max", F.col("time"))])
    return r.filter(F.col("__prior_max").isNull() | (F.col("time") > F.col("__prior_max"))).drop("__prior_max")


def late_readings(readings: DataFrame, block: Column | None = None) -> DataFrame:
    """Readings whose time is before the greatest time of earlier ids of the same garage."""
    r = readings.withColumn("name", F.rtrim(F.col("name")))
    r = keyed_scan(r, ["name"], ["id"], block if block is not None else id_block("id"),
                   [Scan("prior_max", "max", F.col("time"))])
    return (r.filter(F.col("time") < F.col("prior_max"))
            .select("id", "name", "time", "prior_max",
                    F.timestamp_diff("SECOND", F.col("time"), F.col("prior_max")).alias("lag_seconds")))


def number_rows(df: DataFrame, order: list[str], out: str, after: Column) -> DataFrame:
    """Consecutive numbers after ``after`` (a scalar, e.g. the greatest stored id) in ``order``."""
    return with_global_index(df, order, id_block(order[0]), out, start=F.coalesce(after, F.lit(0)) + 1)


def carry_and_detect(polls: DataFrame, key: str = "stop_url", order: list[str] | None = None,
                     block: Column | None = None) -> DataFrame:
    """Per stop in poll order: ``filled`` is the poll's ETA or the stop's last readable ETA
    (initially 0), ``carried`` tells whether it was filled in, ``prev`` is the previous poll's
    filled ETA (-1000 for the first) and ``changed`` applies the change rule:
    (cur - prev > 2 and cur != 0) or (cur = -1 and prev != -1).

    One keyed scan yields all three running values."""
    order = order or ["seq"]
    block = block if block is not None else id_block(order[0])
    eta = F.col("time_to_departure")
    scanned = keyed_scan(polls, [key], order, block, [
        Scan("__last_incl", "last", eta, inclusive=True),
        Scan("__last_excl", "last", eta),
        Scan("__prev_order", "max", F.col(order[0])),
    ])
    filled = F.coalesce(F.col("__last_incl"), F.lit(INITIAL_ETA)).cast("int")
    prev = F.when(F.col("__prev_order").isNull(), F.lit(FIRST_PREVIOUS_ETA)) \
        .otherwise(F.coalesce(F.col("__last_excl"), F.lit(INITIAL_ETA))).cast("int")
    out = (scanned.withColumn("carried", eta.isNull())
           .withColumn("filled", filled).withColumn("prev", prev))
    cur, p = F.col("filled"), F.col("prev")
    changed = ((cur - p > ETA_JUMP) & (cur != 0)) | ((cur == -1) & (p != -1))
    return out.withColumn("changed", changed).drop("__last_incl", "__last_excl", "__prev_order")


def changes_after(polls: DataFrame, known: DataFrame) -> DataFrame:
    """Changes among ``polls``, continued from ``known(stop_url, time_to_departure)``, the last readable
    ETA of each stop seen before. Poll seqs start at 0, so what is known comes first."""
    before = known.select("stop_url", "time_to_departure", F.lit(-1).cast("long").alias("seq"), F.lit(True).alias("__known"))
    both = polls.withColumn("__known", F.lit(False)).unionByName(before, allowMissingColumns=True)
    return carry_and_detect(both, "stop_url", ["seq"]).filter("changed AND NOT __known").drop("__known")


def last_etas(polls: DataFrame, known: DataFrame) -> DataFrame:
    """The last readable ETA of each stop after ``polls`` (0 where none was ever readable)."""
    both = polls.select("stop_url", "time_to_departure", "seq").unionByName(
        known.select("stop_url", "time_to_departure", F.lit(-1).cast("long").alias("seq")))
    readable = F.when(F.col("time_to_departure").isNotNull(), F.col("seq"))
    last = F.coalesce(F.max_by("time_to_departure", readable), F.lit(INITIAL_ETA))
    return both.groupBy("stop_url").agg(last.alias("time_to_departure"))


def enrich_events(df: DataFrame, time_col: str = "updated_at", eta_col: str = "time_to_departure") -> DataFrame:
    """Weekday name, hour and the ETA floored to a multiple of 5 (-1 gives -5), as stored."""
    return (df.withColumn("day_of_week", weekday_name(F.col(time_col)))
            .withColumn("hour_of_day", F.hour(F.col(time_col)).cast("int"))
            .withColumn("rounded_time_to_departure",
                        (F.floor(F.col(eta_col) / ETA_BUCKET) * ETA_BUCKET).cast("int")))


def next_departures(polls: DataFrame) -> DataFrame:
    """Departure time for polls with a freshly read ETA of at least 0."""
    fresh = polls.filter(F.col("time_to_departure").isNotNull() & (F.col("time_to_departure") >= 0))
    return fresh.select("seq", "stop_url", "stop_name",
                        F.timestamp_add("MINUTE", F.col("time_to_departure"), F.col("updated_at")).alias("departure_at"))
