"""How far observed shuttle departures were from the times announced for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkstream.operators.ingest import ETA_JUMP
from parkstream.operators.sequential import time_block

# A departure and an announcement further apart than this do not belong together.
PAIR_SECONDS = 1800


def announced_departure_errors(polls: DataFrame) -> DataFrame:
    """One row per departure with the announcement it matches, if any.

    ``polls`` holds the polls of every stop with their carried ETA and the one before (``filled``,
    ``prev``, ``changed``). A departure shows as an ETA that jumps up after a readable one. It matches
    an earlier announcement if each is the closest in time to the other among all it can pair with
    (then the lowest seq), so both match at most once. Only events of neighbouring half hours meet,
    which spreads a busy stop over many tasks."""
    departures = polls.filter((F.col("prev") >= 0) & (F.col("filled") - F.col("prev") > ETA_JUMP)).select(
        "seq", "stop_url", "stop_name", F.col("updated_at").alias("seen_at"))
    announced = polls.filter(F.col("changed") & (F.col("filled") > 0)).select(
        "stop_url", F.col("seq").alias("announcement_seq"), F.col("updated_at").alias("made_at"),
        F.timestamp_add("MINUTE", F.col("filled"), F.col("updated_at")).alias("announced_at"))
    slot = time_block("announced_at", PAIR_SECONDS)
    near = announced.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    late = F.timestamp_diff("SECOND", F.col("announced_at"), F.col("seen_at"))
    pairs = (departures.withColumn("slot", time_block("seen_at", PAIR_SECONDS)).join(near, ["stop_url", "slot"])
             .withColumn("late", late).filter((F.col("made_at") < F.col("seen_at")) & (F.abs("late") <= PAIR_SECONDS)))
    # Both choices are made per departure and per announcement; a match is a pair that both chose.
    apart = F.abs("late").alias("apart")
    match = F.struct("announcement_seq", "announced_at", "late")
    by_departure = pairs.groupBy("seq").agg(F.min_by(match, F.struct(apart, "announcement_seq")).alias("m"))
    by_announcement = pairs.groupBy("announcement_seq").agg(F.min(F.struct(apart, "seq")).alias("d"))
    matched = by_departure.join(by_announcement, (F.col("m.announcement_seq") == F.col("announcement_seq")) & (F.col("d.seq") == F.col("seq")), "left_semi")
    return departures.join(matched, "seq", "left").select(
        "seq", "stop_url", "stop_name", "seen_at", F.col("m.announcement_seq").alias("announcement_seq"),
        F.col("m.announced_at").alias("announced_at"), (F.col("m.late") / 60).alias("error_minutes"))
