"""Analyses of the stored series: typical levels, episodes, outages, implausible jumps,
repeated rows, fetch health, approximate quantiles and estimated shuttle headways.

Per-garage sequences use the block-decomposed keyed scans of ``sequential`` ordered by
(time, id); everything else is a partial/final aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkstream.functions import timefmt as tf
from parkstream.operators.sequential import Scan, keyed_scan, time_block, with_previous

# Fullness at or above which a garage counts as full, and above which it counts as crowded.
FULL_AT = 100
CROWDED_ABOVE = 85


def _minutes_between(later: Column, earlier: Column) -> Column:
    """Wall-clock minutes between two timestamps, independent of the session time zone."""
    return F.timestamp_diff("SECOND", earlier, later) / F.lit(60.0)


def trimmed(readings: DataFrame, key: str = "name") -> DataFrame:
    return readings.withColumn(key, F.rtrim(F.col(key)))


def weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Mean fullness per garage, weekday and hour over all history."""
    r = trimmed(readings)
    return (r.groupBy("name", tf.weekday_name(F.col("time")).alias("weekday"), F.hour("time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("fullness").alias("avg_fullness"))
            .withColumn("ceil_fullness", F.ceil("avg_fullness").cast("bigint")))


def window_mean(readings: DataFrame, lo: datetime, hi: datetime, out: str) -> DataFrame:
    return (readings.filter((F.col("time") >= tf.ntz(lo)) & (F.col("time") < tf.ntz(hi)))
            .groupBy("name").agg(F.avg("fullness").alias(out)))


def trend_comparison(readings: DataFrame, as_of: datetime | str) -> DataFrame:
    """Latest fullness per garage against the yesterday and last-week window means."""
    r = trimmed(readings)
    latest = r.groupBy("name").agg(F.max_by("fullness", F.struct("time", "id")).alias("latest"))
    yesterday = window_mean(r, tf.shift(as_of, days=-1, minutes=-30), tf.shift(as_of, days=-1, minutes=30), "yesterday_avg")
    last_week = window_mean(r, tf.shift(as_of, hours=-168, minutes=-30), tf.shift(as_of, hours=-168), "last_week_avg")
    out = latest.join(yesterday, "name", "left").join(last_week, "name", "left")
    return out.select("name", "latest", "yesterday_avg", "last_week_avg",
                      (F.col("latest") - F.col("yesterday_avg")).alias("delta_yesterday"),
                      (F.col("latest") - F.col("last_week_avg")).alias("delta_last_week"))


def episodes(df: DataFrame, key: str, time_col: str, id_col: str, in_episode: Column,
             block: Column | None = None) -> DataFrame:
    """Maximal runs of consecutive rows of a key (by time, then id) for which ``in_episode``
    holds: key, first id, start and end time, row count and length in minutes. A run starts
    where the previous row is outside an episode; each row in a run finds its start with a
    carried 'last start' scan, so no key is gathered in one task."""
    block = block if block is not None else time_block(time_col)
    r = df.select(F.col(key), F.col(id_col), F.col(time_col), in_episode.alias("__in"))
    r = with_previous(r, [key], [time_col, id_col], block, ["__in"])
    starts = F.col("__in") & (~F.col("prev__exists") | ~F.col("prev___in"))
    r = r.withColumn("__start", F.when(starts, F.struct(F.col(id_col).alias("id"))))
    r = keyed_scan(r, [key], [time_col, id_col], block, [Scan("__episode", "last", F.col("__start"), inclusive=True)])
    return (r.filter(F.col("__in")).groupBy(key, F.col("__episode")["id"].alias("first_id"))
            .agg(F.min(time_col).alias("start_time"), F.max(time_col).alias("end_time"),
                 F.count(F.lit(1)).alias("n_events"))
            .withColumn("minutes", _minutes_between(F.col("end_time"), F.col("start_time"))))


def full_episodes(readings: DataFrame, block: Column | None = None) -> DataFrame:
    """Maximal runs of consecutive readings (by time, then id) at or above 100 percent."""
    r = trimmed(readings)
    return episodes(r, "name", "time", "id", F.col("fullness") >= FULL_AT, block) \
        .withColumnRenamed("n_events", "n_readings")


def shuttle_service_gaps(events: DataFrame, block: Column | None = None) -> DataFrame:
    """Stretches of consecutive logged events of a stop (by time, then seq) reporting no
    service (-1): stop, first seq, start and end time, events and minutes."""
    e = trimmed(events, "stop_name")
    return episodes(e, "stop_name", "updated_at", "seq", F.col("time_to_departure") == -1, block) \
        .withColumnRenamed("first_id", "first_seq")


def garage_daily_summary(readings: DataFrame) -> DataFrame:
    """Per garage and calendar date: readings, lowest, mean and highest fullness, crowded
    readings (above 85) and the first and last reading time."""
    r = trimmed(readings)
    return r.groupBy("name", F.to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("fullness").alias("min_fullness"),
        F.avg("fullness").alias("avg_fullness"), F.max("fullness").alias("max_fullness"),
        F.count_if(F.col("fullness") > CROWDED_ABOVE).alias("n_crowded"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def daily_time_to_crowded(readings: DataFrame) -> DataFrame:
    """First crowded time (above 85 percent) per garage and calendar date."""
    r = trimmed(readings).filter(F.col("fullness") > CROWDED_ABOVE)
    return r.groupBy("name", F.to_date("time").alias("date")).agg(
        F.min("time").alias("first_crowded"), F.count(F.lit(1)).alias("n_crowded"))


def scraper_gaps(readings: DataFrame, minutes: int = 60, block: Column | None = None) -> DataFrame:
    """Consecutive distinct reading times of a garage more than ``minutes`` apart."""
    block = block if block is not None else time_block("time")
    times = trimmed(readings).select("name", "time").distinct()
    times = with_previous(times, ["name"], ["time"], block, ["time"])
    gap = _minutes_between(F.col("time"), F.col("prev_time"))
    return (times.filter(F.col("prev__exists") & (gap > minutes))
            .select("name", F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
                    gap.alias("gap_minutes")))


def page_fetch_health(raw_pages: DataFrame) -> DataFrame:
    """Hourly fetch outcomes per status page URL, each landing counted once."""
    pages = raw_pages.select("page_id", "url", "fetched_at", "status",
                             F.col("html").isNull().alias("__empty")).dropDuplicates(["page_id"])
    status = F.col("status")
    return pages.groupBy("url", F.date_trunc("hour", F.col("fetched_at")).cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(status.between(200, 299)).alias("ok"),
        F.count_if(status.between(300, 399)).alias("redirected"),
        F.count_if(status >= 400).alias("failed"),
        F.count_if(F.col("__empty")).alias("empty_body"))


def reading_jumps(readings: DataFrame, points: int = 40, minutes: int = 10, block: Column | None = None) -> DataFrame:
    """Readings whose fullness differs from the previous reading of the garage by more than
    ``points`` within ``minutes``."""
    block = block if block is not None else time_block("time")
    r = trimmed(readings).select("id", "name", "time", "fullness")
    r = with_previous(r, ["name"], ["time", "id"], block, ["id", "time", "fullness"])
    jump = (F.col("prev__exists") & (F.abs(F.col("fullness") - F.col("prev_fullness")) > points)
            & (F.col("time") <= F.timestamp_add("MINUTE", F.lit(minutes), F.col("prev_time"))))
    return r.filter(jump).select("id", "name", "time", "fullness", "prev_id", "prev_time", "prev_fullness")


def stored_reading_repeats(readings: DataFrame) -> DataFrame:
    """Groups of stored rows with the same garage, time and fullness under several ids."""
    r = trimmed(readings)
    return (r.groupBy("name", "time", "fullness")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("id")).alias("ids"))
            .filter(F.col("n_rows") > 1))


def eta_weekday_hour_profile(events: DataFrame) -> DataFrame:
    """Mean logged ETA and share of unavailable service per stop, weekday and hour."""
    e = trimmed(events, "stop_name")
    return e.groupBy("stop_name", "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("time_to_departure").alias("avg_time_to_departure"),
        F.avg((F.col("time_to_departure") == -1).cast("double")).alias("unavailable_share"))


def approx_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of fullness per garage and hour of day. The
    sketch's rank error is at most 1/accuracy of the group size; values are from the data."""
    r = trimmed(readings)
    q = F.percentile_approx("fullness", [0.5, 0.9], accuracy)
    return (r.groupBy("name", F.hour("time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("__q"))
            .select("name", "hour", "n_readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


def shuttle_departures(events: DataFrame, polls: DataFrame, block: Column | None = None) -> DataFrame:
    """Estimated departures per stop from logged and polled ETAs, with the headway to the
    previous departure.

    Logged changes and readable polls form one sequence per stop (by time, source, seq). When
    the ETA rises by more than 2 minutes or service becomes unavailable after a readable ETA,
    the shuttle that ETA announced has left: its departure is estimated as the earlier of the
    announced time (previous time + previous ETA) and the time the rise was seen."""
    block = block if block is not None else time_block("updated_at")
    logged = trimmed(events, "stop_name").select(
        "stop_name", "updated_at", "time_to_departure", F.lit(0).alias("source_order"), "seq")
    polled = (trimmed(polls.dropDuplicates(["seq"]), "stop_name")
              .filter(F.col("time_to_departure").isNotNull())
              .select("stop_name", "updated_at", "time_to_departure", F.lit(1).alias("source_order"), "seq"))
    seq = logged.unionByName(polled)
    seq = with_previous(seq, ["stop_name"], ["updated_at", "source_order", "seq"], block,
                        ["updated_at", "time_to_departure"])
    eta, prev_eta = F.col("time_to_departure"), F.col("prev_time_to_departure")
    left = F.col("prev__exists") & (prev_eta >= 0) & ((eta - prev_eta > 2) | (eta == -1))
    announced = F.timestamp_add("MINUTE", prev_eta, F.col("prev_updated_at"))
    deps = (seq.filter(left)
            .select("stop_name", F.least(announced, F.col("updated_at")).alias("departure_at"),
                    F.when(F.col("source_order") == 0, "log").otherwise("poll").alias("source"))
            .groupBy("stop_name", "departure_at").agg(F.min("source").alias("source")))
    deps = with_previous(deps, ["stop_name"], ["departure_at"], time_block("departure_at"), ["departure_at"])
    return deps.select("stop_name", "departure_at", "source",
                       F.col("prev_departure_at").alias("previous_departure_at"),
                       _minutes_between(F.col("departure_at"), F.col("prev_departure_at")).alias("headway_minutes"))
