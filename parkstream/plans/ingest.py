"""Ingest jobs: landed pages to stored garage readings and shuttle change-log rows.

A stored table is its base files plus the folders earlier runs appended to. A run writes its
accepted rows to a fresh folder, its rejects to another, and returns what it wrote read back
from storage, so the result does not change when the store grows afterwards.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkstream.functions.html import rstrip_ws
from parkstream.operators import departures as D
from parkstream.operators import extract as X
from parkstream.operators import ingest as I
from parkstream.operators.totals import extend_totals, running_totals
from parkstream.schemas import GARAGE_READINGS, SHUTTLE_EVENTS
from parkstream.session import checkpoint_root, new_work_dir
from parkstream.sources.sinks import finish_run, finished_runs, latest_version, publish_version, read_runs, read_version
from parkstream.sources.tables import read_table

GARAGE_APPENDED = T.StructType(
    [GARAGE_READINGS["id"], T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType())]
    + [GARAGE_READINGS[c] for c in ("name", "address", "fullness", "time")])
GARAGE_REJECTS = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
                               T.StructField("missing", T.StringType())])
SHUTTLE_APPENDED = T.StructType(
    [SHUTTLE_EVENTS["seq"], T.StructField("page_id", T.LongType())]
    + [SHUTTLE_EVENTS[c] for c in ("stop_name", "time_to_departure", "updated_at", "day_of_week", "hour_of_day",
                                   "rounded_time_to_departure")])
SHUTTLE_REJECTS = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("seq", T.LongType()),
                                T.StructField("stop_url", T.StringType()), T.StructField("missing", T.StringType())])

# Freshness limit of a page time relative to its fetch, in hours.
FRESH_HOURS = 6


@dataclass
class IngestRun:
    appended: DataFrame   # rows this run appended, read back from ``target``
    rejects: DataFrame    # rows set aside with the reason
    inserted: int         # number of rows actually appended
    target: str           # folder holding this run's appended rows


def ingest_garage_pages(spark: SparkSession, raw_pages: DataFrame, stored: DataFrame, target: str,
                        rejects_target: str, partition_by_date: bool = False) -> IngestRun:
    """Extract readings from landed pages, quarantine rows missing a field, keep only rows
    newer than the stored and earlier ones of their garage, number them after the greatest
    stored id and append them to ``target`` (partitioned by the reading's date when
    ``partition_by_date``, so later date filters prune folders)."""
    candidates = extracted_once(X.extract_garage_readings(raw_pages))
    rejects = X.missing_fields(candidates.filter(~F.col("valid"))).select("page_id", "position", "missing")
    accepted = I.new_readings(candidates.filter(F.col("valid")), stored)
    numbered = I.number_rows(accepted, ["seq", "position"], "id", stored.select(F.max("id")).scalar())
    rows = numbered.select(*GARAGE_APPENDED.fieldNames())
    if partition_by_date:
        rows.withColumn("date", F.to_date("time")).write.mode("errorifexists").partitionBy("date").parquet(target)
    else:
        rows.write.mode("errorifexists").parquet(target)
    rejects.write.mode("errorifexists").parquet(rejects_target)
    appended = spark.read.schema(GARAGE_APPENDED).parquet(target).select(*GARAGE_APPENDED.fieldNames())
    return IngestRun(appended, spark.read.schema(GARAGE_REJECTS).parquet(rejects_target), appended.count(), target)


def ingest_shuttle_pages(spark: SparkSession, raw_pages: DataFrame, stored: DataFrame, target: str,
                         rejects_target: str) -> IngestRun:
    """Extract one poll per stop page, quarantine pages without a readable time, carry ETAs
    forward and keep changes per stop, add weekday/hour/bucket and append them numbered after
    the greatest stored seq."""
    return _ingest_polls(spark, extracted_once(X.extract_shuttle_polls(raw_pages)), stored, target, rejects_target)


def _ingest_polls(spark: SparkSession, polls: DataFrame, stored: DataFrame, target: str, rejects_target: str,
                  known: DataFrame | None = None) -> IngestRun:
    """``ingest_shuttle_pages`` from extracted polls; ``known`` holds each stop's last ETA of earlier runs."""
    rejects = polls.filter(F.col("updated_at").isNull()).select(
        "page_id", "seq", "stop_url", F.lit("updated_at").alias("missing"))
    detected = I.changes_after(polls.filter(F.col("updated_at").isNotNull()), polls.limit(0) if known is None else known)
    changes = I.enrich_events(detected.withColumn("time_to_departure", F.col("filled")))
    numbered = I.number_rows(changes, ["seq"], "__new_seq", stored.select(F.max("seq")).scalar())
    out = numbered.drop("seq").withColumnRenamed("__new_seq", "seq")
    out.select(*SHUTTLE_APPENDED.fieldNames()).write.mode("errorifexists").parquet(target)
    rejects.write.mode("errorifexists").parquet(rejects_target)
    appended = spark.read.schema(SHUTTLE_APPENDED).parquet(target)
    return IngestRun(appended, spark.read.schema(SHUTTLE_REJECTS).parquet(rejects_target), appended.count(), target)


def ingest_garage_pages_into_store(spark: SparkSession, raw_pages: DataFrame, base_readings: DataFrame,
                                   store: str) -> IngestRun:
    """One garage ingest run against the lasting store: ``base_readings`` and what earlier runs
    appended under ``store``. Pages ingested before add nothing. The rows of a run that breaks off
    are never read. Runs on one store must not overlap."""
    run = uuid.uuid4().hex
    history = stored_readings(spark, base_readings, store)
    done = ingest_garage_pages(spark, raw_pages, history, f"{store}/data/run={run}", f"{store}/rejects/run={run}")
    finish_run(spark, store, run)
    return done


def backfill_missed_readings(spark: SparkSession, raw_pages: DataFrame, base_readings: DataFrame, store: str) -> DataFrame:
    """Append to the lasting store every valid reading of the landed pages whose garage and time it lacks,
    and return these rows.

    Ingest drops readings older than the newest one of their garage; this repairs the gaps that leaves.
    Of several readings of one garage and time the first to arrive is taken. Stored rows stay as they are,
    and another run on the same store appends nothing. Only the part of the history that the pages
    cover is read."""
    run = uuid.uuid4().hex
    history = stored_readings(spark, base_readings, store)
    found = extracted_once(X.extract_garage_readings(raw_pages)).filter("valid").withColumn("name", F.rtrim("name"))
    earliest, latest = found.agg(F.min("time"), F.max("time")).first()
    covered = history.filter(F.col("time").between(F.lit(earliest).cast("timestamp_ntz"), F.lit(latest).cast("timestamp_ntz")))
    missing = found.join(covered.select(F.rtrim("name").alias("name"), "time"), ["name", "time"], "left_anti")
    first = missing.groupBy("name", "time").agg(F.min(F.struct("seq", "position", "page_id", "address", "fullness")).alias("row")).select("name", "time", "row.*")
    numbered = I.number_rows(first, ["seq", "position"], "id", history.select(F.max("id")).scalar())
    target = f"{store}/data/run={run}"
    numbered.select(*GARAGE_APPENDED.fieldNames()).write.mode("errorifexists").parquet(target)
    finish_run(spark, store, run)
    return spark.read.schema(GARAGE_APPENDED).parquet(target)


def missed_readings_backfill(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Readings recovered from the landed pages after one ingest run over them."""
    store = store or new_work_dir(spark, "readings-backfill")
    pages, stored = read_table(spark, base, "raw_pages"), read_table(spark, base, "garage_readings")
    ingest_garage_pages_into_store(spark, pages, stored, store)
    return backfill_missed_readings(spark, pages, stored, store)


def ingest_shuttle_pages_into_store(spark: SparkSession, raw_pages: DataFrame, base_events: DataFrame, store: str) -> IngestRun:
    """One shuttle ingest run against the lasting change log: ``base_events`` and what earlier runs
    appended under ``store``. Only pages that landed after the last run's are read, and each stop goes
    on from its last ETA. A run counts once its version is published, with the stops' state and the
    names of all runs so far; one that breaks off leaves no trace in the log. Runs on one store must
    not overlap."""
    stops = f"{store}/stops"
    version, run = latest_version(spark, stops), uuid.uuid4().hex
    if version is None:
        known, runs = None, spark.createDataFrame([], "run string, upto long")
    else:
        known, runs = read_version(spark, stops, version), _shuttle_runs(spark, store, version)
    upto = runs.agg(F.max("upto")).first()[0]
    pages = raw_pages if upto is None else raw_pages.filter(F.col("seq") > upto)
    polls = extracted_once(X.extract_shuttle_polls(pages))
    done = _ingest_polls(spark, polls, stored_events(spark, base_events, store), f"{store}/data/run={run}", f"{store}/rejects/run={run}", known)
    following = (version or 0) + 1
    seen = polls.agg(F.lit(run).alias("run"), F.coalesce(F.max("seq"), F.lit(upto)).alias("upto"))
    runs.unionByName(seen).write.mode("overwrite").parquet(f"{store}/runs/v={following}")
    readable = polls.filter(F.col("updated_at").isNotNull())
    publish_version(I.last_etas(readable, readable.limit(0) if known is None else known), stops, following)
    return done


def _shuttle_runs(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.schema("run string, upto long").parquet(f"{store}/runs/v={version}")


def stored_events(spark: SparkSession, base_events: DataFrame, store: str) -> DataFrame:
    """The whole shuttle change log: the base table and the published runs under ``store``."""
    version = latest_version(spark, f"{store}/stops")
    if version is None:
        return base_events
    return base_events.unionByName(read_runs(spark, store, SHUTTLE_APPENDED, _shuttle_runs(spark, store, version)).select(*base_events.columns))


def stored_readings(spark: SparkSession, base_readings: DataFrame, store: str) -> DataFrame:
    """All stored garage readings: the base table and the finished runs under ``store``."""
    return base_readings.unionByName(read_runs(spark, store, GARAGE_APPENDED).select(*base_readings.columns))


def update_weekday_totals(spark: SparkSession, base_readings: DataFrame, readings_store: str, totals_store: str) -> DataFrame:
    """Bring the stored running totals up to date with the finished ingest runs and return them.

    The first update reads ``base_readings``; every later one reads only the rows of runs that the
    stored version does not hold yet, and publishes a new version. A version lists its runs, so an
    update that broke off, or that runs again, counts no reading twice. Without new readings nothing
    is written."""
    version = latest_version(spark, totals_store)
    runs = finished_runs(spark, readings_store)
    if version is None:
        held, totals, new = spark.createDataFrame([], "run string"), None, base_readings
    else:
        held = spark.read.schema("run string").parquet(f"{totals_store}/runs/v={version}")
        totals, new = read_version(spark, totals_store, version), base_readings.limit(0)
    pending = runs.join(held, "run", "left_anti")
    new = new.unionByName(read_runs(spark, readings_store, GARAGE_APPENDED, pending).select(*base_readings.columns))
    if version is not None and new.isEmpty():
        return totals
    following = (version or 0) + 1
    held.unionByName(pending).write.mode("overwrite").parquet(f"{totals_store}/runs/v={following}")
    publish_version(running_totals(new) if totals is None else extend_totals(totals, new), totals_store, following)
    return read_version(spark, totals_store, following)


def weekday_running_totals(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Running totals over the stored readings, extended by those that one ingest run of the landed
    pages appends."""
    store = store or new_work_dir(spark, "weekday-totals")
    stored = read_table(spark, base, "garage_readings")
    update_weekday_totals(spark, stored, f"{store}/readings", f"{store}/totals")
    ingest_garage_pages_into_store(spark, read_table(spark, base, "raw_pages"), stored, f"{store}/readings")
    return update_weekday_totals(spark, stored, f"{store}/readings", f"{store}/totals")


def landed_page_scan(spark: SparkSession, base: str) -> DataFrame:
    """Accepted landed pages (status 200-399, with a body), each page once."""
    return X.landed_page_scan(read_table(spark, base, "raw_pages"))


def extract_garage_readings(spark: SparkSession, base: str) -> DataFrame:
    """One candidate reading per garage heading of each accepted page."""
    return X.extract_garage_readings(read_table(spark, base, "raw_pages")).select(
        "page_id", "position", "name", "address", "fullness", "time", "valid")


def extracted_once(df: DataFrame) -> DataFrame:
    """Extracted rows written once to the checkpoint folder (reliable checkpoint), so the
    sequential scans that read them twice do not parse the HTML twice."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_readings(spark: SparkSession, base: str) -> DataFrame:
    """Valid extracted readings newer than stored history and earlier pages, per garage."""
    candidates = extracted_once(X.extract_garage_readings(read_table(spark, base, "raw_pages")))
    accepted = I.new_readings(candidates.filter(F.col("valid")), read_table(spark, base, "garage_readings"))
    return accepted.select("page_id", "position", "name", "address", "fullness", "time")


def garage_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One ingest run of all landed pages against the stored readings; returns the appended rows."""
    return ingest_garage_pages_into_store(spark, read_table(spark, base, "raw_pages"), read_table(spark, base, "garage_readings"),
                                          new_work_dir(spark, "garage-store")).appended


def garage_ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Candidate readings that garage ingest sets aside, with the fields they miss."""
    candidates = X.extract_garage_readings(read_table(spark, base, "raw_pages"))
    return X.missing_fields(candidates.filter(~F.col("valid"))).select("page_id", "position", "name", "missing")


def reading_quality_check(spark: SparkSession, base: str) -> DataFrame:
    """Per garage page: known names without repeats, fullness within 0-100, fresh page time."""
    rows = X.garage_page_rows(X.accepted(read_table(spark, base, "raw_pages"))).dropDuplicates(["page_id", "position"])
    known = (read_table(spark, base, "facilities").select(rstrip_ws(F.col("garage_name")).alias("name"))
             .distinct().withColumn("__known", F.lit(True)))
    checked = rows.join(known, "name", "left")
    fresh = (F.col("t").isNotNull() & (F.col("t") <= F.col("fetched_at"))
             & (F.col("t") >= F.timestamp_add("HOUR", F.lit(-FRESH_HOURS), F.col("fetched_at"))))
    per_page = checked.groupBy("page_id").agg(
        F.first("url").alias("url"), F.max("fetched_at").alias("fetched_at"), F.max("time").alias("t"),
        F.count(F.lit(1)).cast("int").alias("n_garages"),
        F.bool_and(F.coalesce(F.col("__known"), F.lit(False))).alias("names_known"),
        (F.count_distinct("name") == F.count("name")).alias("no_repeats"),
        F.bool_and(F.coalesce(F.col("fullness").between(0, 100), F.lit(False))).alias("fullness_ok"))
    return per_page.select(
        "page_id", "url", "n_garages", "names_known", "no_repeats", "fullness_ok",
        F.coalesce(fresh, F.lit(False)).alias("time_fresh"),
        (F.col("names_known") & F.col("no_repeats") & F.col("fullness_ok") & F.coalesce(fresh, F.lit(False)))
        .alias("passed"))


def extract_shuttle_polls(spark: SparkSession, base: str) -> DataFrame:
    """One poll per accepted stop page."""
    return X.extract_shuttle_polls(read_table(spark, base, "raw_pages"))


def unique_polls(spark: SparkSession, base: str) -> DataFrame:
    """Stored polls, copies of one seq counted once."""
    return read_table(spark, base, "shuttle_polls").dropDuplicates(["seq"])


def eta_carry_forward(spark: SparkSession, base: str) -> DataFrame:
    """Unreadable ETAs filled with the stop's previous readable ETA, or 0 before any."""
    detected = I.carry_and_detect(unique_polls(spark, base))
    return detected.select("seq", "stop_url", "stop_name", F.col("filled").alias("time_to_departure"),
                           "updated_at", "carried")


def eta_changes(spark: SparkSession, base: str) -> DataFrame:
    """Polls where the ETA jumps up by more than 2 minutes or becomes unavailable."""
    detected = I.carry_and_detect(unique_polls(spark, base))
    return detected.filter(F.col("changed")).select(
        "seq", "stop_url", "stop_name", F.col("filled").alias("time_to_departure"), "updated_at")


def announced_departure_errors(spark: SparkSession, base: str) -> DataFrame:
    """How far each departure seen in the polls was from the time announced for it."""
    return D.announced_departure_errors(extracted_once(I.carry_and_detect(unique_polls(spark, base))))


def shuttle_event_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Detected changes with weekday, hour and 5-minute ETA bucket, as the change log stores them."""
    return I.enrich_events(eta_changes(spark, base)).select(
        "seq", "stop_name", "time_to_departure", "updated_at", "day_of_week", "hour_of_day",
        "rounded_time_to_departure")


def shuttle_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One ingest run of all landed stop pages against the stored change log; returns the appended rows."""
    return ingest_shuttle_pages_into_store(spark, read_table(spark, base, "raw_pages"), read_table(spark, base, "shuttle_events"),
                                           new_work_dir(spark, "shuttle-store")).appended


def next_departures(spark: SparkSession, base: str) -> DataFrame:
    """Departure time of every poll with a freshly read ETA of at least 0."""
    return I.next_departures(unique_polls(spark, base))


def rebuild_monotonic_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stored history replayed through the monotonic rule in id order, written as a new
    snapshot and read back."""
    kept = I.monotonic_history(read_table(spark, base, "garage_readings"))
    out_dir = out_dir or new_work_dir(spark, "garage-readings-rebuilt")
    kept.select("id", "name", "address", "fullness", "time").write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(GARAGE_READINGS).parquet(out_dir)


def late_reading_audit(spark: SparkSession, base: str) -> DataFrame:
    """Readings that arrived after a newer reading of the same garage, and how late."""
    return I.late_readings(read_table(spark, base, "garage_readings"))


_POLLS = "(SELECT DISTINCT * FROM shuttle_polls)"
_CARRIED = f"""(SELECT seq, stop_url, stop_name, updated_at, time_to_departure IS NULL AS carried,
  CAST(COALESCE(last_value(time_to_departure IGNORE NULLS) OVER (PARTITION BY stop_url ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS filled FROM {_POLLS})"""
_CHANGES = f"""(SELECT * FROM (SELECT *, COALESCE(lag(filled) OVER (PARTITION BY stop_url ORDER BY seq), -1000) AS prev
  FROM {_CARRIED}) WHERE (filled - prev > 2 AND filled <> 0) OR (filled = -1 AND prev <> -1))"""

ETA_CARRY_FORWARD_SQL = f"""
SELECT seq, stop_url, stop_name, filled AS time_to_departure, updated_at, carried FROM {_CARRIED}
"""

ETA_CHANGES_SQL = f"""
SELECT seq, stop_url, stop_name, filled AS time_to_departure, updated_at FROM {_CHANGES}
"""

SHUTTLE_EVENT_ENRICH_SQL = f"""
SELECT seq, stop_name, filled AS time_to_departure, updated_at, dayname(updated_at) AS day_of_week,
       hour(updated_at) AS hour_of_day, CAST(floor(filled / 5) * 5 AS INTEGER) AS rounded_time_to_departure
FROM {_CHANGES}
"""

NEXT_DEPARTURES_SQL = f"""
SELECT seq, stop_url, stop_name, updated_at + to_minutes(time_to_departure) AS departure_at
FROM {_POLLS} WHERE time_to_departure >= 0
"""

LANDED_PAGE_SCAN_SQL = """
SELECT DISTINCT page_id, seq, url, fetched_at, status, html FROM raw_pages
WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL
"""

REBUILD_MONOTONIC_HISTORY_SQL = """
SELECT id, name, address, fullness, time FROM (
  SELECT id, rtrim(name) AS name, address, fullness, time,
         max(time) OVER (PARTITION BY rtrim(name) ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM garage_readings) WHERE pm IS NULL OR time > pm
"""

LATE_READING_AUDIT_SQL = """
SELECT id, name, time, pm AS prior_max, CAST(epoch(pm) - epoch(time) AS BIGINT) AS lag_seconds FROM (
  SELECT id, rtrim(name) AS name, time,
         max(time) OVER (PARTITION BY rtrim(name) ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM garage_readings) WHERE time < pm
"""
