"""Streaming jobs run once over the stored tables: each stream is started with an
``availableNow`` trigger on a fresh checkpoint, drained, and its sink read back. In service
the same functions run with the default 60-second trigger on the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkstream.plans.profiles import profile_key
from parkstream.session import new_work_dir
from parkstream.sources.tables import read_table
from parkstream.streaming import jobs as S

ONCE = {"availableNow": True}


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_work_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def garage_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "garage-ingest-stream")
    run = S.garage_ingest_stream(S.table_stream(spark, base, "raw_pages"), read_table(spark, base, "garage_readings"),
                                 out, out + "-rejects", ck, ONCE)
    run.wait()
    return S.read_stream_output(spark, out, S.GARAGE_OUT)


def shuttle_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "shuttle-changes-stream")
    run = S.shuttle_changes_stream(S.table_stream(spark, base, "raw_pages"), out, out + "-rejects", ck, ONCE)
    run.wait()
    return S.read_stream_output(spark, out, S.SHUTTLE_OUT)


def latest_state_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "latest-state-stream")
    S.latest_state_stream(S.table_stream(spark, base, "garage_readings"), out, ck, ONCE).wait()
    return S.read_latest_deltas(spark, out, ["name"]).select("name", "id", "fullness", "time")


def occupancy_quarter_hours_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "quarter-hours-stream")
    S.occupancy_quarter_hours_stream(S.table_stream(spark, base, "garage_readings"), out, ck, ONCE).wait()
    return S.read_latest_deltas(spark, out, ["name", "window_start"]).select(
        "name", "window_start", "n_readings", "avg_fullness", "min_fullness", "max_fullness")


def crowded_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "crowded-alert-stream")
    S.crowded_alert_stream(S.table_stream(spark, base, "garage_readings"), out, ck, ONCE).wait()
    return spark.read.schema(S.ALERT_OUT).parquet(out)


def silent_garage_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "silent-garage-stream")
    S.silent_garage_stream(S.table_stream(spark, base, "garage_readings"), out, ck, ONCE).wait()
    return S.read_silences(spark, out)


def message_routing_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "message-routing-stream")
    S.message_routing_stream(S.table_stream(spark, base, "messages"), out, ck, ONCE).wait()
    return spark.read.schema(S.ROUTE_OUT).parquet(out)


def profile_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "profile-upsert-stream")
    S.profile_upsert_stream(S.table_stream(spark, base, "profile_writes"), out, ck, profile_key(spark), ONCE).wait()
    return S.current_profiles(spark, out)


def completion_archive_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "completion-archive-stream")
    S.completion_archive_stream(S.table_stream(spark, base, "completions"), out, ck, ONCE).wait()
    return spark.read.parquet(out)
