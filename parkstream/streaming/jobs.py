"""Streaming jobs over landed pages, stored readings, messages, profile writes and model
completions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parkstream.operators import extract as X
from parkstream.operators import ingest as I
from parkstream.operators import messages as M
from parkstream.operators import profiles as PR
from parkstream.operators import questions as Q
from parkstream.operators.sequential import time_block, with_previous
from parkstream.schemas import TABLES
from parkstream.sources.sinks import latest_version, publish_version, read_version
from parkstream.sources.tables import read_table, table_path

DEFAULT_TRIGGER = {"processingTime": "60 seconds"}
# Version of a state table that holds what was known before the stream's first batch (batch 0).
BEFORE_FIRST_BATCH = -1


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a file stream with its declared schema. ``base/name.parquet`` may
    be a folder of files (each new file is new input) or a single file."""
    read_table(spark, base, name)  # A missing table is an error here, not a stream without input.
    reader = spark.readStream.schema(TABLES[name]).option("basePath", base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark streams only folders, unless the path is a pattern. This pattern fits just the table itself.
    return reader.parquet(f"{table_path(base, name)[:-1]}[t]")


def folder_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A folder of Parquet files of one table's schema as a file stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


@dataclass
class StreamRun:
    queries: list[StreamingQuery]
    outputs: dict[str, str]

    def wait(self) -> None:
        for q in self.queries:
            q.awaitTermination()


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Exactly-once Parquet file sink (the sink's own log records committed batches)."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _trigger(w, trigger).start()


# ---------------------------------------------------------------- garage ingest

GARAGE_OUT = "page_id long, position int, name string, address string, fullness int, time timestamp_ntz"
GARAGE_REJECT_OUT = "page_id long, position int, missing string"


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Rows of one micro-batch to a folder of their own; a retried batch rewrites the same folder."""
    df.write.mode("overwrite").parquet(f"{folder}/batch-{batch_id}")


def read_stream_output(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Every batch folder a routed stream has written (empty before the first batch)."""
    return _read_or_empty(spark, f"{folder}/batch-*", schema)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def garage_ingest_stream(pages: DataFrame, stored: DataFrame, out_dir: str, rejects_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamRun:
    """Landed pages as a stream, parsed once per micro-batch. Copies of a page count once, also when
    they land in later batches. Rows missing a field go to the rejects folder. The others pass the
    rule of the batch job against the greatest time known per garage: a small table with a version
    per batch beside the checkpoint, which starts from the stored history, read only once."""
    marks = f"{checkpoint}-marks"
    if latest_version(stored.sparkSession, marks) is None:
        publish_version(I.stored_high_water(stored).withColumnRenamed("__stored_max", "time"), marks, BEFORE_FIRST_BATCH)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = batch.filter("valid")
        known = read_version(batch.sparkSession, marks, latest_version(batch.sparkSession, marks, before=batch_id))
        _write_batch(I.new_readings(valid, known).select("page_id", "position", "name", "address", "fullness", "time"),
                     out_dir, batch_id)
        _write_batch(batch.filter("NOT valid").select("page_id", "position", "missing"), rejects_dir, batch_id)
        raised = I.stored_high_water(known.unionByName(valid.select("name", "time")))
        publish_version(raised.withColumnRenamed("__stored_max", "time"), marks, batch_id)
        batch.unpersist()

    rows = X.missing_fields(X.extract_garage_readings(pages))
    w = rows.writeStream.outputMode("append").foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return StreamRun([_trigger(w, trigger).start()], {"accepted": out_dir, "rejects": rejects_dir})


# ---------------------------------------------------------------- shuttle changes

SHUTTLE_OUT = ("page_id long, stop_url string, stop_name string, time_to_departure int, updated_at timestamp_ntz, "
               "day_of_week string, hour_of_day int, rounded_time_to_departure int")
SHUTTLE_REJECT_OUT = "page_id long, seq long, stop_url string, missing string"


def shuttle_changes_stream(pages: DataFrame, out_dir: str, rejects_dir: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamRun:
    """Stop pages as a stream, parsed once per micro-batch: one poll per page, also when copies land
    in later batches, and pages without a readable time to the rejects folder. The other polls pass
    the change rule of the batch job after one row per stop that holds its last ETA. Those rows are
    a small table with a version per batch beside the checkpoint."""
    etas = f"{checkpoint}-etas"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        polls = batch.filter(F.col("updated_at").isNotNull())
        previous = latest_version(batch.sparkSession, etas, before=batch_id)
        known = polls.limit(0) if previous is None else read_version(batch.sparkSession, etas, previous)
        changes = I.changes_after(polls, known)
        _write_batch(I.enrich_events(changes.withColumn("time_to_departure", F.col("filled"))).select(
            "page_id", "stop_url", "stop_name", "time_to_departure", "updated_at", "day_of_week", "hour_of_day",
            "rounded_time_to_departure"), out_dir, batch_id)
        _write_batch(batch.filter(F.col("updated_at").isNull()).select(
            "page_id", "seq", "stop_url", F.lit("updated_at").alias("missing")), rejects_dir, batch_id)
        publish_version(I.last_etas(polls, known), etas, batch_id)
        batch.unpersist()

    w = X.extract_shuttle_polls(pages).writeStream.outputMode("append").foreachBatch(ingest).option(
        "checkpointLocation", checkpoint)
    return StreamRun([_trigger(w, trigger).start()], {"changes": out_dir, "rejects": rejects_dir})


# ---------------------------------------------------------------- state snapshots

def _delta_sink(df: DataFrame, root: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Update-mode sink: each micro-batch writes only the keys it changed, to
    ``root/batch-<id>`` with the batch id (a retried batch rewrites the same folder)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{root}/batch-{batch_id}")
    w = df.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def read_latest_deltas(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Current state of a delta sink: per key, the row of the latest batch that changed it."""
    deltas = spark.read.parquet(f"{root}/batch-*")
    values = [c for c in deltas.columns if c not in keys and c != "__batch"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("__batch"))
    return deltas.groupBy(*keys).agg(latest.alias("__r")).select(*keys, *[F.col(f"__r.{c}").alias(c) for c in values])


def read_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version of a snapshot sink (found from its marker files)."""
    return read_version(spark, root, latest_version(spark, root))


def latest_state_stream(readings: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """Newest reading per garage (greatest time, then id), published after every batch for the
    garages the batch changed. A streaming aggregate: partial per task, merged in the state
    store; ``read_latest_deltas(root, ["name"])`` gives the current state."""
    r = readings.withColumn("name", F.rtrim("name"))
    agg = r.groupBy("name").agg(F.max_by(F.struct("id", "fullness", "time"), F.struct("time", "id")).alias("__r"))
    out = agg.select("name", "__r.id", "__r.fullness", "__r.time")
    return StreamRun([_delta_sink(out, root, checkpoint, trigger)], {"state": root})


def quarter_hour_start(ts) -> F.Column:
    """Start of the 15-minute interval of a wall-clock time, aligned to the hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                (F.floor(F.minute(ts) / 15) * 15).cast("int"), F.lit(0))


def occupancy_quarter_hours_stream(readings: DataFrame, root: str, checkpoint: str,
                                   trigger: dict | None = None) -> StreamRun:
    """Quarter-hour summaries per garage; late readings update their own window, so no
    watermark is used and the (garages x quarter-hours) state is kept. Each batch publishes
    only the windows it changed; ``read_latest_deltas(root, ["name", "window_start"])``."""
    r = readings.withColumn("name", F.rtrim("name")).withColumn("window_start", quarter_hour_start(F.col("time")))
    agg = r.groupBy("name", "window_start").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("fullness").alias("avg_fullness"),
        F.min("fullness").alias("min_fullness"), F.max("fullness").alias("max_fullness"))
    return StreamRun([_delta_sink(agg, root, checkpoint, trigger)], {"state": root})


CROWDED_ABOVE = 85
ALERT_OUT = "id long, name string, time timestamp_ntz, fullness int"
ALERT_STATE = "prev_fullness int, last_id long"


def _crowded_alerts(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts for one garage's readings in id order: above the threshold after a reading at
    or below it, or as the first reading; ids not after the last one seen are skipped."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values("id", kind="stable")
    prev0, last_id = state.get if state.exists else (None, None)
    if last_id is not None:
        rows = rows[rows["id"] > last_id]
    cols = ["id", "name", "time", "fullness"]
    if rows.empty:
        state.update((prev0, last_id))
        yield pd.DataFrame(columns=cols)
        return
    full = rows["fullness"].to_numpy(dtype="int64")
    prev = np.concatenate(([CROWDED_ABOVE if prev0 is None else prev0], full[:-1]))
    alert = (full > CROWDED_ABOVE) & (prev <= CROWDED_ABOVE)
    state.update((int(full[-1]), int(rows["id"].iloc[-1])))
    yield rows[alert][cols]


def crowded_alert_stream(readings: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """An alert each time a garage goes above 85 percent after a reading at or below it (or
    its first reading); the previous fullness per garage is checkpointed state."""
    r = readings.withColumn("name", F.rtrim("name")).select("id", "name", "time", "fullness")
    alerts = r.groupBy("name").applyInPandasWithState(_crowded_alerts, ALERT_OUT, ALERT_STATE, "append",
                                                      GroupStateTimeout.NoTimeout)
    return StreamRun([_file_sink(alerts, out_dir, checkpoint, trigger)], {"alerts": out_dir})


SILENT_MINUTES = 60


def silent_garage_stream(readings: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """An alarm for every garage that has sent nothing new for more than an hour, closed when it is back.

    News is a reading later than all earlier ones of its garage. Each batch continues from a small
    table beside the checkpoint: per garage its last news and whether an alarm is out for it, and the
    newest time of all garages, by which silence is measured. A batch writes only the alarms it
    raises, closes or withdraws (when late news shows that there was no silence). A batch that runs
    again after a restart rewrites the same rows. ``read_silences`` gives the current alarms."""
    known_root = f"{checkpoint}-news"
    known_schema = "name string, time timestamp_ntz, alarmed boolean, newest timestamp_ntz"

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("id", "name", "time").persist()
        version = latest_version(spark, known_root, before=batch_id)
        known = spark.createDataFrame([], known_schema) if version is None else read_version(spark, known_root, version)
        newest = batch.select(F.col("time").alias("newest")).unionByName(known.select("newest")).select(F.max("newest")).scalar()
        news = I.new_readings(batch, known, ["id"]).select("name", "time", F.lit(False).alias("alarmed"))
        steps = with_previous(news.unionByName(known.drop("newest")), ["name"], ["time"], time_block("time", 86400), ["time", "alarmed"])
        silent = lambda since, until: F.timestamp_diff("SECOND", since, until) > SILENT_MINUTES * 60
        broken = silent(F.col("prev_time"), F.col("time"))
        ended = steps.filter(F.col("prev_time").isNotNull() & (broken | F.col("prev_alarmed"))).select(
            "name", F.col("prev_time").alias("silent_since"), F.when(broken, F.col("time")).alias("resumed_at"), (~broken).alias("withdrawn"))
        # News of a garage have different times.
        last = steps.groupBy("name").agg(F.max_by("alarmed", "time").alias("alarmed"), F.max("time").alias("time")).select(
            "name", "time", "alarmed", silent(F.col("time"), newest).alias("silent"))
        raised = last.filter("silent AND NOT alarmed").select(
            "name", F.col("time").alias("silent_since"), F.lit(None).cast("timestamp_ntz").alias("resumed_at"), F.lit(False).alias("withdrawn"))
        _write_batch(ended.unionByName(raised).withColumn("__batch", F.lit(batch_id).cast("long")), root, batch_id)
        publish_version(last.select("name", "time", (F.col("alarmed") | F.col("silent")).alias("alarmed"), newest.alias("newest")), known_root, batch_id)
        batch.unpersist()

    w = readings.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    return StreamRun([_trigger(w, trigger).start()], {"silences": root})


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """(name, silent_since, resumed_at) of every silence; resumed_at is NULL while it lasts."""
    return read_latest_deltas(spark, root, ["name", "silent_since"]).filter("NOT withdrawn").select("name", "silent_since", "resumed_at")


ROUTE_OUT = "message_id long, seq long, routes array<string>"


def message_routing_stream(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
                           ) -> StreamRun:
    """Routing labels of each message id once: the first delivery (lowest seq of the first batch that
    holds the id) is routed and the id remembered in checkpointed state, so redeliveries produce
    nothing."""
    # Every row of a batch has the batch's time, also when the batch runs again.
    routed = M.with_routes(messages).select("message_id", F.current_timestamp().alias("arrived"), "seq", "routes")
    first = routed.groupBy("message_id").agg(F.min(F.struct("arrived", "seq", "routes")).alias("first"), F.max("arrived").alias("last"))
    new = first.filter("first.arrived = last").select("message_id", "first.seq", "first.routes")
    restarted = True

    def append(batch: DataFrame, batch_id: int) -> None:
        nonlocal restarted
        if restarted:  # A run that broke off may have written some of its last batch.
            written = _read_or_empty(batch.sparkSession, out_dir, ROUTE_OUT).select(F.col("message_id").alias("written"))
            batch = batch.join(written, F.col("message_id").eqNullSafe(F.col("written")), "left_anti")
        batch.write.mode("append").parquet(out_dir)
        restarted = False

    w = new.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return StreamRun([_trigger(w, trigger).start()], {"routes": out_dir})


def profile_upsert_stream(writes: DataFrame, root: str, checkpoint: str, key: bytes,
                          trigger: dict | None = None) -> StreamRun:
    """The encrypted profile snapshot maintained from a stream of writes. Each batch merges its
    writes with the current state by write seq (deletes kept as tombstones, so an older copy
    arriving later changes nothing) and publishes a new version folder."""
    state_root = f"{root}/state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w = PR.unique_writes(batch).withColumn("username_hashed", M.hash_username(F.col("username")))
        schedule, strikes = PR.split_strikes(F.coalesce(F.col("schedule"), F.lit("")))
        incoming = w.select("username_hashed", "seq", "op",
                            F.when(F.col("op") == "upsert", PR.encrypt(F.col("username"), key)).alias("username"),
                            F.when(F.col("op") == "upsert", PR.encrypt(schedule, key)).alias("schedule"),
                            F.col("written_at").alias("dateadded"), strikes.cast("int").alias("strikes"))
        previous = latest_version(spark, state_root, before=batch_id)
        current = None if previous is None else read_version(spark, state_root, previous)
        merged = incoming if current is None else current.unionByName(incoming)
        latest = merged.groupBy("username_hashed").agg(
            F.max_by(F.struct("seq", "op", "username", "schedule", "dateadded", "strikes"), F.col("seq")).alias("r"))
        publish_version(latest.select("username_hashed", "r.*"), state_root, batch_id)

    w = writes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return StreamRun([_trigger(w, trigger).start()], {"state": state_root})


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The published profile snapshot of ``profile_upsert_stream`` (tombstones removed)."""
    state = read_current_snapshot(spark, f"{root}/state")
    return state.filter(F.col("op") == "upsert").select(
        "username_hashed", "username", "schedule", "dateadded", "strikes")


def completion_archive_stream(completions: DataFrame, out_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamRun:
    """Screening, command and final-stage prompts and replies appended to the archive."""
    rows = Q.archive_rows(completions)
    return StreamRun([_file_sink(rows, out_dir, checkpoint, trigger)], {"archive": out_dir})


__all__ = ["table_stream", "folder_stream", "garage_ingest_stream", "shuttle_changes_stream", "latest_state_stream",
           "occupancy_quarter_hours_stream", "crowded_alert_stream", "message_routing_stream",
           "profile_upsert_stream", "completion_archive_stream", "current_profiles", "read_current_snapshot",
           "read_stream_output", "read_latest_deltas"]
