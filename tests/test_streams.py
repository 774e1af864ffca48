"""Each stream equals its batch twin, whether the input arrives whole or cut into several
micro-batches in arrival order, and across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from parkstream.plans import chat as CHAT
from parkstream.plans import ingest as ING
from parkstream.plans import streams as P
from parkstream.schemas import TABLES
from parkstream.sources.tables import read_table
from parkstream.streaming import jobs as S
from tests.compare import rows_of_spark

ONCE = {"availableNow": True}


def _cut(base, table, order, n, folder):
    """Write the table as ``n`` files in arrival order, oldest first."""
    t = pq.read_table(f"{base}/{table}.parquet").sort_by(order)
    step = (t.num_rows + n - 1) // n
    os.makedirs(folder)
    for i in range(n):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
        os.utime(f"{folder}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def _scratch():
    return tempfile.mkdtemp(prefix="parkstream-stream-test-")


def test_garage_ingest_stream_cut_and_restart(spark, odd):
    want = rows_of_spark(ING.new_readings(spark, odd))
    assert rows_of_spark(P.garage_ingest_stream(spark, odd)) == want
    d = _scratch()
    _cut(odd, "raw_pages", "seq", 5, f"{d}/in")
    stored = read_table(spark, odd, "garage_readings")
    # two files, stop, then the rest from the same checkpoint
    S.garage_ingest_stream(S.folder_stream(spark, f"{d}/in", "raw_pages", 2), stored, f"{d}/out", f"{d}/rej",
                           f"{d}/ck", {"once": True}).wait()
    S.garage_ingest_stream(S.folder_stream(spark, f"{d}/in", "raw_pages", 1), stored, f"{d}/out", f"{d}/rej",
                           f"{d}/ck", ONCE).wait()
    assert rows_of_spark(S.read_stream_output(spark, f"{d}/out", S.GARAGE_OUT)) == want
    rejects = S.read_stream_output(spark, f"{d}/rej", S.GARAGE_REJECT_OUT)
    assert rejects.count() == ING.X.extract_garage_readings(read_table(spark, odd, "raw_pages")).filter("not valid").count()


def test_shuttle_changes_stream_cut(spark, odd):
    batch = ING.X.extract_shuttle_polls(read_table(spark, odd, "raw_pages")).filter("updated_at is not null")
    det = ING.I.carry_and_detect(batch, "stop_url", ["seq"]).filter("changed")
    want = rows_of_spark(ING.I.enrich_events(det.withColumn("time_to_departure", F.col("filled"))).select(
        "page_id", "stop_url", "stop_name", "time_to_departure", "updated_at", "day_of_week", "hour_of_day",
        "rounded_time_to_departure"))
    got = P.shuttle_changes_stream(spark, odd).select(
        "page_id", "stop_url", "stop_name", "time_to_departure", "updated_at", "day_of_week", "hour_of_day",
        "rounded_time_to_departure")
    assert rows_of_spark(got) == want
    d = _scratch()
    _cut(odd, "raw_pages", "seq", 6, f"{d}/in")
    S.shuttle_changes_stream(S.folder_stream(spark, f"{d}/in", "raw_pages", 1), f"{d}/out", f"{d}/rej", f"{d}/ck",
                             ONCE).wait()
    rejects = S.read_stream_output(spark, f"{d}/rej", S.SHUTTLE_REJECT_OUT)
    no_time = ING.X.extract_shuttle_polls(read_table(spark, odd, "raw_pages")).filter("updated_at is null")
    assert rows_of_spark(rejects.select("page_id")) == rows_of_spark(no_time.select("page_id"))
    got = S.read_stream_output(spark, f"{d}/out", S.SHUTTLE_OUT).select(*[
        "page_id", "stop_url", "stop_name", "time_to_departure", "updated_at", "day_of_week", "hour_of_day",
        "rounded_time_to_departure"])
    assert rows_of_spark(got) == want


def test_pages_landing_again_are_rejected_once(spark, odd):
    """The same pages land once more, read as a later micro-batch after a restart."""
    d = _scratch()
    # Made up for the test: every tenth page loses the element that holds a stop page's time.
    html = F.when(F.col("seq") % 10 == 0, F.replace("html", F.lit("infobox"), F.lit("note"))).otherwise(F.col("html"))
    pages = read_table(spark, odd, "raw_pages").withColumn("html", html)
    pages.write.parquet(f"{d}/in")
    stored = read_table(spark, odd, "garage_readings")
    garage = lambda: S.garage_ingest_stream(S.folder_stream(spark, f"{d}/in", "raw_pages", 1), stored, f"{d}/g", f"{d}/gr", f"{d}/gk", ONCE).wait()
    shuttle = lambda: S.shuttle_changes_stream(S.folder_stream(spark, f"{d}/in", "raw_pages", 1), f"{d}/s", f"{d}/sr", f"{d}/sk", ONCE).wait()
    outputs = {f"{d}/g": S.GARAGE_OUT, f"{d}/gr": S.GARAGE_REJECT_OUT, f"{d}/s": S.SHUTTLE_OUT, f"{d}/sr": S.SHUTTLE_REJECT_OUT}
    read = lambda: [rows_of_spark(S.read_stream_output(spark, folder, schema)) for folder, schema in outputs.items()]
    garage(), shuttle()
    first = read()
    assert all(first)
    pages.write.mode("append").parquet(f"{d}/in")
    garage(), shuttle()
    assert read() == first


def test_state_streams_cut(spark, odd):
    d = _scratch()
    _cut(odd, "garage_readings", "id", 4, f"{d}/in")
    S.latest_state_stream(S.folder_stream(spark, f"{d}/in", "garage_readings", 1), f"{d}/latest", f"{d}/ck1", ONCE).wait()
    got = rows_of_spark(S.read_latest_deltas(spark, f"{d}/latest", ["name"]).select("name", "id", "fullness", "time"))
    want = duckdb.connect().execute(
        f"SELECT rtrim(name), arg_max(id, (time, id)), arg_max(fullness, (time, id)), max(time) "
        f"FROM '{odd}/garage_readings.parquet' GROUP BY 1").fetchall()
    assert got == sorted(want, key=repr)
    S.occupancy_quarter_hours_stream(S.folder_stream(spark, f"{d}/in", "garage_readings", 1), f"{d}/qh", f"{d}/ck2",
                                     ONCE).wait()
    got = rows_of_spark(S.read_latest_deltas(spark, f"{d}/qh", ["name", "window_start"]).select(
        "name", "window_start", "n_readings", "avg_fullness", "min_fullness", "max_fullness"))
    want = duckdb.connect().execute(
        f"SELECT rtrim(name), time_bucket(INTERVAL 15 MINUTE, time), count(*), avg(fullness), min(fullness), "
        f"max(fullness) FROM '{odd}/garage_readings.parquet' GROUP BY 1, 2").fetchall()
    assert got == sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in want), key=repr)
    S.crowded_alert_stream(S.folder_stream(spark, f"{d}/in", "garage_readings", 1), f"{d}/al", f"{d}/ck3", ONCE).wait()
    got = rows_of_spark(spark.read.schema(S.ALERT_OUT).parquet(f"{d}/al"))
    want = duckdb.connect().execute(
        f"SELECT id, name, time, fullness FROM (SELECT id, rtrim(name) AS name, time, fullness, "
        f"lag(fullness) OVER (PARTITION BY rtrim(name) ORDER BY id) AS p FROM '{odd}/garage_readings.parquet') "
        f"WHERE fullness > 85 AND (p IS NULL OR p <= 85)").fetchall()
    assert got == sorted(want, key=repr)
    assert rows_of_spark(P.crowded_alert_stream(spark, odd)) == sorted(want, key=repr)


def test_message_and_archive_streams(spark, odd):
    d = _scratch()
    _cut(odd, "messages", "seq", 4, f"{d}/in")
    S.message_routing_stream(S.folder_stream(spark, f"{d}/in", "messages", 1), f"{d}/r", f"{d}/ck", ONCE).wait()
    got = rows_of_spark(spark.read.schema(S.ROUTE_OUT).parquet(f"{d}/r"))
    assert got == rows_of_spark(CHAT.message_routing(spark, odd))
    got = rows_of_spark(P.completion_archive_stream(spark, odd))
    assert got == rows_of_spark(CHAT.archive_completions(spark, odd))


def test_routing_after_a_broken_off_batch_repeats_nothing(spark, odd, capsys):
    d = _scratch()
    _cut(odd, "messages", "seq", 3, f"{d}/in")
    run = lambda: S.message_routing_stream(S.folder_stream(spark, f"{d}/in", "messages", 1), f"{d}/r", f"{d}/ck", ONCE)
    first = run()
    first.wait()
    first.queries[0].explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "InPandas" not in plan and "StateStoreSave" in plan
    # Without its commit mark, the last batch runs again.
    last = max(int(name) for name in os.listdir(f"{d}/ck/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{d}/ck/commits/{name}")
    run().wait()
    assert os.path.exists(f"{d}/ck/commits/{last}")
    assert rows_of_spark(spark.read.schema(S.ROUTE_OUT).parquet(f"{d}/r")) == rows_of_spark(CHAT.message_routing(spark, odd))


SILENCES_SQL = """
WITH r AS (SELECT id, rtrim(name) AS name, time, max(time) OVER (PARTITION BY rtrim(name) ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM '{table}'),
n AS (SELECT name, time, lead(time) OVER (PARTITION BY name ORDER BY time) AS following FROM r WHERE pm IS NULL OR time > pm)
SELECT name, time, following FROM n
WHERE coalesce(following, (SELECT max(time) FROM '{table}')) > time + INTERVAL 60 MINUTE
"""


def test_silences_are_the_same_however_the_stream_is_cut(spark, odd):
    want = sorted(duckdb.connect().execute(SILENCES_SQL.format(table=f"{odd}/garage_readings.parquet")).fetchall(), key=repr)
    assert want and rows_of_spark(P.silent_garage_stream(spark, odd)) == want
    d = _scratch()
    _cut(odd, "garage_readings", "id", 4, f"{d}/in")
    os.makedirs(f"{d}/landing")
    # Two runs from one checkpoint; the second one finds the other files.
    for files in (["part-000.parquet", "part-001.parquet"], ["part-002.parquet", "part-003.parquet"]):
        for f in files:
            os.link(f"{d}/in/{f}", f"{d}/landing/{f}")
        S.silent_garage_stream(S.folder_stream(spark, f"{d}/landing", "garage_readings", 1), f"{d}/out", f"{d}/ck", ONCE).wait()
    assert rows_of_spark(S.read_silences(spark, f"{d}/out")) == want


def test_an_alarm_is_raised_once_and_withdrawn_when_late_news_disproves_it(spark):
    d = _scratch()
    os.makedirs(f"{d}/in")
    at = lambda h, m: dt.datetime(2025, 12, 1, h, m)
    batches = [[(1, "A", "", 5, at(9, 0)), (2, "B", "", 5, at(9, 0)), (3, "C", "", 5, at(10, 1))], [(4, "C", "", 5, at(10, 30))],
               [(5, "A ", "", 5, at(10, 0)), (6, "B", "", 5, at(8, 0)), (7, "B", "", 5, at(11, 0))]]
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TABLES["garage_readings"]).coalesce(1).write.parquet(f"{d}/in/{i}")
        S.silent_garage_stream(S.folder_stream(spark, f"{d}/in/*", "garage_readings", 1), f"{d}/out", f"{d}/ck", ONCE).wait()
        seen.append(rows_of_spark(S.read_silences(spark, f"{d}/out")))
    assert seen == [[("A", at(9, 0), None), ("B", at(9, 0), None)]] * 2 + [[("B", at(9, 0), at(11, 0))]]
    # The second batch raised nothing again.
    assert spark.read.parquet(f"{d}/out/batch-*").filter("name = 'B'").count() == 2
