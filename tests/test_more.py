"""Brute-force and round-trip checks of jobs that SQL does not state directly."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
from parkstream.plans import chat as CHAT
from parkstream.plans import ingest as ING
from parkstream.plans import reports as REP
from parkstream.sources.tables import read_table
from tests.compare import assert_same, rows_of_spark
from tests.test_ingest import _expected_garage_rows, _expected_poll


def test_adhoc_sql_report_matches_duckdb(spark, medium):
    got = sorted(r.parking_info for r in REP.adhoc_sql_report(spark, medium).collect())
    rows = duckdb.connect().execute(
        REP.ADHOC_DEFAULT_SQL.replace("FROM garage_readings",
                                      f"FROM (SELECT rtrim(name) AS name, fullness FROM '{medium}/garage_readings.parquet')")
    ).fetchall()
    assert got == sorted(", ".join(str(x) for x in r) for r in rows)
    own = REP.adhoc_sql_report(spark, medium, "SELECT name AS parking_info FROM garage_readings WHERE false")
    assert own.count() == 0


def test_report_json_round_trip(spark, medium):
    objects = [json.loads(r.json) for r in REP.export_report_json(spark, medium).collect()]
    assert all(set(o) == {"fullness", "name"} for o in objects)
    want = sorted(((r.fullness, r.name) for r in REP.garage_latest_report(spark, medium).collect()), key=repr)
    assert sorted(((o["fullness"], o["name"]) for o in objects), key=repr) == want
    assert any(o["fullness"] is None for o in objects)


def test_reading_quality_brute_force(spark, odd):
    con = duckdb.connect()
    pages = con.execute(f"SELECT DISTINCT page_id, url, fetched_at, html FROM '{odd}/raw_pages.parquet' "
                        "WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL").fetchall()
    known = {n.rstrip() for (n,) in con.execute(f"SELECT garage_name FROM '{odd}/facilities.parquet'").fetchall()}
    want = []
    for pid, url, fetched, html in pages:
        rows = _expected_garage_rows(html)
        if not rows:
            continue
        names = [r[1] for r in rows]
        t = rows[0][4]
        ok_names = all(n in known for n in names)
        no_rep = len(set(names)) == len(names)
        full_ok = all(r[3] is not None and 0 <= r[3] <= 100 for r in rows)
        fresh = t is not None and fetched - dt.timedelta(hours=6) <= t <= fetched
        want.append((pid, url, len(rows), ok_names, no_rep, full_ok, fresh, ok_names and no_rep and full_ok and fresh))
    assert rows_of_spark(ING.reading_quality_check(spark, odd)) == sorted(want, key=repr)


def test_shuttle_ingest_brute_force(spark, odd):
    pages = duckdb.connect().execute(f"SELECT DISTINCT page_id, seq, url, html FROM '{odd}/raw_pages.parquet' "
                                     "WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL ORDER BY seq").fetchall()
    state, want = {}, []
    for pid, seq, url, html in pages:
        poll = _expected_poll(html)
        if poll is None or poll[2] is None:
            continue
        name, eta, t = poll
        prev, last = state.get(url, (-1000, 0))
        cur = last if eta is None else eta
        if (cur - prev > 2 and cur != 0) or (cur == -1 and prev != -1):
            want.append((pid, name, cur, t, t.strftime("%A"), t.hour, math.floor(cur / 5) * 5))
        state[url] = (cur, cur)
    got = ING.shuttle_page_ingest(spark, odd).select(
        "page_id", "stop_name", "time_to_departure", "updated_at", "day_of_week", "hour_of_day",
        "rounded_time_to_departure")
    assert rows_of_spark(got) == sorted(want, key=repr)


def test_facility_distances_brute_force(spark, medium):
    con = duckdb.connect()
    cells = {n: (c, q) for n, c, q in con.execute(f"SELECT name, cell, quadrant FROM '{medium}/places.parquet'").fetchall()}
    facs = con.execute(f"SELECT ord, name, cell, quadrant FROM '{medium}/facilities.parquet' WHERE cell IS NOT NULL").fetchall()

    def xy(cell, quad):
        row, col, q = ord(cell[0]) - 65, int(cell[1]) - 1, int(quad[1]) - 1
        return 2 * col + q % 2, 2 * row + q // 2
    matched = {r.place for r in CHAT.match_places(spark, medium).collect() if r.place is not None}
    want = []
    for p in matched:
        px, py = xy(*cells[p])
        for o, n, c, q in facs:
            fx, fy = xy(c, q)
            want.append((p, o, n, round(math.hypot(px - fx, py - fy), 3)))
    assert rows_of_spark(CHAT.facility_distances(spark, medium)) == sorted(want, key=repr)


def test_archive_matches_sql(spark, medium):
    assert_same(CHAT.archive_completions(spark, medium), medium, CHAT.ARCHIVE_COMPLETIONS_SQL)


def test_ingest_rejects_brute_force(spark, odd):
    pages = duckdb.connect().execute(f"SELECT DISTINCT page_id, html FROM '{odd}/raw_pages.parquet' "
                                     "WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL").fetchall()
    want = []
    for pid, html in pages:
        for pos, name, addr, full, t in _expected_garage_rows(html):
            missing = ",".join(f for f, v in (("address", addr), ("fullness", full), ("time", t)) if v is None)
            if missing:
                want.append((pid, pos, name, missing))
    got = rows_of_spark(ING.garage_ingest_rejects(spark, odd))
    assert got == sorted(want, key=repr) and got
