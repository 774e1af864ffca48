from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

import duckdb
import pytest
from pyspark.sql import functions as F
from parkstream.operators import ingest as I
from parkstream.operators.sequential import id_block
from parkstream.plans import ingest as P
from parkstream.session import new_work_dir
from parkstream.sources.tables import read_table
from tests.compare import assert_same, rows_of_spark

SQL_CASES = [
    (P.eta_carry_forward, P.ETA_CARRY_FORWARD_SQL),
    (P.eta_changes, P.ETA_CHANGES_SQL),
    (P.shuttle_event_enrich, P.SHUTTLE_EVENT_ENRICH_SQL),
    (P.next_departures, P.NEXT_DEPARTURES_SQL),
    (P.landed_page_scan, P.LANDED_PAGE_SCAN_SQL),
    (P.rebuild_monotonic_history, P.REBUILD_MONOTONIC_HISTORY_SQL),
    (P.late_reading_audit, P.LATE_READING_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_sequential_jobs_match_sql(spark, medium, odd, job, sql):
    for base in (medium, odd):
        assert_same(job(spark, base), base, sql)


def test_small_blocks_give_the_same_answers(spark, odd):
    """Blocks of a few rows force every carry across block boundaries."""
    readings = read_table(spark, odd, "garage_readings")
    late = I.late_readings(readings, block=id_block("id", 7))
    assert_same(late, odd, P.LATE_READING_AUDIT_SQL)
    kept = I.monotonic_history(readings, block=id_block("id", 5)).select("id", "name", "address", "fullness", "time")
    assert_same(kept, odd, P.REBUILD_MONOTONIC_HISTORY_SQL)
    polls = read_table(spark, odd, "shuttle_polls").dropDuplicates(["seq"])
    det = I.carry_and_detect(polls, block=id_block("seq", 3))
    assert_same(det.filter("changed").select("seq", "stop_url", "stop_name", F.col("filled").alias("t"), "updated_at"),
                odd, P.ETA_CHANGES_SQL)


def test_eta_rule_golden(spark):
    etas = [0, 12, 11, 13, 16, -1, -1, 1, -1, 2, 0, 19]
    rows = [(i + 1, "u", "Main Gate", e, dt.datetime(2023, 4, 25, 10, i)) for i, e in enumerate(etas)]
    polls = spark.createDataFrame(rows, "seq long, stop_url string, stop_name string, time_to_departure int, updated_at timestamp_ntz")
    for size in (2, 100):
        det = I.enrich_events(I.carry_and_detect(polls, block=id_block("seq", size))
                              .filter("changed").withColumn("time_to_departure", F.col("filled")))
        got = sorted((r.seq, r.rounded_time_to_departure) for r in det.collect())
        assert got == [(2, 10), (5, 15), (6, -5), (9, -5), (10, 0), (12, 15)]
    carried = spark.createDataFrame([(1, None), (2, 7), (3, None), (4, -1)], "seq long, time_to_departure int") \
        .withColumn("stop_url", F.lit("u"))
    got = sorted((r.seq, r.filled, r.carried) for r in I.carry_and_detect(carried).collect())
    assert got == [(1, 0, True), (2, 7, False), (3, 7, True), (4, -1, False)]


GARAGE_PAGE = """<p class="timestamp">Last updated 2023-4-25 1:05:00 PM <a href="/">Refresh</a></p>
<h2 class="garage__name">North Garage </h2>
<a class="garage__address" href="https://maps.example.com/place/1+First+St">1 First St</a>
<span class="garage__fullness"> 36 % </span>
<h2 id="x" class="garage__name garage__name--alert">South &amp; Co Garage </h2>
<a href="https://maps.example.com/place/2+Second+St" class="extra garage__address">2 Second St</a>
<span class="garage__fullness"> Full </span>
<h2 class="garage__name">West Garage</h2>
<span class="garage__fullness"> FULL </span>"""

SHUTTLE_PAGE = """<h2>Next departures for Main Gate</h2>
<ul id="stop-departures-list">
  <li class="eta-route">Spring 2023: 19 minutes</li>
  <li class="eta-route">Spring 2023: 27 minutes</li>
</ul>
<p id="infobox">Last updated Tue Apr 25 2023 13:50:26 GMT-0700 (Pacific Daylight Time)</p>"""


def _pages(spark, htmls):
    rows = [(i, i, f"https://example.org/{i}", dt.datetime(2023, 4, 25, 13, 30), 200, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id long, seq long, url string, fetched_at timestamp_ntz, status int, html string")


class _GarageParser(HTMLParser):
    """Independent reading of a garage page with the standard-library HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.stack, self.page_time, self._in = [], [], None, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "h2" and "garage__name" in classes:
            self.rows.append({"name": "", "href": None, "full": None})
            self._in = "name"
        elif tag == "a" and "garage__address" in classes and self.rows and self.rows[-1]["href"] is None:
            self.rows[-1]["href"] = a.get("href") or ""
        elif tag == "span" and "garage__fullness" in classes and self.rows and self.rows[-1]["full"] is None:
            self.rows[-1]["full"] = ""
            self._in = "full"
        elif tag == "p" and "timestamp" in classes and self.page_time is None:
            self.page_time = ""
            self._in = "time"

    def handle_endtag(self, tag):
        if (tag, self._in) in (("h2", "name"), ("span", "full"), ("p", "time")):
            self._in = None

    def handle_data(self, data):
        if self._in == "name":
            self.rows[-1]["name"] += data
        elif self._in == "full":
            self.rows[-1]["full"] += data
        elif self._in == "time":
            self.page_time += data


def _expected_garage_rows(html: str):
    p = _GarageParser()
    p.feed(html)
    p.close()
    t = None
    if p.page_time is not None:
        text = p.page_time.replace("Last updated ", "").replace("Refresh", "").strip()
        try:
            t = dt.datetime.strptime(text, "%Y-%m-%d %I:%M:%S %p")
        except ValueError:
            t = None
    out = []
    for i, r in enumerate(p.rows, start=1):
        full = r["full"]
        if full is None:
            f = None
        elif "Full" in full:
            f = 100
        else:
            digits = "".join(ch for ch in full if ch in "0123456789")
            f = int(digits) if digits else None
        parts = r["href"].split("place/") if r["href"] is not None else []
        addr = parts[1] if len(parts) > 1 else None
        out.append((i, r["name"].rstrip(), addr, f, t))
    return out


def test_garage_extraction_matches_an_html_parser(spark, medium, odd):
    for base in (medium, odd):
        con = duckdb.connect()
        pages = con.execute(f"SELECT DISTINCT page_id, html FROM '{base}/raw_pages.parquet' "
                            "WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL").fetchall()
        want = sorted(((pid,) + row for pid, h in pages for row in _expected_garage_rows(h)), key=repr)
        got = rows_of_spark(P.extract_garage_readings(spark, base).select(
            "page_id", "position", "name", "address", "fullness", "time"))
        assert got == want


def test_new_readings_brute_force(spark, odd):
    cand = P.extract_garage_readings(spark, odd).filter("valid")
    seq = read_table(spark, odd, "raw_pages").select("page_id", "seq").distinct()
    batch = sorted(cand.join(seq, "page_id").collect(), key=lambda r: (r.seq, r.position))
    stored = {r.name: r.t for r in read_table(spark, odd, "garage_readings")
              .groupBy(F.rtrim("name").alias("name")).agg(F.max("time").alias("t")).collect()}
    high = dict(stored)
    want = []
    for r in batch:
        name = r.name.rstrip(" ")
        if name not in high or r.time > high[name]:
            want.append((r.page_id, r.position))
        high[name] = max(high.get(name, r.time), r.time)
    got = sorted((r.page_id, r.position) for r in P.new_readings(spark, odd).collect())
    assert got == sorted(want)


def test_garage_ingest_appends_once(spark, odd):
    raw = read_table(spark, odd, "raw_pages")
    stored = read_table(spark, odd, "garage_readings")
    first = P.ingest_garage_pages(spark, raw, stored, new_work_dir(spark, "t-app"), new_work_dir(spark, "t-rej"))
    expected = P.new_readings(spark, odd).count()
    assert first.inserted == expected > 0
    max_id = stored.agg(F.max("id")).first()[0]
    ids = sorted(r.id for r in first.appended.collect())
    assert ids == list(range(max_id + 1, max_id + 1 + expected))
    assert first.rejects.count() > 0
    again_stored = read_table(spark, odd, "garage_readings", [first.target])
    second = P.ingest_garage_pages(spark, raw, again_stored, new_work_dir(spark, "t-app"), new_work_dir(spark, "t-rej"))
    assert second.inserted == 0


def test_backfill_completes_the_history_once(spark, odd, tmp_path):
    raw, stored = read_table(spark, odd, "raw_pages"), read_table(spark, odd, "garage_readings")
    P.ingest_garage_pages_into_store(spark, raw, stored, str(tmp_path))
    before = P.stored_readings(spark, stored, str(tmp_path)).collect()
    known, greatest = {(r.name.rstrip(" "), r.time) for r in before}, max(r.id for r in before)
    seq = raw.select("page_id", "seq").distinct()
    want = []
    for r in sorted(P.extract_garage_readings(spark, odd).filter("valid").join(seq, "page_id").collect(), key=lambda r: (r.seq, r.position)):
        if (r.name.rstrip(" "), r.time) not in known:
            known.add((r.name.rstrip(" "), r.time))
            want.append((greatest + len(want) + 1, r.page_id, r.position, r.name.rstrip(" "), r.address, r.fullness, r.time))
    got = P.backfill_missed_readings(spark, raw, stored, str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == want and want
    assert P.stored_readings(spark, stored, str(tmp_path)).count() == len(before) + len(want)
    assert P.backfill_missed_readings(spark, raw, stored, str(tmp_path)).count() == 0
    assert P.backfill_missed_readings(spark, raw.limit(0), stored, str(tmp_path)).count() == 0


def test_shuttle_ingest_numbers_changes(spark, odd):
    raw = read_table(spark, odd, "raw_pages")
    stored = read_table(spark, odd, "shuttle_events")
    run = P.ingest_shuttle_pages(spark, raw, stored, new_work_dir(spark, "t-sh"), new_work_dir(spark, "t-shr"))
    max_seq = stored.agg(F.max("seq")).first()[0]
    rows = sorted(run.appended.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(max_seq + 1, max_seq + 1 + len(rows)))
    assert run.inserted == len(rows) > 0
    assert all(r.rounded_time_to_departure == (r.time_to_departure // 5) * 5 for r in rows)


def test_shuttle_runs_on_one_store_equal_a_single_run(spark, odd, tmp_path):
    raw, stored = read_table(spark, odd, "raw_pages"), read_table(spark, odd, "shuttle_events")
    middle = raw.agg(F.max("seq")).first()[0] // 2
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    whole = rows(P.ingest_shuttle_pages_into_store(spark, raw, stored, f"{tmp_path}/once").appended)
    first = P.ingest_shuttle_pages_into_store(spark, raw.filter(F.col("seq") <= middle), stored, f"{tmp_path}/runs")
    early = P.stored_events(spark, stored, f"{tmp_path}/runs")
    second = P.ingest_shuttle_pages_into_store(spark, raw, stored, f"{tmp_path}/runs")
    assert rows(first.appended) + rows(second.appended) == whole and first.inserted and second.inserted
    assert P.ingest_shuttle_pages_into_store(spark, raw, stored, f"{tmp_path}/runs").inserted == 0
    log = P.stored_events(spark, stored, f"{tmp_path}/runs")
    assert log.count() == stored.count() + len(whole) and early.count() == stored.count() + first.inserted


class _ShuttleParser(HTMLParser):
    """Independent reading of a stop page with the standard-library HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.h2 = self.li = self.info = None
        self._in = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "h2" and self.h2 is None:
            self.h2, self._in = "", "h2"
        elif tag == "li" and "eta-route" in (a.get("class") or "").split() and self.li is None:
            self.li, self._in = "", "li"
        elif tag == "p" and a.get("id") == "infobox" and self.info is None:
            self.info, self._in = "", "info"

    def handle_endtag(self, tag):
        if (tag, self._in) in (("h2", "h2"), ("li", "li"), ("p", "info")):
            self._in = None

    def handle_data(self, data):
        if self._in == "h2":
            self.h2 += data
        elif self._in == "li":
            self.li += data
        elif self._in == "info":
            self.info += data


def _expected_poll(html: str):
    p = _ShuttleParser()
    p.feed(html)
    p.close()
    if p.h2 is None or not p.h2.startswith("Next departures for "):
        return None
    if p.li is None:
        eta = -1
    else:
        low = p.li.lower()
        m = re.search(r"(\d+) minutes", low)
        eta = -1 if "no etas currently available" in low else 0 if "now" in low else int(m[1]) if m else None
    t = None
    m = re.search(r"[A-Z][a-z]{2} ([A-Z][a-z]{2}) (\d{1,2}) (\d{4}) (\d{1,2}):(\d{2}):(\d{2}) GMT([+-])(\d{2})(\d{2})",
                  p.info or "")
    if m:
        from zoneinfo import ZoneInfo
        month = dt.datetime.strptime(m[1], "%b").month
        sign = 1 if m[7] == "+" else -1
        tz = dt.timezone(sign * dt.timedelta(hours=int(m[8]), minutes=int(m[9])))
        aware = dt.datetime(int(m[3]), month, int(m[2]), int(m[4]), int(m[5]), int(m[6]), tzinfo=tz)
        t = aware.astimezone(ZoneInfo("America/Los_Angeles")).replace(tzinfo=None)
    return p.h2[len("Next departures for "):].strip(), eta, t


def test_shuttle_extraction_matches_an_html_parser(spark, medium, odd):
    for base in (medium, odd):
        pages = duckdb.connect().execute(f"SELECT DISTINCT page_id, seq, url, html FROM '{base}/raw_pages.parquet' "
                                         "WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL").fetchall()
        want = sorted(((pid, seq, url) + e for pid, seq, url, h in pages
                       for e in [_expected_poll(h)] if e is not None), key=repr)
        got = rows_of_spark(P.extract_shuttle_polls(spark, base))
        assert got == want


def test_date_partitioned_append(spark, odd):
    raw = read_table(spark, odd, "raw_pages")
    stored = read_table(spark, odd, "garage_readings")
    target = new_work_dir(spark, "t-part")
    run = P.ingest_garage_pages(spark, raw, stored, target, new_work_dir(spark, "t-rej"), partition_by_date=True)
    plain = P.ingest_garage_pages(spark, raw, stored, new_work_dir(spark, "t-flat"), new_work_dir(spark, "t-rej"))
    assert rows_of_spark(run.appended) == rows_of_spark(plain.appended)
    by_day = spark.read.parquet(target).filter("date = DATE'2025-12-15'")
    plan = by_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert by_day.count() == plain.appended.filter(F.to_date("time") == "2025-12-15").count()


def test_store_grows_and_takes_pages_once(spark, odd):
    store = new_work_dir(spark, "t-store")
    pages, base = read_table(spark, odd, "raw_pages"), read_table(spark, odd, "garage_readings")
    first = P.ingest_garage_pages_into_store(spark, pages.filter("seq % 2 = 0"), base, store)
    assert first.inserted > 0
    again = P.ingest_garage_pages_into_store(spark, pages.filter("seq % 2 = 0"), base, store)
    assert again.inserted == 0
    # A run that broke off before it was marked.
    first.appended.write.parquet(f"{store}/data/run=broken")
    assert P.stored_readings(spark, base, store).count() == base.count() + first.inserted
