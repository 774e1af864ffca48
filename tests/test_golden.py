"""Small hand-built readings with known answers: ties, window edges, an empty weekday and
the monotonic ingest rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parkstream.operators import ingest as I
from parkstream.operators import reports as R
from parkstream.operators.sequential import id_block
from parkstream.series import GARAGE

AS_OF = "2023-04-25 11:30:00"
ROWS = [
    (1, "North Garage", 40, "2023-04-18 10:30:00"), (2, "North Garage", 51, "2023-04-18 11:00:00"),
    (3, "North Garage", 60, "2023-04-18 11:30:00"), (4, "South Garage", 100, "2023-04-18 11:15:00"),
    (5, "South Garage", 10, "2023-04-18 11:30:01"), (6, "North Garage ", 70, "2023-04-24 11:00:00"),
    (7, "North Garage", 90, "2023-04-24 12:00:00"), (8, "South Garage", 81, "2023-04-24 11:59:59"),
    (9, "South Garage", 86, "2023-04-24 11:59:59"), (10, "North Garage", 5, "2023-04-24 11:45:00"),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(i, n, "1 First St", f, dt.datetime.fromisoformat(t)) for i, n, f, t in ROWS]
    df = spark.createDataFrame(rows, "id long, name string, address string, fullness int, time timestamp_ntz")
    return df.withColumn("name", F.rtrim("name"))


def _data(report, value):
    return sorted((r.name, r[value]) for r in report.collect() if r.row_kind == "data")


def test_latest_keeps_ties(readings):
    rows = R.latest_report(readings, GARAGE).collect()
    assert sorted(r.id for r in rows if r.row_kind == "data") == [7, 8, 9]
    footer = [r for r in rows if r.row_kind == "footer"][0]
    assert footer.name == "Data above is current through the most recent time: 2023-04-24 12:00:00"
    one = R.latest_one_per_key(readings, GARAGE, ["name", "id"]).collect()
    assert sorted(r.id for r in one) == [7, 9]


def test_yesterday_and_last_week(readings):
    y = R.yesterday_report(readings, GARAGE, AS_OF)
    assert _data(y, "avg_fullness") == [("North Garage", "38%"), ("South Garage", "84%")]
    assert [r.avg_fullness for r in y.collect() if r.row_kind == "footer"] == [
        "Data above is for 2023-04-24 11:00:00 to 2023-04-24 12:00:00"]
    w = R.last_week_report(readings, GARAGE, AS_OF)
    assert _data(w, "avg_fullness") == [("North Garage", "51%"), ("South Garage", "100%")]


def test_weekday_total_and_empty_day(readings):
    rows = R.weekday_report(readings, GARAGE, "Tuesday", "11:30:00").collect()
    assert sorted((r.row_kind, r.name, r.fullness) for r in rows if r.row_kind != "footer") == [
        ("data", "North Garage", "51%"), ("data", "South Garage", "100%"), ("total", None, "63%")]
    assert [(r.name, r.fullness) for r in rows if r.row_kind == "footer"] == [
        ("Data above is average fullness for Tuesday at 11:30:00", "63%")]
    empty = R.weekday_report(readings, GARAGE, "Sunday", "11:30:00").collect()
    assert [(r.row_kind, r.fullness) for r in empty] == [("footer", None)]


def test_text_table(readings):
    report = R.weekday_report(readings, GARAGE, "Tuesday", "11:30:00")
    text = R.render_text_table(report, ["fullness", "name"], "name", "name").collect()[0].text
    assert text == "\n".join(["```", "| fullness | name         |", "+----------+--------------+",
                              "| 51%      | North Garage |", "| 100%     | South Garage |",
                              "Data above is average fullness for Tuesday at 11:30:00", "```"])


def test_monotonic_into_empty_table(spark, readings):
    empty = readings.limit(0)
    for size in (1, 3, 100):
        batch = readings.withColumnRenamed("id", "seq").withColumn("position", F.lit(1))
        got = I.new_readings(batch, empty, ["seq", "position"], id_block("seq", size))
        assert sorted(r.seq for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
