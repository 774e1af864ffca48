"""Free spots per campus and the garage for each class, against plain searches."""

import datetime as dt
import math
import re

import pytest
from parkstream.operators import campuses as C
from parkstream.plans import campuses as P
from parkstream.sources.tables import read_table
from tests.compare import assert_same


def test_free_spots_equal_sql(spark, medium, odd):
    for base in (medium, odd):
        assert_same(P.campus_free_spots(spark, base), base, P.CAMPUS_FREE_SPOTS_SQL)


@pytest.mark.parametrize("job, sql", [
    (P.garage_closure_plan, P.GARAGE_CLOSURE_PLAN_SQL), (P.garage_occupancy_heatmap, P.GARAGE_OCCUPANCY_HEATMAP_SQL),
    (P.shuttle_when_full, P.SHUTTLE_WHEN_FULL_SQL), (P.unusual_days, P.UNUSUAL_DAYS_SQL)])
def test_campus_histories_equal_sql(spark, medium, odd, job, sql):
    for base in (medium, odd):
        assert_same(job(spark, base), base, sql)


def test_closing_a_garage_strands_cars(spark):
    at = lambda day, h, m: dt.datetime(2025, 12, day, h, m)
    # Readings made up for the test: B is overfull, C is off campus but adds a half hour, D stands alone.
    readings = spark.createDataFrame(
        [(1, "A", 50, at(1, 9, 0)), (2, "B", 110, at(1, 9, 40)), (3, "C", 0, at(1, 10, 0)), (4, "A", 0, at(8, 9, 31)), (5, "D", 30, at(1, 9, 0))],
        "id long, name string, fullness int, time timestamp_ntz")
    facilities = spark.createDataFrame([(1, "A", 100, True), (2, "B", 10, True), (3, "C", 999, False), (4, "D", 10, True)],
                                       "ord int, garage_name string, capacity int, on_campus boolean")
    sites = spark.createDataFrame([(i, "garage", name, "Y" if name == "D" else "X") for i, name in enumerate("ABCD")],
                                  "site_id long, kind string, name string, campus string")
    got = sorted(tuple(r) for r in C.garage_closure_plan(readings, facilities, sites).collect())
    assert got == [("A", "Monday", "09:00", "X", 1, 1, 50.0, 50), ("A", "Monday", "09:30", "X", 2, 2, (51 + 1) / 2, 51), ("A", "Monday", "10:00", "X", 1, 1, 51.0, 51),
                   ("B", "Monday", "09:30", "X", 2, 0, 0.0, 0), ("B", "Monday", "10:00", "X", 1, 0, 0.0, 0), ("D", "Monday", "09:00", "Y", 1, 1, 3.0, 3)]


def test_free_spots_with_late_tied_and_overfull_readings(spark):
    at = lambda h, m: dt.datetime(2025, 12, 1, h, m)
    readings = spark.createDataFrame(
        [(1, "A ", 50, at(9, 0)), (2, "A", 60, at(9, 29)), (5, "A", 70, at(9, 29)), (4, "A", 80, at(9, 29)), (6, "B", 110, at(10, 30)),
         (7, "A", 10, at(9, 10)), (8, "A", 33, at(23, 59)), (9, "no campus", 1, at(9, 0)), (10, "no capacity", 1, at(9, 0))],
        "id long, name string, fullness int, time timestamp_ntz")
    facilities = spark.createDataFrame([(2, "A", 1), (1, "A", 99), (3, "B", 10), (4, "no campus", 5)], "ord int, garage_name string, capacity int")
    sites = spark.createDataFrame([(1, "garage", "A", "X"), (2, "garage", "A", "Y"), (3, "garage", "B", "X"), (0, "stop", "B", "Z"),
                                   (5, "garage", "no capacity", "X")], "site_id long, kind string, name string, campus string")
    got = sorted(tuple(r) for r in C.campus_free_spots(readings, facilities, sites).collect())
    assert got == [("X", at(9, 0), 1, 1, 99, 29), ("X", at(10, 30), 2, 1, 109, 28), ("X", at(23, 30), 2, 1, 109, 65)]


def _point(r):
    q = int(r.quadrant[1]) - 1
    return 2 * (int(r.cell[1]) - 1) + q % 2, 2 * (ord(r.cell[0]) - 65) + q // 2


def test_class_lines_and_longest_place(spark):
    # Schedules made up for the test, with lines that only look like classes.
    text = "CS 1: MoMoWe 12:05AM - 1PM, Hall North 2, x\nno class\nA: B: Mo 9:00AM, Hall\nX: MoTh 12:30PM, \nY: mo 9:00AM, Hall\nZ: Su 13:00PM, Hall\nW: Su 1:00PM Hall"
    rows = C.scheduled_classes(spark.createDataFrame([("u", text), ("v", "")], "username_hashed string, schedule string")).collect()
    assert sorted((r.line, r.weekday, r.course, r.start, r.location) for r in rows) == [
        (1, "Monday", "CS 1", "00:05:00", "Hall North 2, x"), (1, "Wednesday", "CS 1", "00:05:00", "Hall North 2, x"),
        (4, "Monday", "X", "12:30:00", ""), (4, "Thursday", "X", "12:30:00", "")]
    places = spark.createDataFrame([(1, "Hall"), (2, "Hall North"), (3, "North")], "ord int, name string")
    locations = spark.createDataFrame([("Hall North 2",), ("Hall",), ("The Hall",), ("",)], "location string")
    assert sorted(map(tuple, C.longest_prefixes(locations, places).collect())) == [("Hall", "Hall"), ("Hall North 2", "Hall North")]
