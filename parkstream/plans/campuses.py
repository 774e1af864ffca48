"""Campus jobs: free spots and crowding through the history, closures, and where to park for each class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkstream.operators import campuses as C
from parkstream.operators.profiles import profile_state
from parkstream.plans.ingest import ETA_CHANGES_SQL, eta_changes
from parkstream.sources.tables import read_table


def campus_free_spots(spark: SparkSession, base: str) -> DataFrame:
    """Free spots of each campus, every half hour of the history."""
    return C.campus_free_spots(*[read_table(spark, base, t) for t in ("garage_readings", "facilities", "campus_sites")])


def class_parking_plan(spark: SparkSession, base: str) -> DataFrame:
    """The nearest usually uncrowded garage for every class in the stored schedules."""
    profiles = profile_state(read_table(spark, base, "profile_writes")).select("username_hashed", "schedule")
    return C.class_parking_plan(profiles, *[read_table(spark, base, t) for t in ("places", "facilities", "garage_readings")])


def garage_closure_plan(spark: SparkSession, base: str) -> DataFrame:
    """When each on-campus garage could be closed for works."""
    return C.garage_closure_plan(*[read_table(spark, base, t) for t in ("garage_readings", "facilities", "campus_sites")])


def garage_occupancy_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Typical fullness of every garage per weekday and half hour, ranked within its campus."""
    return C.occupancy_heatmap(read_table(spark, base, "garage_readings"), read_table(spark, base, "campus_sites"))


def shuttle_when_full(spark: SparkSession, base: str) -> DataFrame:
    """Waits for a shuttle while all on-campus garages of a campus were crowded, over the change log and the new polls."""
    columns = ["stop_name", "time_to_departure", "updated_at"]
    events = read_table(spark, base, "shuttle_events").select(columns).unionByName(eta_changes(spark, base).select(columns))
    return C.shuttle_when_full(*[read_table(spark, base, t) for t in ("garage_readings", "facilities", "campus_sites")], events)


def unusual_days(spark: SparkSession, base: str) -> DataFrame:
    """Each garage's days next to what the same weekday had been like before."""
    return C.unusual_days(read_table(spark, base, "garage_readings"))


CAMPUS_FREE_SPOTS_SQL = """
WITH last AS (SELECT rtrim(name) AS name, time_bucket(INTERVAL 30 MINUTE, time) AS half_hour, arg_max(fullness, (time, id)) AS fullness
              FROM garage_readings GROUP BY 1, 2),
garage AS (SELECT f.garage_name AS name, f.capacity, s.campus
           FROM (SELECT garage_name, arg_min(capacity, ord) AS capacity FROM facilities GROUP BY 1) f
           JOIN (SELECT name, arg_min(campus, site_id) AS campus FROM campus_sites WHERE kind = 'garage' GROUP BY 1) s ON s.name = f.garage_name),
slot AS (SELECT DISTINCT campus, half_hour FROM last JOIN garage USING (name)),
asked AS (SELECT campus, half_hour, name, capacity FROM slot JOIN garage USING (campus))
SELECT a.campus, a.half_hour, count(*) AS n_garages, count(*) FILTER (l.half_hour = a.half_hour) AS n_current,
       CAST(sum(a.capacity) AS BIGINT) AS capacity, CAST(sum(floor(a.capacity * (100 - l.fullness) / 100)) AS BIGINT) AS free_spots
FROM asked a ASOF JOIN last l ON l.name = a.name AND l.half_hour <= a.half_hour GROUP BY ALL
"""

GARAGE_CLOSURE_PLAN_SQL = """
WITH last AS (SELECT rtrim(name) AS name, time_bucket(INTERVAL 30 MINUTE, time) AS half_hour, arg_max(fullness, (time, id)) AS fullness
              FROM garage_readings GROUP BY 1, 2),
garage AS (SELECT f.garage_name AS name, f.capacity, f.on_campus, s.campus
           FROM (SELECT garage_name, arg_min(capacity, ord) AS capacity, arg_min(on_campus, ord) AS on_campus FROM facilities GROUP BY 1) f
           JOIN (SELECT name, arg_min(campus, site_id) AS campus FROM campus_sites WHERE kind = 'garage' GROUP BY 1) s ON s.name = f.garage_name),
slot AS (SELECT DISTINCT campus, half_hour FROM last JOIN garage USING (name)),
asked AS (SELECT campus, half_hour, name, capacity FROM slot JOIN garage USING (campus) WHERE on_campus),
known AS (SELECT a.*, CAST(floor(a.capacity * (100 - l.fullness) / 100) AS BIGINT) AS free
          FROM asked a ASOF JOIN last l ON l.name = a.name AND l.half_hour <= a.half_hour),
closed AS (SELECT k.name, k.campus, k.half_hour, greatest(0, k.capacity - k.free - coalesce(sum(o.free), 0)) AS stranded
           FROM known k LEFT JOIN known o ON o.campus = k.campus AND o.half_hour = k.half_hour AND o.name <> k.name
           GROUP BY k.name, k.campus, k.half_hour, k.capacity, k.free)
SELECT name, dayname(half_hour) AS weekday, strftime(half_hour, '%H:%M') AS half_hour, campus, count(*) AS n_half_hours,
       count(*) FILTER (stranded > 0) AS n_short, avg(stranded) AS avg_stranded, CAST(max(stranded) AS BIGINT) AS max_stranded
FROM closed GROUP BY ALL
"""

GARAGE_OCCUPANCY_HEATMAP_SQL = """
WITH typical AS (SELECT rtrim(name) AS name, dayname(time) AS weekday, strftime(time_bucket(INTERVAL 30 MINUTE, time), '%H:%M') AS half_hour,
                        count(*) AS n_readings, avg(fullness) AS avg_fullness FROM garage_readings GROUP BY 1, 2, 3),
placed AS (SELECT t.*, (SELECT arg_min(campus, site_id) FROM campus_sites s WHERE s.kind = 'garage' AND s.name = t.name) AS campus FROM typical t)
SELECT p.name, p.weekday, p.half_hour, p.campus, p.n_readings, p.avg_fullness,
       CASE WHEN p.campus IS NOT NULL THEN CAST(1 + count(o.name) AS INT) END AS campus_rank
FROM placed p LEFT JOIN placed o ON o.campus = p.campus AND o.weekday = p.weekday AND o.half_hour = p.half_hour AND o.avg_fullness > p.avg_fullness
GROUP BY p.name, p.weekday, p.half_hour, p.campus, p.n_readings, p.avg_fullness
"""

SHUTTLE_WHEN_FULL_SQL = f"""
WITH changes AS ({ETA_CHANGES_SQL}),
site AS (SELECT kind, rtrim(name) AS name, arg_min(campus, site_id) AS campus FROM campus_sites GROUP BY 1, 2),
last AS (SELECT rtrim(name) AS name, time_bucket(INTERVAL 30 MINUTE, time) AS half_hour, arg_max(fullness, (time, id)) AS fullness
         FROM garage_readings GROUP BY 1, 2),
filled AS (SELECT s.campus, l.half_hour, count(*) AS n_garages FROM last l JOIN site s ON s.kind = 'garage' AND s.name = l.name
         WHERE l.name IN (SELECT garage_name FROM facilities GROUP BY 1 HAVING arg_min(on_campus, ord))
         GROUP BY 1, 2 HAVING bool_and(l.fullness > 85)),
event AS (SELECT s.campus, e.updated_at, e.time_to_departure AS wait
          FROM (SELECT stop_name, time_to_departure, updated_at FROM shuttle_events UNION ALL
                SELECT stop_name, time_to_departure, updated_at FROM changes) e
          JOIN site s ON s.kind = 'stop' AND s.name = rtrim(e.stop_name))
SELECT f.campus, f.half_hour, f.n_garages, count(e.campus) AS n_events, count(*) FILTER (e.wait = -1) AS n_unavailable,
       avg(e.wait) FILTER (e.wait <> -1) AS avg_wait
FROM filled f LEFT JOIN event e ON e.campus = f.campus AND e.updated_at >= f.half_hour AND e.updated_at < f.half_hour + INTERVAL 30 MINUTE
GROUP BY ALL
"""

UNUSUAL_DAYS_SQL = """
WITH slot AS (SELECT rtrim(name) AS name, CAST(time AS DATE) AS date, strftime(time_bucket(INTERVAL 30 MINUTE, time), '%H:%M') AS at,
                     count(*) AS n, sum(fullness) AS total FROM garage_readings GROUP BY 1, 2, 3),
known AS (SELECT s.name, s.date, s.total / s.n AS actual, sum(e.total) / sum(e.n) AS expected
          FROM slot s JOIN slot e ON e.name = s.name AND e.at = s.at AND e.date < s.date AND dayname(e.date) = dayname(s.date)
          GROUP BY s.name, s.date, s.at, s.total, s.n)
SELECT name, date, count(*) AS n_half_hours, avg(actual) AS avg_actual, avg(expected) AS avg_expected FROM known GROUP BY ALL
"""
