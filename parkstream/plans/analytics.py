"""Analysis jobs over the stored series and landed pages, as functions of (spark, base)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkstream.operators import analytics as A
from parkstream.plans.reports import GARAGE_AS_OF
from parkstream.sources.tables import read_table


def weekday_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    return A.weekday_hour_profile(read_table(spark, base, "garage_readings"))


def garage_trend_comparison(spark: SparkSession, base: str, as_of: str = GARAGE_AS_OF) -> DataFrame:
    return A.trend_comparison(read_table(spark, base, "garage_readings"), as_of)


def full_episodes(spark: SparkSession, base: str) -> DataFrame:
    return A.full_episodes(read_table(spark, base, "garage_readings"))


def shuttle_service_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Stretches in which a stop's logged ETAs report no service."""
    return A.shuttle_service_gaps(read_table(spark, base, "shuttle_events"))


def garage_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily occupancy summary of every garage."""
    return A.garage_daily_summary(read_table(spark, base, "garage_readings"))


def daily_time_to_crowded(spark: SparkSession, base: str) -> DataFrame:
    return A.daily_time_to_crowded(read_table(spark, base, "garage_readings"))


def scraper_gaps(spark: SparkSession, base: str, minutes: int = 60) -> DataFrame:
    return A.scraper_gaps(read_table(spark, base, "garage_readings"), minutes)


def page_fetch_health(spark: SparkSession, base: str) -> DataFrame:
    return A.page_fetch_health(read_table(spark, base, "raw_pages"))


def reading_jumps(spark: SparkSession, base: str) -> DataFrame:
    return A.reading_jumps(read_table(spark, base, "garage_readings"))


def stored_reading_repeats(spark: SparkSession, base: str) -> DataFrame:
    return A.stored_reading_repeats(read_table(spark, base, "garage_readings"))


def eta_weekday_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    return A.eta_weekday_hour_profile(read_table(spark, base, "shuttle_events"))


def approx_fullness_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_quantiles(read_table(spark, base, "garage_readings"))


def shuttle_headways(spark: SparkSession, base: str) -> DataFrame:
    return A.shuttle_departures(read_table(spark, base, "shuttle_events"), read_table(spark, base, "shuttle_polls"))


_G = "(SELECT id, rtrim(name) AS name, fullness, time FROM garage_readings)"

WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT name, dayname(time) AS weekday, hour(time) AS hour, count(*) AS n_readings, avg(fullness) AS avg_fullness,
       CAST(ceil(avg(fullness)) AS BIGINT) AS ceil_fullness
FROM {_G} GROUP BY 1, 2, 3
"""

GARAGE_TREND_COMPARISON_SQL = f"""
WITH g AS {_G},
l AS (SELECT name, arg_max(fullness, (time, id)) AS latest FROM g GROUP BY name),
y AS (SELECT name, avg(fullness) AS a FROM g WHERE time >= TIMESTAMP '2025-12-13 11:30:00'
      AND time < TIMESTAMP '2025-12-13 12:30:00' GROUP BY name),
w AS (SELECT name, avg(fullness) AS a FROM g WHERE time >= TIMESTAMP '2025-12-07 11:30:00'
      AND time < TIMESTAMP '2025-12-07 12:00:00' GROUP BY name)
SELECT l.name, l.latest, y.a, w.a, l.latest - y.a, l.latest - w.a
FROM l LEFT JOIN y ON l.name = y.name LEFT JOIN w ON l.name = w.name
"""

FULL_EPISODES_SQL = f"""
WITH g AS (SELECT *, fullness >= 100 AS f,
                  lag(fullness) OVER (PARTITION BY name ORDER BY time, id) AS pf FROM {_G}),
s AS (SELECT *, sum(CASE WHEN f AND (pf IS NULL OR pf < 100) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY name ORDER BY time, id) AS ep FROM g)
SELECT name, arg_min(id, (time, id)) AS first_id, min(time) AS start_time, max(time) AS end_time,
       count(*) AS n_readings, (epoch(max(time)) - epoch(min(time))) / 60.0 AS minutes
FROM s WHERE f GROUP BY name, ep
"""

DAILY_TIME_TO_CROWDED_SQL = f"""
SELECT name, CAST(time AS DATE) AS date, min(time) AS first_crowded, count(*) AS n_crowded
FROM {_G} WHERE fullness > 85 GROUP BY 1, 2
"""

SCRAPER_GAPS_SQL = f"""
SELECT name, pt AS gap_start, time AS gap_end, (epoch(time) - epoch(pt)) / 60.0 AS gap_minutes FROM (
  SELECT name, time, lag(time) OVER (PARTITION BY name ORDER BY time) AS pt
  FROM (SELECT DISTINCT name, time FROM {_G})) WHERE epoch(time) - epoch(pt) > 3600
"""

PAGE_FETCH_HEALTH_SQL = """
SELECT url, date_trunc('hour', fetched_at) AS hour, count(*) AS pages,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirected,
       count(*) FILTER (WHERE status >= 400) AS failed,
       count(*) FILTER (WHERE html IS NULL) AS empty_body
FROM (SELECT DISTINCT page_id, url, fetched_at, status, html IS NULL AS e, html FROM raw_pages) GROUP BY 1, 2
"""

READING_JUMPS_SQL = f"""
SELECT id, name, time, fullness, pid, pt, pf FROM (
  SELECT *, lag(id) OVER w AS pid, lag(time) OVER w AS pt, lag(fullness) OVER w AS pf
  FROM {_G} WINDOW w AS (PARTITION BY name ORDER BY time, id))
WHERE pid IS NOT NULL AND abs(fullness - pf) > 40 AND time <= pt + INTERVAL 10 MINUTE
"""

STORED_READING_REPEATS_SQL = f"""
SELECT name, time, fullness, count(*) AS n_rows, list_sort(list(id)) AS ids
FROM {_G} GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

ETA_WEEKDAY_HOUR_PROFILE_SQL = """
SELECT rtrim(stop_name) AS stop_name, day_of_week, hour_of_day, count(*) AS n_events,
       avg(time_to_departure) AS avg_time_to_departure,
       avg(CASE WHEN time_to_departure = -1 THEN 1.0 ELSE 0.0 END) AS unavailable_share
FROM shuttle_events GROUP BY 1, 2, 3
"""

SHUTTLE_SERVICE_GAPS_SQL = """
WITH e AS (SELECT rtrim(stop_name) AS stop_name, seq, updated_at, time_to_departure = -1 AS f,
                  lag(time_to_departure = -1) OVER (PARTITION BY rtrim(stop_name) ORDER BY updated_at, seq) AS pf
           FROM shuttle_events),
s AS (SELECT *, sum(CASE WHEN f AND (pf IS NULL OR NOT pf) THEN 1 ELSE 0 END)
                OVER (PARTITION BY stop_name ORDER BY updated_at, seq) AS ep FROM e)
SELECT stop_name, arg_min(seq, (updated_at, seq)) AS first_seq, min(updated_at) AS start_time,
       max(updated_at) AS end_time, count(*) AS n_events,
       (epoch(max(updated_at)) - epoch(min(updated_at))) / 60.0 AS minutes
FROM s WHERE f GROUP BY stop_name, ep
"""

GARAGE_DAILY_SUMMARY_SQL = f"""
SELECT name, CAST(time AS DATE) AS date, count(*) AS n_readings, min(fullness) AS min_fullness,
       avg(fullness) AS avg_fullness, max(fullness) AS max_fullness,
       count(*) FILTER (WHERE fullness > 85) AS n_crowded, min(time) AS first_time, max(time) AS last_time
FROM {_G} GROUP BY 1, 2
"""
