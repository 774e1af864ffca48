"""Report jobs over the stored garage and shuttle series, each a function of (spark, base)
where ``base`` is the folder holding the tables. Default parameters are the report times the
jobs are normally run for; the SQL constants state the same results for DuckDB and serve as
result checks in the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.operators import reports as R
from parkstream.series import GARAGE, SHUTTLE
from parkstream.sources.tables import scan_series

GARAGE_AS_OF = "2025-12-14 12:00:00"
SHUTTLE_AS_OF = "2025-11-30 12:00:00"
GARAGE_DAY, GARAGE_TIME = "Tuesday", "11:30:00"
SHUTTLE_DAY, SHUTTLE_TIME = "Monday", "08:30:00"


def garage_latest_report(spark: SparkSession, base: str) -> DataFrame:
    """Newest readings of every garage (ties kept) and a caption with the newest time."""
    return R.latest_report(scan_series(spark, base, GARAGE), GARAGE)


def shuttle_latest_report(spark: SparkSession, base: str) -> DataFrame:
    """Newest logged time to departure of every stop (ties kept) and a caption."""
    return R.latest_report(scan_series(spark, base, SHUTTLE), SHUTTLE)


def garage_yesterday_report(spark: SparkSession, base: str, as_of: str = GARAGE_AS_OF) -> DataFrame:
    return R.yesterday_report(scan_series(spark, base, GARAGE), GARAGE, as_of)


def shuttle_yesterday_report(spark: SparkSession, base: str, as_of: str = SHUTTLE_AS_OF) -> DataFrame:
    return R.yesterday_report(scan_series(spark, base, SHUTTLE), SHUTTLE, as_of)


def garage_last_week_report(spark: SparkSession, base: str, as_of: str = GARAGE_AS_OF) -> DataFrame:
    return R.last_week_report(scan_series(spark, base, GARAGE), GARAGE, as_of)


def shuttle_last_week_report(spark: SparkSession, base: str, as_of: str = SHUTTLE_AS_OF) -> DataFrame:
    return R.last_week_report(scan_series(spark, base, SHUTTLE), SHUTTLE, as_of)


def garage_weekday_report(spark: SparkSession, base: str, day: str = GARAGE_DAY,
                          time: str = GARAGE_TIME) -> DataFrame:
    return R.weekday_report(scan_series(spark, base, GARAGE), GARAGE, day, time)


def shuttle_weekday_report(spark: SparkSession, base: str, day: str = SHUTTLE_DAY,
                           time: str = SHUTTLE_TIME) -> DataFrame:
    return R.weekday_report(scan_series(spark, base, SHUTTLE), SHUTTLE, day, time)


def series_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Newest time and row count per garage and per stop, and per whole series."""
    return (R.freshness(scan_series(spark, base, GARAGE), GARAGE)
            .unionByName(R.freshness(scan_series(spark, base, SHUTTLE), SHUTTLE)))


def latest_one_per_stop(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one newest logged status per stop; the last to arrive wins ties."""
    return R.latest_one_per_key(scan_series(spark, base, SHUTTLE), SHUTTLE,
                                ["stop_name", "seq", "time_to_departure", "updated_at"]) \
        .select("stop_name", "seq", "time_to_departure", "updated_at")


def export_report_json(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The latest garage report as JSON lines (null fields kept), written to a folder and read
    back from it."""
    from parkstream.session import new_work_dir
    from parkstream.sources.sinks import write_json_lines
    out_dir = out_dir or new_work_dir(spark, "latest-report-json")
    objects = R.report_json(garage_latest_report(spark, base), ["fullness", "name"])
    write_json_lines(objects, out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("json"))


def render_text_tables(spark: SparkSession, base: str, day: str = GARAGE_DAY, time: str = GARAGE_TIME) -> DataFrame:
    """The weekday garage report as the padded text table placed in answers."""
    report = garage_weekday_report(spark, base, day, time)
    return R.render_text_table(report, ["fullness", "name"], "name", "name")


def adhoc_sql_report(spark: SparkSession, base: str, sql: str | None = None) -> DataFrame:
    """A trusted caller's SQL over the stored garage and shuttle tables (keys right-trimmed),
    as the lines of one text report: ``line_no`` in the statement's row order and
    ``parking_info``, the row's own column of that name or its values joined by ', '."""
    from parkstream.operators.adhoc import run_sql_report
    sql = sql or ADHOC_DEFAULT_SQL
    views = {"garage_readings": scan_series(spark, base, GARAGE),
             "shuttle_events": scan_series(spark, base, SHUTTLE)}
    return run_sql_report(spark, sql, views)


ADHOC_DEFAULT_SQL = """
SELECT name, CAST(ceil(avg(fullness)) AS BIGINT) AS avg_fullness, count(*) AS n_readings
FROM garage_readings
GROUP BY name
"""

_GARAGE = "(SELECT id, rtrim(name) AS name, address, fullness, time FROM garage_readings)"
_SHUTTLE = "(SELECT seq, rtrim(stop_name) AS stop_name, time_to_departure, updated_at FROM shuttle_events)"

GARAGE_LATEST_REPORT_SQL = f"""
WITH g AS {_GARAGE}, m AS (SELECT name, max(time) AS mt FROM g GROUP BY name)
SELECT 'data' AS row_kind, g.id, g.name, CAST(g.fullness AS VARCHAR) || '%' AS fullness
FROM g JOIN m ON g.name = m.name AND g.time = m.mt
UNION ALL
SELECT 'footer', NULL, 'Data above is current through the most recent time: '
       || strftime(max(time), '%Y-%m-%d %H:%M:%S'), NULL FROM g
"""

SHUTTLE_LATEST_REPORT_SQL = f"""
WITH g AS {_SHUTTLE}, m AS (SELECT stop_name, max(updated_at) AS mt FROM g GROUP BY stop_name)
SELECT 'data' AS row_kind, g.seq, g.stop_name, CAST(g.time_to_departure AS VARCHAR) || ' minutes' AS time_to_departure
FROM g JOIN m ON g.stop_name = m.stop_name AND g.updated_at = m.mt
UNION ALL
SELECT 'footer', NULL, 'Data above is current through the most recent time: '
       || strftime(max(updated_at), '%Y-%m-%d %H:%M:%S'), NULL FROM g
"""


def _window_sql(src: str, key: str, value: str, t: str, lo: str, hi: str, unit: str) -> str:
    return f"""
WITH g AS {src}
SELECT 'data' AS row_kind, {key}, CAST(CAST(ceil(avg({value})) AS BIGINT) AS VARCHAR) || '{unit}' AS avg_{value}
FROM g WHERE {t} >= TIMESTAMP '{lo}' AND {t} < TIMESTAMP '{hi}' GROUP BY {key}
UNION ALL
SELECT 'footer', '', 'Data above is for {lo} to {hi}'
"""


GARAGE_YESTERDAY_REPORT_SQL = _window_sql(_GARAGE, "name", "fullness", "time",
                                          "2025-12-13 11:30:00", "2025-12-13 12:30:00", "%")
SHUTTLE_YESTERDAY_REPORT_SQL = _window_sql(_SHUTTLE, "stop_name", "time_to_departure", "updated_at",
                                           "2025-11-29 11:30:00", "2025-11-29 12:30:00", " minutes")
GARAGE_LAST_WEEK_REPORT_SQL = _window_sql(_GARAGE, "name", "fullness", "time",
                                          "2025-12-07 11:30:00", "2025-12-07 12:00:00", "%")
SHUTTLE_LAST_WEEK_REPORT_SQL = _window_sql(_SHUTTLE, "stop_name", "time_to_departure", "updated_at",
                                           "2025-11-23 11:30:00", "2025-11-23 12:00:00", " minutes")


def _weekday_sql(src: str, key: str, value: str, out: str, t: str, day: str, end: int, caption: str, unit: str) -> str:
    return f"""
WITH g AS {src},
q AS (SELECT {key} AS k, {value} AS v FROM g
      WHERE lower(dayname({t})) = lower('{day}')
        AND hour({t}) * 3600 + minute({t}) * 60 + second({t}) BETWEEN {end - 3600} AND {end}),
per AS (SELECT k, sum(v) AS s, count(*) AS n FROM q GROUP BY k),
tot AS (SELECT sum(s) AS s, sum(n) AS n FROM per)
SELECT 'data' AS row_kind, k AS {key}, CAST(CAST(ceil(s / n) AS BIGINT) AS VARCHAR) || '{unit}' AS {out} FROM per
UNION ALL SELECT 'total', NULL, CAST(CAST(ceil(s / n) AS BIGINT) AS VARCHAR) || '{unit}' FROM tot WHERE n > 0
UNION ALL SELECT 'footer', '{caption}', CAST(CAST(ceil(s / n) AS BIGINT) AS VARCHAR) || '{unit}' FROM tot
"""


GARAGE_WEEKDAY_REPORT_SQL = _weekday_sql(_GARAGE, "name", "fullness", "fullness", "time", "Tuesday", 41400,
                                         "Data above is average fullness for Tuesday at 11:30:00", "%")
SHUTTLE_WEEKDAY_REPORT_SQL = _weekday_sql(_SHUTTLE, "stop_name", "time_to_departure", "average_time_to_departure",
                                          "updated_at", "Monday", 30600,
                                          "Data above is average time to departure for Monday at 08:30:00", " minutes")

SERIES_FRESHNESS_SQL = f"""
WITH g AS {_GARAGE}, s AS {_SHUTTLE}
SELECT 'garage' AS series, name AS key, max(time) AS newest, count(*) AS n_rows FROM g GROUP BY name
UNION ALL SELECT 'garage', NULL, max(time), count(*) FROM g
UNION ALL SELECT 'shuttle', stop_name, max(updated_at), count(*) FROM s GROUP BY stop_name
UNION ALL SELECT 'shuttle', NULL, max(updated_at), count(*) FROM s
"""

LATEST_ONE_PER_STOP_SQL = f"""
WITH s AS {_SHUTTLE}
SELECT stop_name, seq, time_to_departure, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY stop_name ORDER BY updated_at DESC, seq DESC) AS rn FROM s)
WHERE rn = 1
"""
