"""Stored times are wall-clock values: results must not depend on the session time zone."""

import pytest

from parkstream.plans import analytics, chat, ingest, reports
from tests.compare import assert_same

CASES = [
    (reports.garage_yesterday_report, reports.GARAGE_YESTERDAY_REPORT_SQL),
    (reports.garage_weekday_report, reports.GARAGE_WEEKDAY_REPORT_SQL),
    (ingest.late_reading_audit, ingest.LATE_READING_AUDIT_SQL),
    (ingest.next_departures, ingest.NEXT_DEPARTURES_SQL),
    (analytics.scraper_gaps, analytics.SCRAPER_GAPS_SQL),
    (analytics.full_episodes, analytics.FULL_EPISODES_SQL),
    (analytics.page_fetch_health, analytics.PAGE_FETCH_HEALTH_SQL),
    (chat.format_local_times, chat.FORMAT_LOCAL_TIMES_SQL),
]


@pytest.fixture
def pacific_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_session_zone(pacific_session, medium, job, sql):
    assert_same(job(pacific_session, medium), medium, sql)
