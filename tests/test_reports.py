import pytest

from parkstream.plans import reports as P
from tests.compare import assert_same

CASES = [
    (P.garage_latest_report, P.GARAGE_LATEST_REPORT_SQL),
    (P.shuttle_latest_report, P.SHUTTLE_LATEST_REPORT_SQL),
    (P.garage_yesterday_report, P.GARAGE_YESTERDAY_REPORT_SQL),
    (P.shuttle_yesterday_report, P.SHUTTLE_YESTERDAY_REPORT_SQL),
    (P.garage_last_week_report, P.GARAGE_LAST_WEEK_REPORT_SQL),
    (P.shuttle_last_week_report, P.SHUTTLE_LAST_WEEK_REPORT_SQL),
    (P.garage_weekday_report, P.GARAGE_WEEKDAY_REPORT_SQL),
    (P.shuttle_weekday_report, P.SHUTTLE_WEEKDAY_REPORT_SQL),
    (P.series_freshness, P.SERIES_FRESHNESS_SQL),
    (P.latest_one_per_stop, P.LATEST_ONE_PER_STOP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, medium, odd, job, sql):
    for base in (medium, odd):
        assert_same(job(spark, base), base, sql)
