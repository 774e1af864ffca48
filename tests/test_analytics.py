import duckdb
import pytest

from parkstream.operators import analytics as A
from parkstream.operators.sequential import time_block
from parkstream.plans import analytics as P
from parkstream.sources.tables import read_table
from tests.compare import assert_same

SQL_CASES = [
    (P.weekday_hour_profile, P.WEEKDAY_HOUR_PROFILE_SQL),
    (P.garage_trend_comparison, P.GARAGE_TREND_COMPARISON_SQL),
    (P.full_episodes, P.FULL_EPISODES_SQL),
    (P.daily_time_to_crowded, P.DAILY_TIME_TO_CROWDED_SQL),
    (P.scraper_gaps, P.SCRAPER_GAPS_SQL),
    (P.page_fetch_health, P.PAGE_FETCH_HEALTH_SQL),
    (P.reading_jumps, P.READING_JUMPS_SQL),
    (P.stored_reading_repeats, P.STORED_READING_REPEATS_SQL),
    (P.eta_weekday_hour_profile, P.ETA_WEEKDAY_HOUR_PROFILE_SQL),
    (P.shuttle_service_gaps, P.SHUTTLE_SERVICE_GAPS_SQL),
    (P.garage_daily_summary, P.GARAGE_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_analytics_match_sql(spark, medium, odd, job, sql):
    for base in (medium, odd):
        assert_same(job(spark, base), base, sql)


def test_time_blocks_of_minutes_agree(spark, odd):
    r = read_table(spark, odd, "garage_readings")
    assert_same(A.full_episodes(r, block=time_block("time", 600)), odd, P.FULL_EPISODES_SQL)
    assert_same(A.reading_jumps(r, block=time_block("time", 300)), odd, P.READING_JUMPS_SQL)
    assert_same(A.scraper_gaps(r, block=time_block("time", 900)), odd, P.SCRAPER_GAPS_SQL)


def test_quantiles_within_rank_error(spark, medium):
    got = {(r.name, r.hour): r for r in P.approx_fullness_quantiles(spark, medium).collect()}
    con = duckdb.connect()
    groups = con.execute(f"SELECT rtrim(name), hour(time), list(fullness) FROM '{medium}/garage_readings.parquet' "
                         "GROUP BY 1, 2").fetchall()
    assert len(groups) == len(got)
    for name, hour, values in groups:
        r, n = got[(name, hour)], len(values)
        assert r.n_readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_headways_are_ordered(spark, odd):
    rows = P.shuttle_headways(spark, odd).collect()
    assert rows
    for r in rows:
        if r.previous_departure_at is not None:
            assert r.previous_departure_at < r.departure_at and r.headway_minutes > 0
