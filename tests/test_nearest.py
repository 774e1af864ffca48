"""Matches that are nearest in time or place, against plain searches."""

import datetime as dt
from parkstream.plans import ingest as ING
from parkstream.sources.tables import read_table


def test_departures_and_announcements_match_one_to_one(spark, medium):
    polls = {}
    for r in ING.eta_carry_forward(spark, medium).collect():
        polls.setdefault(r.stop_url, []).append(r)
    announced = {}
    for r in ING.eta_changes(spark, medium).collect():
        if r.time_to_departure > 0:
            announced.setdefault(r.stop_url, []).append((r.seq, r.updated_at, r.updated_at + dt.timedelta(minutes=r.time_to_departure)))
    expected = {}
    for stop, rows in polls.items():
        rows.sort(key=lambda r: r.seq)
        seen = [(b.seq, b.updated_at) for a, b in zip(rows, rows[1:]) if a.time_to_departure >= 0 and b.time_to_departure - a.time_to_departure > 2]
        pair = lambda d, a: a[1] < d[1] and abs(d[1] - a[2]) <= dt.timedelta(minutes=30)
        notices = announced.get(stop, [])
        for d in seen:
            a = min((a for a in notices if pair(d, a)), key=lambda a: (abs(d[1] - a[2]), a[0]), default=None)
            mutual = a and min((x for x in seen if pair(x, a)), key=lambda x: (abs(x[1] - a[2]), x[0])) == d
            expected[d[0]] = (d[1], a[0], a[2], (d[1] - a[2]).total_seconds() / 60) if mutual else (d[1], None, None, None)
    got = {r.seq: (r.seen_at, r.announcement_seq, r.announced_at, r.error_minutes) for r in ING.announced_departure_errors(spark, medium).collect()}
    assert got == expected
    matched = [r[1] for r in got.values() if r[1] is not None]
    assert matched and len(matched) == len(set(matched))


def _plain(mentions, ranked, readings, k):
    out = []
    for message, place, asked in mentions:
        hits = []
        for _, _, ord_, garage, distance in sorted(r for r in ranked if r[0] == place):
            states = [(t, i, f) for i, name, f, t in readings if name.rstrip() == garage and t <= asked]
            time, _, fullness = max(states, default=(dt.datetime.min, 0, 999))
            if asked - time <= dt.timedelta(minutes=30) and fullness <= 85:
                hits.append((ord_, garage, distance, fullness, time))
        out += [(message, place, n, asked, *h) for n, h in enumerate(hits[:k], start=1)] or [(message, place, 1, asked, *[None] * 5)]
    return sorted(out, key=repr)
