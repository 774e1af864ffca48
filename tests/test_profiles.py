from __future__ import annotations

import datetime as dt
import hashlib

import duckdb
import pytest
from parkstream.plans import profiles as P
from parkstream.session import checkpoint_root
from tests.compare import assert_same

KEY = bytes(range(32))
OTHER = bytes(range(1, 33))


def _final_state(base):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT seq, username, schedule, written_at, op FROM '{base}/profile_writes.parquet' ORDER BY seq"
    ).fetchall()
    state = {}
    for seq, user, sched, at, op in rows:
        if op == "upsert":
            state[user] = (sched or "", at)
        else:
            state.pop(user, None)
    return rows, state


def _split(s):
    lines = s.split("\n")
    if lines and lines[-1].startswith("Bad Actor Count: ") and lines[-1][17:].isdigit():
        return "\n".join(lines[:-1]), int(lines[-1][17:])
    return s, 0


def test_lookup_brute_force(spark, odd):
    rows, _ = _final_state(odd)
    msgs = duckdb.connect().execute(
        f"SELECT message_id, arg_min(username, seq), arg_min(ts, seq) FROM '{odd}/messages.parquet' "
        "GROUP BY message_id HAVING bool_or(mentions_bot) AND arg_min(mentions_bot, seq)").fetchall()
    want = {}
    for mid, user, ts in msgs:
        last = None
        for seq, u, sched, at, op in rows:
            if u == user and at <= ts:
                last = (op, sched or "", at)
        if last is None or last[0] == "delete" or ts > last[2] + dt.timedelta(days=180):
            want[mid] = ""
        else:
            want[mid] = _split(last[1])[0]
    got = {r.message_id: r.schedule for r in P.profile_lookup(spark, odd).collect()}
    assert got == want
    assert any(v for v in got.values())


def test_strikes_match_sql(spark, medium, odd):
    for base in (medium, odd):
        assert_same(P.strike_counting(spark, base), base, P.STRIKE_COUNTING_SQL)


def test_snapshots_are_new_folders(spark, small):
    a = P.profile_upsert(spark, small)
    b = P.store_strikes(spark, small)
    assert a.inputFiles() and b.inputFiles() and set(a.inputFiles()).isdisjoint(b.inputFiles())
    assert P.profile_expiry(spark, small).count() <= a.count()
    assert P.profile_key_rotation(spark, small).count() == a.count()


def test_forgotten_users_leave_no_rows(spark, odd, tmp_path):
    _, state = _final_state(odd)
    read = lambda name: P.read_table(spark, odd, name).collect()
    last = {w.username: w for w in sorted(read("profile_writes"), key=lambda w: w.seq)}
    deleted = {name: w.written_at for name, w in last.items() if w.op == "delete"}
    messages, completions = read("messages"), read("completions")
    gone = [m for m in messages if m.username in deleted and m.ts <= deleted[m.username]]
    ids = {name: {m.message_id for m in gone if m.username == name} for name in deleted}
    want = sorted((hashlib.sha256(name.encode()).hexdigest(), at, sum(m.username == name for m in gone),
                   sum(c.message_id in ids[name] for c in completions)) for name, at in deleted.items())
    assert sorted(map(tuple, P.forget_users(spark, odd, str(tmp_path)).collect())) == want and gone and not deleted.keys() & state.keys()
    kept = P.current_chat(spark, odd, str(tmp_path))
    removed = set().union(*ids.values())
    assert sorted(map(repr, kept[0].collect())) == sorted(repr(m) for m in messages if m not in gone)
    assert sorted(map(repr, kept[1].collect())) == sorted(repr(c) for c in completions if c.message_id not in removed)
    again = P.forget_users(spark, odd, str(tmp_path)).collect()
    assert sorted(map(tuple, again)) == [(name, at, 0, 0) for name, at, _, _ in want]


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as jobs see it on a cluster without a profile key."""
    checkpoint_root(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    return spark


def test_strike_counting_on_a_cluster_without_a_key(cluster, medium):
    assert_same(P.strike_counting(cluster, medium), medium, P.STRIKE_COUNTING_SQL)
