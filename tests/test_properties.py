"""Properties of the keyed scans and the ingest rule on random rows, including NULL values,
repeated keys and equal times: results equal a plain sequential loop whatever the block size."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parkstream.operators import ingest as I
from parkstream.operators.sequential import Scan, id_block, keyed_scan, with_global_index

ROW = st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-3, 40)), st.integers(0, 50))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i + 1, k, v, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=m)) for i, (k, v, m) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, v int, t timestamp_ntz")


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40), block=st.integers(1, 7))
def test_keyed_scan_equals_loop(spark, rows, block):
    df = _frame(spark, rows)
    out = keyed_scan(df, ["k"], ["seq"], id_block("seq", block), [
        Scan("mx", "max", F.col("v")), Scan("last_incl", "last", F.col("v"), inclusive=True),
        Scan("n", "sum", F.lit(1).cast("long"), inclusive=True)])
    got = {r.seq: (r.mx, r.last_incl, r.n) for r in out.collect()}
    seen = {}
    for i, (k, v, _) in enumerate(rows, start=1):
        vals = seen.setdefault(k, [])
        mx = max((x for x in vals if x is not None), default=None)
        last = v if v is not None else next((x for x in reversed(vals) if x is not None), None)
        vals.append(v)
        assert got[i] == (mx, last, len(vals))


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40), block=st.integers(1, 5))
def test_monotonic_rule_is_idempotent_and_increasing(spark, rows, block):
    df = _frame(spark, rows).select(F.col("seq"), F.lit(1).alias("position"), F.col("k").alias("name"),
                                    F.col("t").alias("time"))
    empty = df.select(F.col("name"), F.col("time")).limit(0)
    kept = I.new_readings(df, empty, ["seq", "position"], id_block("seq", block)).collect()
    by_key = {}
    for r in sorted(kept, key=lambda r: r.seq):
        assert r.time > by_key.get(r.name, dt.datetime.min)
        by_key[r.name] = r.time
    again = I.new_readings(df, df.select("name", "time"), ["seq", "position"], id_block("seq", block))
    assert again.count() == 0


@SETTINGS
@given(n=st.integers(1, 60), block=st.integers(1, 9))
def test_global_index_is_consecutive(spark, n, block):
    df = spark.range(n).select((F.col("id") * 3 + 7).alias("seq"))
    got = sorted((r.seq, r.row_index) for r in with_global_index(df, ["seq"], id_block("seq", block), start=11).collect())
    assert [i for _, i in got] == list(range(11, 11 + n))
