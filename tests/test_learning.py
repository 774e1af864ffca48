from __future__ import annotations

from pyspark.sql import functions as F

from parkstream.operators import learning as L
from parkstream.plans import learning as P
from parkstream.sources.tables import read_table


def _auc(pairs):
    """Area under the ROC curve by ranking (ties count half)."""
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_forecast_beats_weekday_baseline(spark, medium):
    fc = P.occupancy_forecast(spark, medium)
    readings = read_table(spark, medium, "garage_readings").withColumn("name", F.rtrim("name"))
    assert fc.count() == readings.filter("time < '2025-12-01'").select("name").distinct().count() * 14 * 48
    actual = L.slot_means(readings.filter("time >= '2025-12-01' and time < '2025-12-15'"))
    ours = actual.join(fc, ["name", "slot_start"]).select(F.avg(F.abs(F.col("predicted_fullness") - F.col("actual")))).first()[0]
    base = L.baseline_forecast(readings, "2025-12-01", actual).select(
        F.avg(F.abs(F.col("predicted_fullness") - F.col("actual")))).first()[0]
    assert ours <= base


def test_classifier_auc(spark, medium):
    ex = P.screening_examples(spark, medium)
    held = ex.filter("ts >= '2025-11-17'")
    got = P.moderation_classifier(spark, medium).join(held, "message_id").select("p_reject", "label").collect()
    assert len(got) == held.count()
    assert all(0.0 <= r.p_reject <= 1.0 for r in got)
    assert _auc([(r.p_reject, int(r.label)) for r in got]) >= 0.80
