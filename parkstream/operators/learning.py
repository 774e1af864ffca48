"""Learned estimates: half-hourly occupancy forecasts and a screening classifier.

The forecast is a kernel-smoothed weekday and half-hour profile per garage: each
(weekday, half-hour) cell borrows from neighbouring half-hours (Gaussian weights) and, with a
smaller weight, from days of the same type (weekday or weekend). The bandwidth and the
day-type weight are chosen on a validation window at the end of the training period, then
the model is refitted on all training rows. Everything is aggregation over cells, whose
number is bounded by garages x 7 x 48 whatever the data volume.

The classifier is a Spark ML pipeline (tokens, hashed term frequencies, IDF, logistic
regression) over the cleaned question text.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkstream.functions import timefmt as tf

SLOTS_PER_DAY = 48
BANDWIDTHS = [0.5, 0.7, 1.0, 1.5]
DAY_TYPE_WEIGHTS = [0.0, 0.1, 0.3, 0.6]


def weekday_index(ts: Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return ((F.dayofweek(ts) + 5) % 7).cast("int")


def half_hour(ts: Column) -> Column:
    return (F.hour(ts) * 2 + F.floor(F.minute(ts) / 30)).cast("int")


def slot_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                (F.floor(F.minute(ts) / 30) * 30).cast("int"), F.lit(0))


def _cells(readings: DataFrame) -> DataFrame:
    return readings.groupBy("name", weekday_index(F.col("time")).alias("dow"), half_hour(F.col("time")).alias("hh")) \
        .agg(F.sum("fullness").cast("double").alias("s"), F.count(F.lit(1)).cast("double").alias("n"))


def _kernel(bandwidths: list[float]) -> Column:
    """Array of (sigma, offset, weight) for every bandwidth, offsets within 3 sigma."""
    entries = []
    for sigma in bandwidths:
        k = int(math.ceil(3 * sigma))
        for d in range(-k, k + 1):
            entries.append(F.struct(F.lit(float(sigma)).alias("sigma"), F.lit(d).alias("d"),
                                    F.lit(math.exp(-d * d / (2 * sigma * sigma))).alias("w")))
    return F.array(*entries)


def smoothed_profile(readings: DataFrame, bandwidths: list[float], day_type_weights: list[float]) -> DataFrame:
    """Predicted fullness per (name, dow, hh) for every (sigma, alpha) pair."""
    cells = _cells(readings)
    spread = cells.select("name", "dow", "hh", "s", "n", F.explode(_kernel(bandwidths)).alias("k"))
    by_hour = spread.groupBy("name", "dow", ((F.col("hh") + F.col("k.d") + SLOTS_PER_DAY) % SLOTS_PER_DAY).alias("hh"),
                             F.col("k.sigma").alias("sigma")).agg(
        F.sum(F.col("s") * F.col("k.w")).alias("s"), F.sum(F.col("n") * F.col("k.w")).alias("n"))
    by_hour = by_hour.withColumn("weekend", F.col("dow") >= 5)
    by_type = by_hour.groupBy("name", "weekend", "hh", "sigma").agg(F.sum("s").alias("ts"), F.sum("n").alias("tn"))
    days = by_type.select("name", "weekend", "hh", "sigma", "ts", "tn",
                          F.explode(F.when(F.col("weekend"), F.array(*[F.lit(i) for i in (5, 6)]))
                                    .otherwise(F.array(*[F.lit(i) for i in range(5)]))).alias("dow"))
    joined = days.join(by_hour.drop("weekend"), ["name", "dow", "hh", "sigma"], "left").fillna(0.0, ["s", "n"])
    alphas = F.array(*[F.lit(float(a)) for a in day_type_weights])
    out = joined.select("name", "dow", "hh", "sigma", F.explode(alphas).alias("alpha"), "s", "n", "ts", "tn")
    num = F.col("s") + F.col("alpha") * (F.col("ts") - F.col("s"))
    den = F.col("n") + F.col("alpha") * (F.col("tn") - F.col("n"))
    return out.select("name", "dow", "hh", "sigma", "alpha", F.when(den > 0, num / den).alias("pred"))


def slot_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy("name", slot_start(F.col("time")).alias("slot_start")).agg(
        F.avg("fullness").alias("actual"))


def _with_fallback(pred: DataFrame, targets: DataFrame, garage_means: DataFrame) -> DataFrame:
    t = targets.withColumn("dow", weekday_index(F.col("slot_start"))).withColumn("hh", half_hour(F.col("slot_start")))
    return (t.join(pred, ["name", "dow", "hh"], "left").join(garage_means, "name", "left")
            .withColumn("predicted_fullness", F.coalesce(F.col("pred"), F.col("garage_mean"))))


def occupancy_forecast(readings: DataFrame, train_end: datetime | str, horizon_start: datetime | str,
                       horizon_end: datetime | str, validation_days: int = 14) -> DataFrame:
    """Half-hourly fullness forecast per garage for every slot start in
    [horizon_start, horizon_end], from readings strictly before ``train_end`` only."""
    train_end = tf.as_datetime(train_end)
    r = readings.withColumn("name", F.rtrim("name"))
    train = r.filter(F.col("time") < tf.ntz(train_end))
    val_start = train_end - timedelta(days=validation_days)
    fit = train.filter(F.col("time") < tf.ntz(val_start))
    held = slot_means(train.filter(F.col("time") >= tf.ntz(val_start)))

    fit_means = fit.groupBy("name").agg(F.avg("fullness").alias("garage_mean"))
    candidates = smoothed_profile(fit, BANDWIDTHS, DAY_TYPE_WEIGHTS)
    scored = _with_fallback(candidates, held, fit_means).filter(F.col("predicted_fullness").isNotNull())
    errors = scored.groupBy("sigma", "alpha").agg(F.avg(F.abs(F.col("predicted_fullness") - F.col("actual"))).alias("mae"))
    best = errors.orderBy("mae", "sigma", "alpha").first()
    sigma, alpha = (best["sigma"], best["alpha"]) if best is not None else (BANDWIDTHS[1], DAY_TYPE_WEIGHTS[2])

    model = smoothed_profile(train, [sigma], [alpha]).select("name", "dow", "hh", "pred")
    garage_means = train.groupBy("name").agg(F.avg("fullness").alias("garage_mean"))
    start, end = tf.ntz(horizon_start), tf.ntz(horizon_end)
    grid = garage_means.select("name", "garage_mean", F.explode(
        F.sequence(start, end, F.expr("INTERVAL 30 MINUTES"))).alias("slot_start"))
    out = _with_fallback(model, grid.drop("garage_mean"), garage_means)
    return out.select("name", F.col("slot_start").cast("timestamp_ntz").alias("slot_start"),
                      F.col("predicted_fullness").cast("double").alias("predicted_fullness"))


def baseline_forecast(readings: DataFrame, train_end: datetime | str, targets: DataFrame) -> DataFrame:
    """Training mean of the same garage, weekday and half-hour (garage mean when empty)."""
    r = readings.withColumn("name", F.rtrim("name")).filter(F.col("time") < tf.ntz(train_end))
    cells = r.groupBy("name", weekday_index(F.col("time")).alias("dow"), half_hour(F.col("time")).alias("hh")) \
        .agg(F.avg("fullness").alias("pred"))
    means = r.groupBy("name").agg(F.avg("fullness").alias("garage_mean"))
    return _with_fallback(cells, targets, means)


def screening_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Word unigrams and bigrams, hashed term frequencies, IDF and logistic regression."""
    tokens = RegexTokenizer(inputCol="question", outputCol="words", pattern=r"\W+", toLowercase=True, minTokenLength=1)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    both = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf_ = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[tokens, bigrams, both, tf_, idf, lr])


def rejection_probabilities(examples: DataFrame, split_at: datetime | str) -> DataFrame:
    """Fit on examples (message_id, ts, question, label) before ``split_at``; score the rest."""
    cut = tf.ntz(split_at)
    model = screening_pipeline().fit(examples.filter(F.col("ts") < cut))
    scored = model.transform(examples.filter(F.col("ts") >= cut))
    return scored.select("message_id", vector_to_array("probability")[1].alias("p_reject"))
