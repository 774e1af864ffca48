"""Nearest vectors by inner product, searched along several shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.tables import stored, table

CURVES = 4
DIMENSIONS = 7
BITS = 8
BLOCK_ROWS = 8192
# Vectors on which curves and windows are fitted, and the share of neighbours the windows must hold there.
FITTED_ON = 6000
TARGET_RECALL = 0.97


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of integer cells (rows of `cells`, each below 2^bits) along the Hilbert curve.

    Undoes, from the coarsest bit down, the exchanges and inversions that turn the curve's sub-cubes,
    then Gray-decodes and interleaves the bits.
    """
    x, n = cells.T.astype(np.int64).copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            up = (x[i] >> level & 1).astype(bool)
            swap = np.where(up, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(up, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] >> level & 1, turn ^ ((1 << level) - 1), turn)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


class Curves:
    """Several Hilbert orderings, each of another random projection and shift of the vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 5):
        rng, width = np.random.default_rng(seed), sample.shape[1]
        self.planes = [np.linalg.qr(rng.normal(size=(width, width)))[0][:, :DIMENSIONS] for _ in range(CURVES)]
        spans = [(p.min(0), np.maximum(np.ptp(p, axis=0), 1e-9)) for p in (sample @ plane for plane in self.planes)]
        # A random part of a span is left free on either side of the sample.
        self.boxes = [(low - rng.uniform(0.02, 0.5, len(low)) * span, 1.55 * span) for low, span in spans]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        out = []
        for plane, (low, span) in zip(self.planes, self.boxes):
            cells = np.clip((vectors @ plane - low) / span * (1 << BITS), 0, (1 << BITS) - 1)
            out.append(hilbert_keys(cells.astype(np.int64)))
        return np.stack(out)


def fit_window(curves: Curves, sample: np.ndarray, k: int, recall: float) -> float:
    """Share of a curve to search on either side so that `recall` of the true neighbours of some sample vectors
    lie in the window of at least one curve."""
    places = np.argsort(np.argsort(curves.keys(sample), axis=1, kind="stable"), axis=1) / max(1, len(sample))
    probes = np.arange(0, len(sample), max(1, len(sample) // 300))
    scores = sample[probes] @ sample.T
    scores[np.arange(len(probes)), probes] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    if not near.size:
        return 1.0
    gaps = np.abs(places[:, near] - places[:, probes][:, :, None]).min(0)
    return float(np.quantile(gaps, recall))


def _best(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, rows) of the k nearest vectors of each query, ties to the smaller `least`. Products are
    summed component by component, so equal vectors score equally wherever they lie."""
    rough, k = queries @ vectors.T, min(k, len(vectors))
    # Every vector that may tie with the k-th best, within the rounding of the rough product.
    rounding = 4 * vectors.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    least_kept = np.partition(rough, len(vectors) - k, axis=1)[:, len(vectors) - k] - rounding
    take = int((rough >= least_kept[:, None]).sum(axis=1).max())
    rows = np.argpartition(-rough, take - 1, axis=1)[:, :take] if take < len(vectors) else np.tile(np.arange(len(vectors)), (len(queries), 1))
    scores = np.zeros(rows.shape)
    for j in range(vectors.shape[1]):
        scores += queries[:, j, None] * vectors[:, j][rows]
    order = np.lexsort((least[rows], -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(rows, order, 1)


def _cuts_below(key: Column, cuts: list[float]) -> Column:
    """The block of a key: how many of the rising cuts lie below it."""
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < key)) if cuts else F.lit(0)


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = TARGET_RECALL) -> DataFrame:
    """The k vectors with the largest inner product for each row of `vectors(vec_id, embedding)` whose id
    is divisible by `every`.

    Vectors are ordered along several Hilbert curves and cut into blocks by ranges of their keys. A query
    meets the blocks in a window around its own place on every curve; what the windows find is merged
    and ranked by the exact product in double precision. The window is fitted on a bounded sample to hold
    `recall` of the true neighbours: narrow for clustered vectors, wide where directions are spread evenly.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id. Vectors that are null, empty, zero or hold null
    or non-finite components take no part, nor do rows without an id, or of another length than most. Equal
    vectors are searched once and listed by id; rows repeated under one id count once.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.size(values) > 0
    usable &= F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("v")).filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    schema = "query_id long, rank int, vec_id long, score double"
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("v") == width["n"]).withColumn("same", F.xxhash64("v"))
    # Of equal vectors no more than k + 1 ids can be in a result; parts keep the lists short.
    part = rows.groupBy("same", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part")).agg(F.first("v").alias("v"), F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids"))
    distinct = stored(part.groupBy("same").agg(F.first("v").alias("v"), F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")), "vectors")
    asked = stored(rows.filter(F.col("vec_id") % every == 0).select("vec_id", "same").distinct(), "vector-queries")

    n = distinct.count()
    sample = np.array([r["v"] for r in distinct.orderBy(F.xxhash64("same")).limit(FITTED_ON).select("v").collect()])
    curves = Curves(sample)
    window = fit_window(curves, sample, k, recall)
    blocks = -(-n // BLOCK_ROWS)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = curves.keys(batch.column("v").flatten().to_numpy().reshape(len(batch), -1))
                yield pa.RecordBatch.from_arrays([batch.column("same"), *(pa.array(c) for c in keys)], names=["same", *(f"k{i}" for i in range(CURVES))])

    keyed = stored(distinct.select("same", "v").mapInArrow(key, "same long, " + ", ".join(f"k{i} long" for i in range(CURVES))), "vector-keys")
    cuts = [keyed.approxQuantile(f"k{i}", [b / blocks for b in range(1, blocks)], 0.1 / blocks) if blocks > 1 else [] for i in range(CURVES)]
    at = [_cuts_below(F.col(f"k{i}"), c) for i, c in enumerate(cuts)]
    placed = stored(keyed.select("same", F.posexplode(F.array(*at)).alias("curve", "block")), "vector-blocks")
    reach = int(np.ceil(window * blocks))
    probes = (placed.join(asked.select("same").distinct(), "same", "left_semi")
              .select("same", "curve", F.explode(F.sequence(F.greatest(F.lit(0), F.col("block") - reach), F.least(F.lit(blocks - 1), F.col("block") + reach))).alias("block")))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            block, ids = np.stack(right["v"].to_numpy()), right["ids"].to_numpy()
            least = np.array([i[0] for i in ids])
            for a in range(0, len(left), 512):
                queries = left.iloc[a : a + 512]
                scores, found = _best(np.stack(queries["v"].to_numpy()), block, least, k + 1)
                for same, s, r in zip(queries["same"], scores, found):
                    out.append((same, s, right["same"].to_numpy()[r]))
        return pd.DataFrame(out, columns=["query", "scores", "found"])

    asking = probes.join(distinct.select("same", "v"), "same").select("same", "curve", "block", "v").toDF("same", "q_curve", "q_block", "v")
    held = placed.join(distinct, "same").select("same", "curve", "block", "v", "ids").toDF("same", "v_curve", "v_block", "v", "ids")
    found = asking.groupBy("q_curve", "q_block").cogroup(held.groupBy("v_curve", "v_block")).applyInPandas(search, "query long, scores array<double>, found array<long>")
    pairs = found.select("query", F.explode(F.arrays_zip("scores", "found")).alias("x")).select("query", F.col("x.scores").alias("score"), F.col("x.found").alias("same")).distinct()
    listed = pairs.join(distinct.select("same", "ids"), "same").select("query", F.explode("ids").alias("vec_id"), "score")
    merged = listed.groupBy("query").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1).alias("near"))
    own = asked.withColumnRenamed("vec_id", "query_id").join(merged, F.col("same") == F.col("query"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("rank", "x")).select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.vec_id").alias("vec_id"), (-F.col("x.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(table(spark, base, "embeddings"))
