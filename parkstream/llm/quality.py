"""Document quality by attention-based multiple-instance learning over passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from parkstream.llm.labelled import held_out, labelled_sample
from parkstream.llm.tables import table
from parkstream.llm.wordspans import Words, mix, word_slices

PASSAGE_WORDS = 100
FOLDS, TEST_FOLD = 3, 1
# Most labelled documents of each label value that the model is fitted on.
MAX_LABELLED = 3000
# Texts count as good from this score on.
GOOD_FROM = 0.5
HIDDEN = 24
EPOCHS = 60


def encode_passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(features of every passage, first passage of every text; one more entry than texts).

    A passage is PASSAGE_WORDS words in a row; a text without words is one empty passage. Features: the
    shares of the 128 ASCII characters and of other bytes, of words met before in the passage, word
    length and the number of words.
    """
    passages = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    first = np.r_[0, np.cumsum(passages)]
    text = np.repeat(np.arange(words.n_texts), passages)
    within = np.arange(first[-1]) - first[text]
    start_word = words.first_word[text] + within * PASSAGE_WORDS
    begins = np.where(within == 0, words.text_offsets[text], np.r_[words.starts, len(words.data)][np.minimum(start_word, len(words.starts))])
    size = np.diff(np.r_[begins, len(words.data)])
    of_byte = np.repeat(np.arange(first[-1]), size)
    shares = np.bincount(of_byte * 129 + np.minimum(words.data, 128), minlength=first[-1] * 129).reshape(-1, 129) / np.maximum(1, size)[:, None]
    n = np.diff(np.r_[start_word, len(words.starts)])
    of_word = np.repeat(np.arange(first[-1]), n)
    distinct = np.unique(mix(words.hashes(lower=True) + of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    fresh = np.bincount(of_word[distinct], minlength=first[-1])
    length = np.bincount(of_word, weights=words.ends - words.starts, minlength=first[-1])
    some = np.maximum(1, n)
    return np.column_stack([np.sqrt(shares), 1 - fresh / some, np.log1p(length / some), np.log1p(n)]).astype(np.float32), first


@dataclass
class AttentionModel:
    """p = sigmoid(c . z + d), z = sum of a_i tanh(W x_i), with a the softmax over a text's passages of
    w . (tanh(V x_i) * sigmoid(U x_i))."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, x = self.weights, np.c_[np.clip((features - self.mean) / self.scale, -8, 8), np.ones(len(features), np.float32)]
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        h, t, s = np.tanh(x @ p["W"]), np.tanh(x @ p["V"]), 1 / (1 + np.exp(-(x @ p["U"])))
        e = (t * s) @ p["w"]
        a = np.exp(e - np.maximum.reduceat(e, first[:-1])[text])
        a /= np.add.reduceat(a, first[:-1])[text]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"x": x, "text": text, "h": h, "t": t, "s": s, "a": a, "z": z, "score": 1 / (1 + np.exp(-(z @ p["c"] + p["d"])))}

    def gradients(self, f: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, error = self.weights, (f["score"] - labels) / len(labels)
        dz = np.outer(error, p["c"])[f["text"]]
        da = (f["h"] * dz).sum(1)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, first[:-1])[f["text"]])
        dg = np.outer(de, p["w"])
        return {"c": f["z"].T @ error, "d": error.sum(keepdims=True), "w": (f["t"] * f["s"]).T @ de,
                "W": f["x"].T @ (f["a"][:, None] * dz * (1 - f["h"] ** 2)),
                "V": f["x"].T @ (dg * f["s"] * (1 - f["t"] ** 2)), "U": f["x"].T @ (dg * f["t"] * f["s"] * (1 - f["s"]))}


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> AttentionModel:
    """Fit by Adam on batches of whole texts, with a small weight decay."""
    rng, width = np.random.default_rng(seed), features.shape[1] + 1
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    rate = np.clip(labels.mean(), 0.01, 0.99)
    weights = {"W": draw(width, HIDDEN), "V": draw(width, HIDDEN), "U": draw(width, HIDDEN), "w": draw(HIDDEN), "c": draw(HIDDEN), "d": np.array([np.log(rate / (1 - rate))], np.float32)}
    model = AttentionModel(features.mean(0), np.maximum(features.std(0), 0.02), weights)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // 128)):
            sizes = np.diff(first)[chosen]
            starts = np.r_[0, np.cumsum(sizes)]
            rows = np.repeat(first[chosen] - starts[:-1], sizes) + np.arange(starts[-1])
            step += 1
            for k, g in model.gradients(model.forward(features[rows], starts), starts, labels[chosen]).items():
                g = g + 1e-4 * weights[k]
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                weights[k] -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return model


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in word_slices(batch.column("text")):
            features, first = encode_passages(words)
            parts = [features[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(parts)), batch.column("label").slice(at, len(parts)), pa.array(parts, pa.binary())], names=["doc_id", "label", "passages"])


def with_quality(rows: DataFrame, docs: DataFrame, labels: DataFrame, out: str, label: str = "quality", most: int = MAX_LABELLED) -> DataFrame:
    """`rows` with the quality of their `text` (0 to 1) in the column `out`, by a model fitted on `docs(doc_id, text)`
    as `quality_scores` says. Rows keep their other columns, so none need to be joined back."""
    sample = labelled_sample(docs, labels, label, FOLDS, TEST_FOLD, most)
    fitted = sample.mapInArrow(_encode, "doc_id long, label int, passages binary").toPandas().sort_values("doc_id", kind="stable")
    truth = fitted["label"].to_numpy(np.float32)
    model, constant = None, float(truth.mean()) if len(truth) else 0.5
    if len(set(truth)) == 2:
        width = 132
        parts = [np.frombuffer(p, np.float32).reshape(-1, width) for p in fitted["passages"]]
        model = fit(np.concatenate(parts), np.r_[0, np.cumsum([len(p) for p in parts])], truth)

    names = [*rows.columns, out]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_slices(batch.column("text")):
                scores = model.forward(*encode_passages(words))["score"] if model else np.full(words.n_texts, constant)
                yield pa.RecordBatch.from_arrays([*batch.slice(at, words.n_texts).columns, pa.array(scores.astype(float))], names=names)

    return rows.mapInArrow(score, StructType([*rows.schema, StructField(out, DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MAX_LABELLED) -> DataFrame:
    """Score every text of `docs(doc_id, text)` for the quality that `labels(doc_id, <label> 0/1)` marks.

    The model is fitted on at most `most` labelled documents of each value, none of them held out
    (crc32 of the id as text modulo 3 is 1), and sees nothing but the text. Returns per row doc_id, held_out,
    score (0 to 1) and predicted (1 from 0.5 on). Null and empty texts are scored as one empty
    passage. Without usable labels of both values every score is the share of ones, or 0.5.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_quality(rows, docs, labels, "score", label, most).select(
        "doc_id", held_out(FOLDS, TEST_FOLD).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document."""
    return quality_scores(table(spark, base, "documents"), table(spark, base, "labels"))
