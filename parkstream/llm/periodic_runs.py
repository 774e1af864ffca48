"""Periodic runs: stretches of a text in which a few words repeat over and over.

A run of period q in [B, 2B), where B is a power of two, that repeats at least four times contains
two neighbouring blocks of B words whose copies follow q words later. So for every scale B, each
block is compared with all distances from B to 2B - 1 in the words after it at once: the sum of
squared differences of word numbers is a convolution, taken exactly modulo a prime by a number-
theoretic transform. Distances without a mismatch seed runs, which are then extended word by word.

Two kinds of blocks are passed over because they cannot start a new run: those with a word that does
not return within 2B words, and those whose whole window lies in a run of shorter period.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkstream.llm.wordspans import Words, word_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
# 15 * 2^27 + 1, whose multiplicative group 31 generates: room for transforms of up to 2^27 words.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
# Numbers held by one block of transforms at a time.
AT_ONCE = 1 << 20
_P = np.uint64(PRIME)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first `size` / 2 powers of a root of unity of order `size`."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(max(1, size // 2), np.uint64)
    at = 1
    while at < len(powers):
        powers[at : 2 * at] = powers[:at] * np.uint64(pow(root, at, PRIME)) % _P
        at *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row (a power of two long), in bit-reversed order."""
    rows, n = rows.copy(), rows.shape[1]
    size = n
    while size > 1:
        view = rows.reshape(len(rows), n // size, 2, size // 2)
        a, b = view[:, :, 0].copy(), view[:, :, 1]
        view[:, :, 0] = (a + b) % _P
        view[:, :, 1] = (a + _P - b) % _P * _roots(size, False) % _P
        size //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Inverse of `transform`."""
    rows, n = rows.copy(), rows.shape[1]
    size = 2
    while size <= n:
        view = rows.reshape(len(rows), n // size, 2, size // 2)
        a, b = view[:, :, 0].copy(), view[:, :, 1] * _roots(size, True) % _P
        view[:, :, 0] = (a + b) % _P
        view[:, :, 1] = (a + _P - b) % _P
        size *= 2
    return rows * np.uint64(pow(n, -1, PRIME)) % _P


def _recurs(x: np.ndarray, at: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each block x[at : at + size] and each distance from size to 2 * size - 1, whether the sum of
    squared differences between the block and its copy at that distance is 0 modulo the prime.
    `x` ends with padding that equals no word; distances that pass the text's end are False."""
    steps = np.arange(2 * size)
    window = x[np.minimum(at[:, None] + size + steps, len(x) - 1)]
    block = np.zeros_like(window)
    # Reversed, so that the convolution adds up products at equal offsets.
    block[:, (-steps[:size]) % (2 * size)] = x[at[:, None] + steps[:size]]
    products = transform_back(transform(window) * transform(block) % _P)[:, :size]
    squares = np.zeros((len(at), 2 * size + 1), np.uint64)
    np.cumsum(window * window % _P, axis=1, out=squares[:, 1:])
    own = (block * block % _P).sum(axis=1, keepdims=True)
    total = own + squares[:, size : 2 * size] - squares[:, :size] + np.uint64(2) * (_P - products)
    return (total % _P == 0) & (at[:, None] + 2 * size + steps[:size] <= ends[:, None])


def _chains(hits: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first block, last block, distance) where neighbouring blocks recur at one distance often enough."""
    column, row = np.nonzero(hits.T)
    joined = np.r_[False, (np.diff(column) == 0) & (np.diff(row) == 1) & (at[row[1:]] - at[row[:-1]] == size)] if len(row) else np.zeros(0, bool)
    first = np.flatnonzero(~joined)
    last = np.r_[first[1:], len(row)] - 1 if len(row) else first
    distance = size + column[first]
    # Words of a run that equal the word one period later, and the whole blocks among them.
    equal = np.maximum(LEAST_WORDS, LEAST_PERIODS * distance) - distance
    keep = last - first + 1 >= (equal - size + 1) // size
    return at[row[first]][keep], at[row[last]][keep], distance[keep]


def _extend(x: np.ndarray, at: np.ndarray, limits: np.ndarray, distance: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many words beyond `at`, in direction `step`, still equal the word `distance` later; `size` at most."""
    reach = np.zeros(len(at), np.int64)
    rows = max(1, AT_ONCE // size)
    for i in range(0, len(at), rows):
        a, d = at[i : i + rows, None] + step * np.arange(size), distance[i : i + rows, None]
        inside = a >= limits[i : i + rows, None] if step < 0 else a + d < limits[i : i + rows, None]
        equal = inside & (x[np.clip(a, 0, len(x) - 1)] == x[np.clip(a + d, 0, len(x) - 1)])
        reach[i : i + rows] = np.where(equal.all(axis=1), size, equal.argmin(axis=1))
    return reach


def _parts(at: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut blocks into parts of bounded size, between blocks that are no neighbours."""
    gaps = np.r_[np.flatnonzero(np.diff(at) != size) + 1, len(at)] if len(at) else at
    a = 0
    while a < len(at):
        b = int(gaps[max(np.searchsorted(gaps, a + max(1, AT_ONCE // (2 * size)), "right") - 1, np.searchsorted(gaps, a, "right"))])
        yield a, b
        a = b


def runs(codes: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of all runs of some texts, ordered by start, then period.

    `codes` numbers the words of all texts from 0 so that equal words share a number; text i holds
    the words from first_word[i] to first_word[i + 1].
    """
    n = len(codes)
    found = np.empty((0, 3), np.int64)
    if not n:
        return found[:, 0], found[:, 1], found[:, 2]
    # Word numbers stay below the prime; equal words stay equal, and extension settles the rest.
    x = np.r_[codes % (PRIME - 1) + 1, 0].astype(np.uint64)
    sizes = np.diff(first_word)
    # Words until the same word returns.
    order = np.argsort(codes, kind="stable")
    returns = np.full(n, n + 1)
    same = codes[order][1:] == codes[order][:-1]
    returns[order[:-1][same]] = np.diff(order)[same]
    size = 1
    while LEAST_PERIODS * size <= sizes.max():
        # Blocks start at multiples of their size within each text.
        per_text = np.where(sizes >= LEAST_PERIODS * size, sizes // size, 0)
        text = np.repeat(np.arange(len(sizes)), per_text)
        at = first_word[text] + (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * size
        ends = first_word[text + 1]
        slowest = np.maximum.reduceat(np.r_[returns, 0], np.c_[at, at + size].ravel())[::2] if len(at) else at
        keep = (slowest < 2 * size) & (at + 2 * size <= ends)
        if len(found):
            # Runs found so far have shorter periods; `reach` is the furthest end among those that start by then.
            reach = np.maximum.accumulate(found[:, 1])
            before = np.searchsorted(found[:, 0], at, "right") - 1
            keep &= (before < 0) | (reach[np.maximum(before, 0)] < at + 3 * size)
        at, ends = at[keep], ends[keep]
        seeds = [_chains(_recurs(x, at[a:b], ends[a:b], size), at[a:b], size) for a, b in _parts(at, size)]
        if seeds:
            first, last, distance = (np.concatenate(s) for s in zip(*seeds))
            owner = np.searchsorted(first_word, first, "right") - 1
            starts = first - _extend(x, first - 1, first_word[owner], distance, size, -1)
            tail = _extend(x, last + size, first_word[owner + 1], distance, size, 1)
            stops = last + size + tail + distance
            for s, e, d in zip(starts, stops, distance):
                # A sum that is a multiple of the prime hides a mismatch: such a stretch falls into pieces here.
                edges = np.r_[-1, np.flatnonzero(x[s : e - d] != x[s + d : e]), e - d - s]
                pieces = np.c_[s + edges[:-1] + 1, s + edges[1:] + d, np.full(len(edges) - 1, d)]
                found = np.concatenate([found, pieces[pieces[:, 1] - pieces[:, 0] >= max(LEAST_WORDS, LEAST_PERIODS * d)]])
            found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
            # The same stretch under a multiple of its period is no other run.
            found = found[np.r_[True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1)]] if len(found) else found
        size *= 2
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return found[:, 0], found[:, 1], found[:, 2]


def _collapsed(words: Words, dropped: np.ndarray) -> pa.Array:
    """Each text without its dropped words, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    text = words.text_of_word[kept]
    solid = np.zeros(len(words.data) + 1, np.int64)
    solid[words.starts[kept]] += 1
    np.subtract.at(solid, words.ends[kept], 1)
    chosen = np.cumsum(solid[:-1]) > 0
    # The gap after a word becomes the space before the text's next one.
    between = words.ends[kept[:-1][text[1:] == text[:-1]]]
    chosen[between] = True
    data = words.data.copy()
    data[between] = 32
    offsets = np.r_[0, np.cumsum(chosen)][words.text_offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), words.n_texts, [None, pa.py_buffer(offsets), pa.py_buffer(data[chosen])]).cast(pa.string())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in word_slices(batch.column("text")):
            starts, ends, periods = runs(np.unique(words.hashes(), return_inverse=True)[1], words.first_word)
            edges = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edges, starts + periods, 1)
            np.add.at(edges, ends, -1)
            bounds = np.searchsorted(starts, words.first_word)
            first = starts - np.repeat(words.first_word[:-1], np.diff(bounds))
            strongest = [max(range(a, b), key=lambda i: (Fraction(int(ends[i] - starts[i]), int(periods[i])), -first[i], -periods[i])) if a < b else None
                         for a, b in zip(bounds, bounds[1:])]
            entries = pa.StructArray.from_arrays([pa.array(first), pa.array(ends - starts), pa.array(periods)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, words.n_texts), pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries), entries.take(pa.array(strongest, pa.int64())),
                 _collapsed(words, np.cumsum(edges[:-1]) > 0)],
                names=["doc_id", "n_words", "runs", "strongest", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text of `docs(doc_id, text)`.

    Words are runs of `[^\\x20\\x09-\\x0D]+`, numbered from 0. A run is a stretch of at least 6 words, and of
    at least four times its smallest period, that no neighbouring word extends. Returns one row per
    input row: doc_id; n_words; runs, an array of (start, length, period) by start, then period;
    strongest, the run that repeats most often (length / period, then the first, then the shorter
    period), or null; and collapsed, the text with only the first period of every run, its words
    joined by single spaces. A null or empty text has no words, no runs and an empty collapsed text.
    Repeated rows and null ids stay rows of their own; other columns are ignored.
    """
    run = "struct<start: long, length: long, period: long>"
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_measure, f"doc_id long, n_words long, runs array<{run}>, strongest {run}, collapsed string"))


def run_digests(found: DataFrame) -> DataFrame:
    """One comparable row per text of `periodic_runs`: the strongest run and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
