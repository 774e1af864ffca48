"""Repetition inside each text, found with a suffix array over its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.tables import table
from parkstream.llm.wordspans import Words, mix, word_slices

WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"


def repeats(codes: np.ndarray, first_word: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(words covered by repeated substrings, words of the longest one) of each text.

    `codes` numbers the words of all texts so that equal words share a number; text i holds the
    words from first_word[i] to first_word[i + 1]. Only repeats of `window` (a power of two) or more
    words count. Suffixes are sorted by doubling: a suffix's rank is where its group starts in the
    suffix array, and only groups that still hold several suffixes are sorted again.
    """
    n, sizes = len(codes), np.diff(first_word)
    covered, longest = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    if not n:
        return covered, longest
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends = first_word[1:][text]
    key = text * (int(codes.max()) + 1) + codes
    suffixes, starts, step = np.argsort(key, kind="stable"), np.arange(n), 1
    fresh = np.r_[True, np.diff(key[suffixes]) != 0]
    rank, levels = np.empty(n, np.int64), []
    while True:
        # `suffixes` fills the places `starts` of the suffix array; `fresh` marks new groups.
        group = np.maximum.accumulate(np.where(fresh, np.arange(len(starts)), 0))
        rank[suffixes] = starts[group]
        levels.append(rank.copy())
        shared = ~fresh | ~np.r_[fresh[1:], True]
        suffixes, starts = suffixes[shared], starts[shared]
        if not len(suffixes):
            break
        following = np.where(suffixes + step < ends[suffixes], rank[np.minimum(suffixes + step, n - 1)], -1)
        order = np.lexsort((following, rank[suffixes]))
        suffixes, following = suffixes[order], following[order]
        fresh = np.r_[True, (np.diff(rank[suffixes]) != 0) | (np.diff(following) != 0)]
        step *= 2
    level = window.bit_length() - 1
    if len(levels) <= level:
        return covered, longest
    array = np.empty(n, np.int64)
    array[rank] = np.arange(n)
    # Longest common prefixes of neighbours in the suffix array, where they reach the window.
    near = np.flatnonzero(levels[level][array[1:]] == levels[level][array[:-1]])
    a, b = array[near], array[near + 1]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a + common < ends[a]) & (b + common < ends[b])
        equal = inside & (levels[k][np.minimum(a + common, n - 1)] == levels[k][np.minimum(b + common, n - 1)])
        common += equal.astype(np.int64) << k
    np.maximum.at(longest, text[a], common)
    # The union of all repeated spans.
    edges = np.zeros(n + 1, np.int64)
    for at in (a, b):
        np.add.at(edges, at, 1)
        np.add.at(edges, at + common, -1)
    inside = np.r_[0, np.cumsum(np.cumsum(edges[:-1]) > 0)]
    return inside[first_word[1:]] - inside[first_word[:-1]], longest


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(words.text_offsets[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    if not len(starts):
        return np.zeros(words.n_texts, np.int64)
    ends = np.minimum(np.r_[starts[1:], len(words.data)], np.r_[breaks, len(words.data)][np.searchsorted(breaks, starts)])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(words.text_offsets, starts, "right") - 1
    lines = mix(words.span_hashes(starts, ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(lines, return_index=True)[1]
    return np.bincount(text, minlength=words.n_texts) - np.bincount(text[first], minlength=words.n_texts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in word_slices(batch.column("text")):
            per_text = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][words.text_offsets])
            codes = np.unique(words.hashes(), return_inverse=True)[1]
            covered, longest = repeats(codes, words.first_word)
            solid = np.zeros(len(words.data) + 1, np.int64)
            np.add.at(solid, words.starts, 1)
            np.add.at(solid, words.ends, -1)
            chars = (np.cumsum(solid[:-1]) > 0) & ((words.data & 0xC0) != 0x80)
            columns = [words.counts, per_text(chars), per_text(_SYMBOL[words.data]), _repeated_lines(words), covered, longest]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, words.n_texts), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"])


def repetition_verdicts(docs: DataFrame, max_covered: float = 0.3, max_longest: float = 0.05,
                        least_longest: int = 50) -> DataFrame:
    """Measure repetition in `docs(doc_id, text)` and decide which texts to keep.

    Words are runs of `[^\\x20\\x09-\\x0D]+`. Returns per row doc_id; n_words; word_chars (code points
    in words); n_symbols (characters of `[#*$%&|<>]`); n_dup_lines (lines with a word that equal an
    earlier line); n_repeat_words (words inside repeated substrings of 8 or more words, first
    occurrence included); longest_repeat (words of the longest repeated substring); base_failed
    (under 20 words, or more than 30% of words repeated); and kept.

    A text is kept if it passed the base rule, repeated substrings cover at most `max_covered` of
    its words, and the longest one spans at most `max_longest` of them or under `least_longest`
    words. A null or empty text has no words and fails. Repeated rows and null ids are kept as
    rows of their own; other columns are ignored.
    """
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_measure, f"doc_id long, {_MEASURES}")
    words, covered, longest = F.col("n_words"), F.col("n_repeat_words"), F.col("longest_repeat")
    return (measured
            .withColumn("base_failed", (words < 20) | (covered * 100 > words * 30))
            .withColumn("kept", ~F.col("base_failed") & (covered <= words * max_covered)
                        & ((longest <= words * max_longest) | (longest < least_longest))))


def document_repetition(spark: SparkSession, base: str) -> DataFrame:
    """Repetition measures and verdicts of every document."""
    return repetition_verdicts(table(spark, base, "documents"))
