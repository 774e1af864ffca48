"""Words of whole texts as NumPy arrays, read straight from Arrow string buffers.

A word is a run of `[^\\x20\\x09-\\x0D]+`. Texts are taken in slices of bounded size, so memory does
not grow with the batch that Spark hands over; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

WORD_GAP = np.zeros(256, bool)
WORD_GAP[[9, 10, 11, 12, 13, 32]] = True
# Bytes between bare words: all of ASCII but letters and digits.
BARE_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for at least n positions."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers


@dataclass
class Words:
    """Words of some consecutive texts: byte spans in `data`, and the text each one belongs to."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray  # per text, index of its first word; one more entry than texts

    @property
    def n_texts(self) -> int:
        return len(self.text_offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first_word)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; with `lower`, letters A-Z count as a-z."""
        return self.span_hashes(self.starts, self.ends, lower)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per byte span, equal for equal content."""
        power, inverse = _power_tables(len(self.data) + 1)
        values = (_BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES)[self.data]
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def text(self, word: int) -> str:
        return self.data[self.starts[word] : self.ends[word]].tobytes().decode("utf-8", "replace")


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of consecutive texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(data: np.ndarray, text_offsets: np.ndarray, gap: np.ndarray = WORD_GAP) -> Words:
    """Find the words of one slice; `gap` tells for each byte value whether it separates words."""
    solid = ~gap[data]
    begins, finishes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    finishes[:-1] &= ~solid[1:]
    edges = text_offsets[(text_offsets > 0) & (text_offsets < len(data))]
    begins[edges] = solid[edges]
    finishes[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, text_offsets, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, text_offsets))


def word_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES, gap: np.ndarray = WORD_GAP) -> Iterator[tuple[int, Words]]:
    """(index of the first text, its slice's words) over all texts."""
    for at, data, offsets in text_slices(texts, slice_bytes):
        yield at, words(data, offsets, gap)
