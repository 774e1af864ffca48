"""Groups of equal texts, found with counting quotient filters.

Every task builds a filter of the 64-bit fingerprints it reads. The high bits of a fingerprint (its
quotient) are implied by where it stands in the filter, and only the low bits (its remainder) are
stored, with a counter where it occurred more than once. Filters are cut into blocks by the first
bits, and the filters of one block merge without loss, because each lists its remainders in
fingerprint order. A fingerprint counted once in the whole table belongs to a text of its own. The
others are compared by SHA-256 over all bytes of the text, so two texts whose fingerprints merely
collide stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.tables import stored, table

# Fingerprints of the whole table that fall into one block, on average.
BLOCK_PRINTS = 1 << 18
# A task that reads more fingerprints than this builds several filters.
FILTER_PRINTS = 1 << 22
_PIECE = "block long, quotient_bits int, slots binary, remainders binary, counted binary, counts binary"


def pack_filter(prints: np.ndarray, counts: np.ndarray, block_bits: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """A filter of sorted distinct fingerprints that share their first `block_bits` bits.

    Slots hold, for each quotient in turn, a 1 for every remainder and then a 0. Counters are kept
    only for fingerprints that occurred more than once.
    """
    bits = len(prints).bit_length() - 1
    quotients = _shift(prints << np.uint64(block_bits), 64 - bits).astype(np.int64)
    slots = np.zeros(len(prints) + (1 << bits), np.uint8)
    slots[np.arange(len(prints)) + quotients] = 1
    left = 64 - block_bits - bits
    remainders = prints & np.uint64((1 << left) - 1)
    counted = np.flatnonzero(counts > 1)
    return (bits, np.packbits(slots).tobytes(), remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (left + 7) // 8].tobytes(),
            counted.astype(np.uint32).tobytes(), counts[counted].astype(np.int64).tobytes())


def unpack_filter(block: int, block_bits: int, bits: int, slots: bytes, remainders: bytes, counted: bytes,
                  counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a packed filter and how often each occurred."""
    at = np.flatnonzero(np.unpackbits(np.frombuffer(slots, np.uint8)))
    left = 64 - block_bits - bits
    wide = np.zeros((len(at), 8), np.uint8)
    wide[:, : (left + 7) // 8] = np.frombuffer(remainders, np.uint8).reshape(len(at), -1)
    high = (block << bits) + (at - np.arange(len(at)))
    times = np.ones(len(at), np.int64)
    times[np.frombuffer(counted, np.uint32)] = np.frombuffer(counts, np.int64)
    prints = wide.view("<u8").ravel()
    return (prints | (high.astype(np.uint64) << np.uint64(left)) if left < 64 else prints), times


def _shift(x: np.ndarray, by: int) -> np.ndarray:
    return x >> np.uint64(by) if by < 64 else np.zeros_like(x)


def _filters(block_bits: int):
    """Filters of all fingerprints of a task, one row per block."""
    def pieces(held: list[np.ndarray]) -> pa.RecordBatch:
        prints, counts = np.unique(np.concatenate(held), return_counts=True)
        blocks = _shift(prints, 64 - block_bits).astype(np.int64)
        edges = np.flatnonzero(np.r_[True, np.diff(blocks) != 0, True]) if len(prints) else np.zeros(1, np.int64)
        rows = [(int(blocks[a]), *pack_filter(prints[a:b], counts[a:b], block_bits)) for a, b in zip(edges, edges[1:])]
        columns = list(zip(*rows)) or [[]] * 6
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=[f.split()[0] for f in _PIECE.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.uint64)]
        for batch in batches:
            held.append(batch.column("print").to_numpy().view(np.uint64))
            if sum(map(len, held)) > FILTER_PRINTS:
                yield pieces(held)
                held = [np.empty(0, np.uint64)]
        yield pieces(held)
    return run


def _merged(block_bits: int):
    """Merge all filters of one block; returns the fingerprints counted more than once."""
    def run(pieces: pa.Table) -> pa.Table:
        filters = [unpack_filter(r["block"], block_bits, *(r[c] for c in ("quotient_bits", "slots", "remainders", "counted", "counts")))
                   for r in pieces.to_pylist()]
        prints, counts = (np.concatenate(x) for x in zip(*filters))
        order = np.argsort(prints, kind="stable")
        prints, counts = prints[order], counts[order]
        first = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
        total = np.add.reduceat(counts, first)
        return pa.table({"print": prints[first][total > 1].view(np.int64), "times": total[total > 1]})
    return run


def repeated_prints(prints: DataFrame) -> DataFrame:
    """`(print, times)` of every value of `prints(print long)` that occurs more than once."""
    block_bits = max(0, (prints.count() // BLOCK_PRINTS).bit_length())
    return (prints.select("print").mapInArrow(_filters(block_bits), _PIECE)
            .groupBy("block").applyInArrow(_merged(block_bits), "print long, times long"))


def equal_texts(docs: DataFrame) -> DataFrame:
    """Group `docs(doc_id, text)` by text, white space aside, and choose the row of each group that stays.

    Two texts are equal when they are identical after every character of `[\\x20\\x09-\\x0D]` is
    deleted; a null text counts as empty. Returns one row per input row: doc_id; keep_id, the doc_id
    of the row that stays; group_size; kept; and text_sha256, the digest of the text without white
    space. The row with the most code points in its original text stays, then the one with the
    smallest doc_id (a missing one comes last), then the first in the table: of rows repeated under
    one doc_id exactly one is kept. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).alias("n_chars"),
                       F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bare"))
    prints = stored(bare.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", F.xxhash64("bare").alias("print"),
                                F.unhex(F.sha2("bare", 256)).alias("digest")), "text-prints")
    repeated = stored(repeated_prints(prints), "text-repeated")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    groups = stored(prints.join(repeated, "print", "left_semi").groupBy("digest").agg(best, F.count("*").alias("size"))
                    .select("digest", "size", F.col("best.doc_id").alias("best_id"), F.col("best.row").alias("best_row")), "text-groups")
    return prints.join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), F.coalesce(F.col("best_row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which of the documents with equal text stays, for every document."""
    return equal_texts(table(spark, base, "documents"))
