"""Tokens of a document and of each of its sections, from one encoding of the whole text."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.tables import table
from parkstream.llm.wordspans import text_slices

if TYPE_CHECKING:
    import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
# How byte-level BPE vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitter runs out of stack on blank runs of about a million characters.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
RULES = ("first", "last", "most")


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """(tokens allocated to each section, tokens that start in it and end in a later one).

    Both arrays hold rising byte offsets. A token that crosses a boundary goes to the section of its
    `first` byte, of its `last` byte, or of `most` of its bytes (the earlier one of equals).
    """
    starts = np.r_[0, token_ends[:-1]]
    a, b = np.searchsorted(section_ends, starts, "right"), np.searchsorted(section_ends, token_ends - 1, "right")
    owner = a if rule == "first" else b.copy()
    if rule == "most":
        for t in np.flatnonzero(a < b):
            edges = np.r_[starts[t], section_ends[a[t] : b[t]], token_ends[t]]
            owner[t] = a[t] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(section_ends)), np.bincount(a[a < b], minlength=len(section_ends))


def vocabulary_path() -> str:
    """The vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_ranks(spark: SparkSession, vocabulary: str) -> Broadcast:
    """The bytes of the rank file `vocabulary`, about 1 MB, for all tasks."""
    with open(vocabulary, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def load_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, dict[bytes, int]]:
    """The encoding that a rank file describes, and the rank of each of its tokens."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), merges


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text, however long its blank runs are.

    The pattern makes one piece of a blank run up to its last character, which goes with the word that
    follows; at the end of the text the whole run is one piece. Long runs are cut out in just this way
    and encoded as the pieces they are, so the tokens stay the same."""
    tokens, at = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def with_token_counts(docs: DataFrame, vocabulary: str, out: str = "length") -> DataFrame:
    """Replace the column `text` by the number of its tokens, from one encoding of the whole text (null: 0)."""
    kept, ranks = [c for c in docs.columns if c != "text"], read_ranks(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = load_encoding(ranks.value)
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text")):
                counts = [len(encode(encoding, data[a:b].tobytes().decode("utf-8"))) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(at, len(counts)) for c in kept] + [pa.array(counts, pa.int64())], names=[*kept, out])

    return docs.mapInArrow(run, docs.select(*kept, F.lit(0).cast("long").alias(out)).schema)


def section_tokens(docs: DataFrame, vocabulary: str, rule: str = "first") -> DataFrame:
    """Count the tokens of every line of `docs(doc_id, text)`.

    The text is encoded once as a whole with the rank file `vocabulary`, so the counts of a document add
    up to its own. Sections are lines, each with its line break. Returns doc_id, section (from 0),
    n_bytes, n_tokens (tokens that cross a boundary go by `rule`, see `allocate`) and n_crossing
    (tokens that start here and end in a later section). A null or empty text has one section without
    tokens. Repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = read_ranks(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, merges = load_encoding(ranks.value)
        width = np.zeros(max(merges.values()) + 1, np.int64)
        width[list(merges.values())] = [len(token) for token in merges]
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text")):
                doc, columns = [], []
                for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                    ends = np.flatnonzero(data[a:b] == 10) + 1
                    if not len(ends) or ends[-1] < b - a:
                        ends = np.r_[ends, b - a]
                    tokens = np.cumsum(width[encode(encoding, data[a:b].tobytes().decode("utf-8"))]) if b > a else np.empty(0, np.int64)
                    counts, crossing = allocate(tokens, ends, rule) if len(tokens) else (np.zeros(1, np.int64),) * 2
                    doc.append(np.full(len(ends), at + i))
                    columns.append(np.stack([np.arange(len(ends)), np.diff(np.r_[0, ends]), counts, crossing]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(np.concatenate(doc))), *(pa.array(c) for c in np.concatenate(columns, 1))],
                                                 names=["doc_id", "section", "n_bytes", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, section long, n_bytes long, n_tokens long, n_crossing long")


def document_section_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every line of every document, with the vocabulary in TOKENIZER_DIR."""
    return section_tokens(table(spark, base, "documents"), vocabulary_path())
