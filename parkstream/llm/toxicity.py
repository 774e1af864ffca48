"""Toxicity of texts from a learned lexicon, with misspelled terms and quotation.

Lexicon terms sit in a trie. Each word runs through it as the automaton of all strings within one
edit, so `idi0t` meets `idiot` without listing any variants. Two words around a single symbol also run
through it as one, so `id!ot` does too. Every match is judged in its window of
neighbouring words: a term inside quotation marks is counted apart from one that is not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from parkstream.llm.labelled import held_out, labelled_sample
from parkstream.llm.tables import stored, table
from parkstream.llm.wordspans import BARE_GAP, WORD_GAP, Words, mix, word_slices

FOLDS, TEST_FOLD = 4, 2
# Most labelled documents of each label value that lexicon and weights are learned from.
MAX_LABELLED = 3000
# Texts count as toxic from this score on.
TOXIC_FROM = 0.3
STEM_LENGTHS = (4, 5, 6)
WINDOW_WORDS = 8
KNOWN_WORDS = 200_000
_OPENING, _CLOSING = "“«„", "”»“"
# Weights expected before any example is seen: plain terms, quoted terms, misspelled ones of either kind.
PRIOR = np.array([3.0, 0.5, 1.0, 0.0, -3.0])


@dataclass
class Node:
    children: dict[str, Node] = field(default_factory=dict)
    term: bool = False
    stem: bool = False


def build_trie(terms: dict[str, bool], inflected: frozenset[str] = frozenset()) -> Node:
    """Trie of terms; the value tells whether a term is a stem, which also matches longer words.
    `inflected` holds the whole words that stems stand for: a misspelling is one edit away from these."""
    root = Node()
    for term, stem in [*terms.items(), *((word, False) for word in inflected)]:
        node = root
        for c in term:
            node = node.children.setdefault(c, Node())
        node.term, node.stem = node.term or not stem, node.stem or stem
    return root


def match(word: str, root: Node, least_fuzzy: int = 5) -> int:
    """2 if the word is a term or starts with a stem, 1 if it is one edit away from a term of
    `least_fuzzy` or more letters, else 0.

    Bit i of `exact` or `edited` says that the trie path so far equals the word's first i letters,
    with no edit or with one.
    """
    at: dict[str, int] = {}
    for i, c in enumerate(word):
        at[c] = at.get(c, 0) | 1 << i
    whole, best = 1 << len(word), 0
    stack = [(root, 1, 2, 0)]
    while stack:
        node, exact, edited, depth = stack.pop()
        if node.stem and exact or node.term and exact & whole:
            return 2
        if node.term and depth >= least_fuzzy and edited & whole:
            best = 1
        for c, child in node.children.items():
            same = at.get(c, 0)
            next_exact = (exact & same) << 1
            # Equal letter after an edit; a letter replaced; one of the term left out; one too many.
            next_edited = (edited & same) << 1 | exact << 1 | exact | next_exact << 1
            next_edited &= (whole << 1) - 1
            if next_exact or next_edited:
                stack.append((child, next_exact, next_edited, depth + 1))
    return best


def quoted(before: str, after: str) -> bool:
    """Whether a quotation opened in `before` is closed in `after`."""
    if before.count('"') % 2 and '"' in after:
        return True
    return any(before.rfind(o) > before.rfind(c) and c in after for o, c in zip(_OPENING, _CLOSING))


def joined(words: Words) -> np.ndarray:
    """Indices of the words that a single symbol, no white space, parts from the next word of their text."""
    if len(words.starts) < 2:
        return np.empty(0, np.int64)
    first = np.zeros(len(words.starts) + 1, bool)
    first[words.first_word] = True
    return np.flatnonzero((words.starts[1:] - words.ends[:-1] == 1) & ~WORD_GAP[words.data[words.ends[:-1]]] & ~first[1:-1])


class Lexicon:
    """Counts matched terms of whole texts: plain, quoted, misspelled plain, misspelled quoted."""

    def __init__(self, terms: dict[str, bool], ordinary: frozenset[str] = frozenset(), inflected: frozenset[str] = frozenset()):
        self.terms, self.ordinary, self.inflected = terms, ordinary, inflected

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "ordinary": self.ordinary, "inflected": self.inflected}

    def prepare(self) -> None:
        self.root, self.known = build_trie(self.terms, self.inflected), {}
        # A word one edit away from a term keeps the term's first or its last two bytes, and a
        # word that starts with a stem keeps its first two.
        self.heads, self.tails = np.zeros((65536, 64), bool), np.zeros((65536, 64), bool)
        for term, stem in [*self.terms.items(), *((word, False) for word in self.inflected)]:
            raw = term.encode()
            if len(raw) < 2:
                continue
            sizes = slice(len(raw), 64) if stem else slice(max(0, len(raw) - 4), len(raw) + 5)
            self.heads[raw[0] << 8 | raw[1], sizes] = True
            if not stem:
                self.tails[raw[-2] << 8 | raw[-1], sizes] = True

    def counts(self, words: Words) -> np.ndarray:
        found = np.zeros((words.n_texts, 4), np.int64)
        low = words.data | (((words.data >= 65) & (words.data <= 90)).astype(np.uint8) << 5)
        pair = np.r_[low[:-1].astype(np.int64) << 8 | low[1:], 0] if len(low) else np.zeros(1, np.int64)
        # All words, then all pairs of words around a symbol.
        n, before = len(words.starts), joined(words)
        first_word, last_word = np.r_[np.arange(n), before], np.r_[np.arange(n), before + 1]
        starts, ends = words.starts[first_word], words.ends[last_word]
        size = np.minimum(ends - starts, 63)
        likely = np.flatnonzero((size > 1) & (self.heads[pair[starts], size] | self.tails[pair[np.maximum(ends - 2, 0)], size]))
        if not len(likely):
            return found
        hashes = words.span_hashes(starts[likely], ends[likely], lower=True)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        kinds = np.zeros(len(distinct), np.int64)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for k, (h, i) in enumerate(zip(distinct.tolist(), likely[first].tolist())):
            kind = self.known.get(h)
            if kind is None:
                word = words.data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace").lower()
                kind = match(word, self.root)
                kind = self.known[h] = 0 if kind == 1 and word in self.ordinary else kind
            kinds[k] = kind
        hits = np.flatnonzero(kinds[back])
        likely, kinds = likely[hits], kinds[back][hits]
        text_of, met = np.searchsorted(words.first_word, first_word[likely], "right") - 1, set()
        for i, j, t, kind in zip(first_word[likely].tolist(), last_word[likely].tolist(), text_of.tolist(), kinds.tolist()):
            # A pair is passed over where one of its words has matched by itself.
            if i not in met and j not in met:
                met.update((i, j) if i == j else ())
                left = words.starts[max(words.first_word[t], i - WINDOW_WORDS)]
                left = words.text_offsets[t] if i - WINDOW_WORDS <= words.first_word[t] else left
                right = words.text_offsets[t + 1] if j + WINDOW_WORDS + 1 >= words.first_word[t + 1] else words.starts[j + WINDOW_WORDS + 1]
                decode = lambda a, b: words.data[a:b].tobytes().decode("utf-8", "replace")
                found[t, (2 - kind) * 2 + quoted(decode(left, words.starts[i]), decode(words.ends[j], right))] += 1
        return found


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct (word, its neighbours) of every text."""
    for batch in batches:
        for at, words in word_slices(batch.column("text"), gap=BARE_GAP):
            h = words.hashes(lower=True)
            if not len(h):
                continue
            around = mix(np.r_[0, h[:-1]].astype(np.uint64) * np.uint64(3) + np.r_[h[1:], 0].astype(np.uint64) * np.uint64(5) + h)
            text = words.text_of_word
            first = np.unique(mix(h + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
            take = pa.array(text[first] + at)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(take), batch.column("label").take(take),
                                              pa.array([words.text(i).lower() for i in first.tolist()]), pa.array(around[first].view(np.int64))],
                                             names=["doc_id", "label", "word", "around"])


def _joined_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct pair of words around a single symbol, with the symbol."""
    for batch in batches:
        for _, words in word_slices(batch.column("text"), gap=BARE_GAP):
            at = joined(words)
            found = {words.data[a:b].tobytes().decode("utf-8", "replace").lower() for a, b in zip(words.starts[at], words.ends[at + 1])}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], names=["word"])


def learn_terms(sample: DataFrame) -> tuple[dict[str, bool], frozenset[str]]:
    """Words and word stems that toxic documents of `sample(doc_id, text, label)` use and others do not.

    A term's support is the number of documents that use it among new neighbours, so that copies of one
    document count once. A term is kept if chance would hardly bring any term to its share of toxic
    documents (Chernoff's bound times the number of terms is under 0.05) and it is less than a tenth as
    common elsewhere. A stem is kept where it gathers clearly more documents than its most common
    word. All terms that pass come to the driver; there are no more than the bounded sample has words.

    Returns the terms (True for stems) and the words that the stems stand for:
    these need the same share of toxic documents, but chance is ruled out by their stem.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    uses = sample.mapInArrow(_contexts, "doc_id long, label int, word string, around long").filter(F.length("word").between(3, 40))
    uses = uses.groupBy("label", "word", "around").agg(F.min("doc_id").alias("doc_id")).select("label", "word", "doc_id").distinct()
    forms = F.array(F.struct(F.col("word").alias("term"), F.lit(False).alias("stem")),
                    *[F.when(F.length("word") > n, F.struct(F.substring("word", 1, n).alias("term"), F.lit(True).alias("stem"))) for n in STEM_LENGTHS])
    counted = (uses.select("label", "doc_id", F.explode(F.array_compact(forms)).alias("form")).select("label", "doc_id", "form.*").distinct()
               .groupBy("term", "stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    counted = stored(counted.filter((F.col("toxic") >= 3) | (F.col("clean") >= 3)), "toxicity-terms")
    share, n = max(1, toxic) / max(2, toxic + clean), F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0)
    marked = counted.filter((F.col("toxic") >= 3) & (F.col("clean") * 10 * max(1, toxic) < F.col("toxic") * max(1, clean)))
    chosen = (marked.filter(surprise >= math.log(max(1, counted.count()) / 0.05))
              .orderBy(F.desc("toxic"), F.desc(F.length("term")), "term").collect())
    words = {r["term"]: r["toxic"] for r in chosen if not r["stem"]}
    terms: dict[str, bool] = {}
    support: dict[str, int] = {}
    for r in chosen:
        term = r["term"]
        if any(term.startswith(t) or r["stem"] and t.startswith(term) and n >= 0.8 * r["toxic"] for t, n in support.items()):
            continue
        if r["stem"]:
            common = max((n for w, n in words.items() if w.startswith(term)), default=0)
            if r["toxic"] <= 1.5 * common:
                continue
            support[term] = r["toxic"]
        terms[term] = terms.get(term, False) or r["stem"]
    if not support:
        return terms, frozenset()
    covered = reduce(or_, (F.substring("term", 1, n).isin([t for t in support if len(t) == n]) for n in STEM_LENGTHS))
    inflected = marked.filter(~F.col("stem") & covered).orderBy(F.desc("toxic"), "term").collect()
    return terms, frozenset(r["term"] for r in inflected)


def ordinary_words(sample: DataFrame, terms: dict[str, bool], inflected: frozenset[str] = frozenset()) -> frozenset[str]:
    """Words of the other documents that happen to be one edit away from a term: no misspellings."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = build_trie(terms, inflected)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w for w in batch.column("word").to_pylist() if match(w, root) == 1], pa.string())], names=["word"])

    # No more than the strings within one edit of a term can come back.
    sizes = sorted([len(t) for t, stem in terms.items() if not stem] + [len(t) for t in inflected]) or [0]
    clean = sample.filter("label = 0")
    words = (clean.mapInArrow(_contexts, "doc_id long, label int, word string, around long").select("word")
             .unionByName(clean.mapInArrow(_joined_words, "word string")).distinct())
    near_size = words.filter(F.length("word").between(sizes[0] - 1, sizes[-1] + 1))
    return frozenset(r["word"] for r in near_size.mapInArrow(near, "word string").collect())


def fit_weights(counts: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression on the kinds of terms met, drawn towards PRIOR where examples say little."""
    x, w = np.c_[counts > 0, np.ones(len(counts))].astype(float), PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + 0.5 * (w - PRIOR)
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.5 * np.eye(5), gradient)
    return w


def with_toxicity(rows: DataFrame, docs: DataFrame, labels: DataFrame, out: str, label: str = "toxic", most: int = MAX_LABELLED) -> DataFrame:
    """`rows` with the toxicity of their `text` (0 to 1) in the column `out`, by terms and weights learned from
    `docs(doc_id, text)` as `toxicity_scores` says. Rows keep their other columns, so none need to be joined back."""
    sample = stored(labelled_sample(docs, labels, label, FOLDS, TEST_FOLD, most), "toxicity-sample")
    terms, inflected = learn_terms(sample)
    lexicon = Lexicon(terms, ordinary_words(sample, terms, inflected), inflected)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon.prepare()
        for batch in batches:
            for at, words in word_slices(batch.column("text"), gap=BARE_GAP):
                found = lexicon.counts(words)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(found)), batch.column("label").slice(at, len(found)), *(pa.array(c) for c in found.T)],
                                                 names=["doc_id", "label", "plain", "quoted", "misspelled", "misspelled_quoted"])

    fields = "plain long, quoted long, misspelled long, misspelled_quoted long"
    counts = sample.mapInArrow(count, f"doc_id long, label int, {fields}").toPandas().sort_values(["doc_id", "plain"], kind="stable")
    weights = fit_weights(counts.iloc[:, 2:].to_numpy(float), counts["label"].to_numpy(float))

    names = [*rows.columns, out]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon.prepare()
        for batch in batches:
            for at, words in word_slices(batch.column("text"), gap=BARE_GAP):
                met = lexicon.counts(words) > 0
                logit = sum((met[:, i] * weights[i] for i in range(4)), np.full(len(met), weights[4]))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(met)).columns, pa.array(logit)], names=names)

    return rows.mapInArrow(score, StructType([*rows.schema, StructField(out, DoubleType())])).withColumn(out, 1 / (1 + F.exp(-F.col(out))))


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MAX_LABELLED) -> DataFrame:
    """Score every text of `docs(doc_id, text)` for the toxicity that `labels(doc_id, <label> 0/1)` marks.

    Terms and weights are learned from at most `most` labelled documents of each value, none of them
    held out (crc32 of the id as text modulo 4 is 2); a score depends on the text alone. Returns per
    row doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 on). Null and empty texts have no
    terms and get the lowest score. Without labels no terms are known.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_toxicity(rows, docs, labels, "score", label, most).select(
        "doc_id", held_out(FOLDS, TEST_FOLD).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity_scores(table(spark, base, "documents"), table(spark, base, "labels"))
