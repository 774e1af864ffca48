"""Periodic runs against a plain search over all stretches and periods."""

import random
import re

import numpy as np

from parkstream.llm import periodic_runs as module
from parkstream.llm.periodic_runs import periodic_runs, runs, transform, transform_back


def plain(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            s = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > s and i + q - s >= max(6, 4 * q):
                found.setdefault((s, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def invented(rng):
    """Words with periodic stretches, some of them nested or next to each other."""
    words = []
    while len(words) < rng.randint(1, 150):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.3:
            part = part * rng.randint(4, 6) + [rng.choice("abc")]
        words += part * rng.choice([1, 1, 4, 5, 9]) + part[: rng.randint(0, len(part))]
    return words


def found_in(texts):
    first = np.r_[0, np.cumsum([len(t) for t in texts])]
    codes = np.array([ord(w) for t in texts for w in t], np.int64)
    got = [[] for _ in texts]
    for s, e, q in zip(*runs(codes, first)):
        i = int(np.searchsorted(first, s, "right")) - 1
        got[i].append((int(s - first[i]), int(e - s), int(q)))
    return got


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    texts = [list("a" * n) for n in range(40)] + [invented(rng) for _ in range(700)]
    for text, got in zip(texts, found_in(texts)):
        assert got == plain(text), "".join(text)


def test_small_parts_and_sums_that_wrap_change_nothing(monkeypatch):
    rng = random.Random(6)
    texts = [invented(rng) for _ in range(200)]
    monkeypatch.setattr(module, "AT_ONCE", 64)
    # With the prime 257 many sums are multiples of it although words differ.
    monkeypatch.setattr(module, "PRIME", 257)
    monkeypatch.setattr(module, "GENERATOR", 3)
    monkeypatch.setattr(module, "_P", np.uint64(257))
    module._roots.cache_clear()
    try:
        for text, got in zip(texts, found_in(texts)):
            assert got == plain(text), "".join(text)
    finally:
        module._roots.cache_clear()


def test_transform_round_trip():
    rows = np.random.default_rng(1).integers(0, module.PRIME, (3, 64)).astype(np.uint64)
    assert (transform_back(transform(rows)) == rows).all()


def test_texts_and_odd_rows(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "é", "no no no no no no", "a b a b a b a b", "x\ty\n" * 40 + "end", "w " * 300_000,
             " ".join(str(i) for i in range(30_000)), *("  ".join(invented(rng)) + rng.choice(["", "\n"]) for _ in range(80))]
    docs = spark.createDataFrame([(None if i % 7 == 3 else i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs string").repartition(5)
    got = periodic_runs(docs).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        if r["doc_id"] is None or len(texts[r["doc_id"]] or "") > 100_000:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        expected = plain(words)
        assert (r["n_words"], [tuple(x) for x in r["runs"]]) == (len(words), expected)
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        strongest = sorted(expected, key=lambda x: (-x[1] * 1.0 / x[2], x[0], x[2]))
        assert (r["strongest"] and tuple(r["strongest"])) == (strongest[0] if strongest else None)
    whole = next(r for r in got if r["doc_id"] == 7)
    assert [tuple(x) for x in whole["runs"]] == [(0, 300_000, 1)] and whole["collapsed"] == "w"
    assert periodic_runs(docs.limit(0)).collect() == []
