"""Phrase scores against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from parkstream.llm import phrases
from parkstream.llm.phrases import collocations, count_pairs


def plain(rows, longest, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        rows, candidates = [], [p for p, a in f.items() if len(p) > 1 and a >= least]
        covered = {q[i:i + size] for q in candidates for size in range(2, len(q)) for i in range(len(q) - size + 1) if 100 * f[q] >= 50 * f[q[i:i + size]]}
        for p in set(candidates) - covered:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], start=1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "PAIRS_AT_ONCE", 500)
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "new", "york", "été", "É", "x-1", *(f"w{i}" for i in range(20))]
    rows = [(None, None), ("en", ""), ("und", "a a a a a a a a a a a a a"), (None, "a a a"), ("de", " \n.. "), ("en", "new york city " * 30)]
    for _ in range(400):
        words = [rng.choice(vocabulary[: rng.randint(2, 28)]) + rng.choice(["", "", "", "", ",", ".", "\n", "\t"]) for _ in range(rng.randint(0, 30))]
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(words)))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    got = sorted(tuple(r) for r in collocations(docs, longest=longest, top=60).collect())
    assert got == plain(rows, longest, 10, 60)
    assert len(got) > 60
    assert collocations(docs.limit(0)).collect() == []


def test_tiles_count_every_pair_once():
    rng = np.random.default_rng(4)
    symbols = rng.integers(0, 2**63, 9000).astype(np.uint64)
    ranked = symbols[:3000]
    heads, tails = (symbols[np.minimum(rng.geometric(0.002, 600_000), 8999)] for _ in range(2))
    got = dict(((int(a), int(b)), int(n)) for a, b, n in zip(*count_pairs(heads, tails, ranked)))
    assert got == Counter(zip(heads.tolist(), tails.tolist()))
