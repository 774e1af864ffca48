"""Groups of equal texts against a plain dictionary of texts, and the filters as exact round trips."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from parkstream.llm import exact_copies
from parkstream.llm.exact_copies import equal_texts, pack_filter, unpack_filter


def plain(rows):
    groups = defaultdict(list)
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for i, (doc_id, text) in enumerate(rows):
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id or 0, i))
    out = []
    for i, (doc_id, text) in enumerate(rows):
        group = groups[bare(text)]
        best = min(group)
        out.append((doc_id, None if best[1] else best[2], len(group), best[3] == i, hashlib.sha256(bare(text).encode()).hexdigest()))
    return out


def test_groups_equal_a_dictionary_of_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BLOCK_PRINTS", 16)
    rng = random.Random(3)
    texts = [None, "", " \n\t\x0b", "a b", "ab", "a b", "a  b", "é x", "éx ", "x" * 300_000, "x" * 299_999 + " x", "A b"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts += ["one text that a third of all rows hold"] * 150
    rows = [(None if rng.random() < 0.05 else i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "doc_id long, text string, row int, size string").coalesce(1)
    got = [tuple(r) for r in equal_texts(docs).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[4], r[3])
    assert sorted(got, key=key) == sorted(plain(rows), key=key)


def test_repeated_rows_keep_one_and_an_empty_table_gives_none(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (1, "same ")], "doc_id long, text string")
    assert sorted(r["kept"] for r in equal_texts(docs).collect()) == [False, False, True]
    assert equal_texts(docs.limit(0)).collect() == []


@pytest.mark.parametrize("block_bits,block", [(0, 0), (5, 19), (40, 12345)])
@pytest.mark.parametrize("size", [1, 2, 1000])
def test_filters_lose_nothing(block_bits, block, size):
    rng = np.random.default_rng(size)
    low = rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) >> np.uint64(block_bits)
    prints = np.unique(low | np.uint64(block << (64 - block_bits) if block_bits else 0))
    counts = rng.integers(1, 4, len(prints))
    back = unpack_filter(block, block_bits, *pack_filter(prints, counts, block_bits))
    assert (back[0] == prints).all() and (back[1] == counts).all()
