import os
import random
import re

import numpy as np

from parkstream.llm import token_counts
from parkstream.llm.neighbours import hilbert_keys, nearest_vectors
from parkstream.llm.token_counts import VOCABULARY, allocate, encode, load_encoding, section_tokens


def test_the_curve_visits_neighbouring_cells():
    for n, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * n), -1).reshape(-1, n)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 12)).astype(np.float32)
    x[300:700] = x[0]  # many equal vectors
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(x)]
    odd = [(9000, None), (9020, []), (9040, [0.0] * 12), (9060, [float("nan")] + [1.0] * 11), (9080, [None] + [1.0] * 11), (None, [1.0] * 12), (9100, [1.0])]
    vectors = spark.createDataFrame(rows + [(*o, 0.0) for o in odd] + [rows[20]], "vec_id long, embedding array<float>, score double")
    got = {}
    for r in nearest_vectors(vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 20)) and all(len(g) == 20 for g in got.values())
    d, hits = x.astype(float), 0
    for q, found in got.items():
        scores = np.zeros(len(d))
        for j in range(12):
            scores += d[:, j] * d[q, j]
        best = [i for i in np.lexsort((np.arange(len(d)), -scores)) if i != q][:20]
        hits += len(set(best) & {i for i, _ in found})
        assert all(abs(s - scores[i]) < 1e-9 for i, s in found)
    assert hits >= 0.9 * 20 * len(got)
    assert nearest_vectors(vectors.limit(0)).collect() == []


def test_boundary_rules():
    tokens, sections = np.array([2, 7, 9]), np.array([3, 9])
    assert allocate(tokens, sections, "first")[0].tolist() == [2, 1]
    assert allocate(tokens, sections, "last")[0].tolist() == [1, 2]
    assert allocate(tokens, sections, "most")[0].tolist() == [1, 2]
    assert allocate(tokens, sections, "first")[1].tolist() == [1, 0]


def test_section_tokens_add_up(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    rng = random.Random(1)
    texts = ["", None, "\n", "one\n\n\ntwo  \n three", "é 漢字\n<|endoftext|>", "x" * 20000] + ["".join(rng.choice("ab é\n.1") for _ in range(200)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, section int")
    for rule in ("first", "last", "most"):
        total, size = {}, {}
        for r in section_tokens(docs, os.path.join(folder, VOCABULARY), rule).collect():
            total[r["doc_id"]] = total.get(r["doc_id"], 0) + r["n_tokens"]
            size[r["doc_id"]] = size.get(r["doc_id"], 0) + r["n_bytes"]
        assert total == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
        assert size == {i: len((t or "").encode()) for i, t in enumerate(texts)}
    assert section_tokens(docs.limit(0), os.path.join(folder, VOCABULARY)).collect() == []


def test_tied_vectors_come_by_id(spark):
    rng = np.random.default_rng(3)
    one_hot = np.eye(400)
    small = rng.integers(-1, 2, (1200, 6)).astype(float)
    small = small[np.abs(small).sum(1) > 0]
    for x in (one_hot, small):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = {}
        for r in nearest_vectors(rows).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["vec_id"])
        for q, found in got.items():
            assert found == [i for i in np.lexsort((np.arange(len(x)), -(x @ x[q]))).tolist() if i != q][:20]


def test_long_blank_runs_give_the_same_tokens(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as ranks:
        encoding, _ = load_encoding(ranks.read())
    for text in (" " * 1_500_000, "a" + "\n" * 1_200_000 + "b", "x" + " \n" * 600_000):
        assert encoding.decode(encode(encoding, text)) == text
    monkeypatch.setattr(token_counts, "LONG_BLANK", re.compile(token_counts.LONG_BLANK.pattern.replace("50000", "2")))
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice([" ", " ", "\n", "\t", "\r\n", "\u3000", "\x1c", "a", "Zé", "'s", "12", "!?", "   "]) for _ in range(rng.randint(0, 25)))
        assert encode(encoding, text) == encoding.encode_ordinary(text)
