import itertools
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parkstream.llm.mixing import capped_targets, draw_mix, mix_documents, mix_sources, route
from parkstream.llm.packing import bucket_bounds, pack, pack_texts


def test_targets_are_shared_by_weight_up_to_twice_the_size():
    got = capped_targets({"a": 10, "b": 100, None: 50, "c": 40})
    assert got["a"] == 20 and sum(got.values()) == pytest.approx(300)
    assert got["b"] / 1 == pytest.approx(got[None] / 3) or got[None] == 100
    assert all(got[s] <= 2 * n for s, n in {"a": 10, "b": 100, None: 50, "c": 40}.items())
    assert capped_targets({"a": 0}) == {"a": 0.0} and capped_targets({}) == {}


def test_route_finds_the_least_repetition():
    # 10 words only in a, 10 in both, 10 only in b; a wants 20, b wants 14: 30 are fresh, 4 repeated.
    flows = route([10, 10, 10], [[0], [0, 1], [1]], [20, 14])
    assert sum(f.get(0, 0) for f in flows) == 20 and sum(f.get(1, 0) for f in flows) == 14
    assert sum(max(0, sum(f.values()) - 10) for f in flows) == 4
    assert route([5], [[0]], [100]) == [{0: 10}] and route([], [], [3]) == []


def test_overlapping_sources_reach_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 40), rng.choice([["a"], ["a", "b"], ["b", "a"], ["b"], [None], None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    total = sum(n for _, n, s in rows if s)
    got = mix_sources(docs, {"a": total * 0.6, "b": total * 0.5, None: 10.0}).collect()
    assert len(got) == len(rows)
    assert sum(r["taken"] for r in got) == pytest.approx(total * 1.1 + 10, abs=200)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    assert all(r["taken"] == 0 for r in got if not r["sources"])


def test_document_mix(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["s1", "s1", "s1", "s2", "s3", None]), "x") for i in range(2000)]
    rows += [(5000, None, "s2", "x"), (None, "a b", "s2", "x"), (7, rows[7][1], rows[7][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pattern string")
    first, again = mix_documents(docs).collect(), mix_documents(docs.repartition(7)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == len(rows)
    taken = defaultdict(int)
    for r in first:
        taken[r["target"], r["source_size"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(n - target) <= 30 and target <= 2 * size for (target, size), n in taken.items())
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns
    assert drawn.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == pytest.approx(sum(taken.values()), abs=60)
    assert mix_documents(docs.limit(0)).collect() == [] and draw_mix(docs.limit(0)).collect() == []


def test_bounds_are_optimal():
    rng = random.Random(1)
    for _ in range(60):
        histogram = [(length, rng.randint(1, 9)) for length in sorted(rng.sample(range(1, 60), rng.randint(1, 8)))]
        k = rng.randint(1, 5)
        lengths = [length for length, _ in histogram]
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= length) for length, n in histogram)
        best = min(cost({*inner, lengths[-1]}) for r in range(min(k, len(lengths))) for inner in itertools.combinations(lengths, r))
        got = bucket_bounds(histogram, k)
        assert cost(got) == best and len(got) <= k
    assert bucket_bounds([]) == []


def test_batches_are_full_and_within_budget(spark):
    rng = random.Random(2)
    rows = [(i, int(rng.paretovariate(0.7) * 10)) for i in range(4000)] + [(None, None), (1, 10), (1, 10), (9999, 10**7)]
    got = pack(spark.createDataFrame(rows, "doc_id long, length long"), buckets=6, batch_tokens=4096).collect()
    assert len(got) == len(rows)
    batches = defaultdict(list)
    for r in got:
        assert r["length"] <= r["padded_length"]
        batches[r["bucket"], r["batch"]].append(r)
    last = {b: max(n for k, n in batches if k == b) for b, _ in batches}
    for (bucket, n), members in batches.items():
        room = max(1, 4096 // members[0]["padded_length"])
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
        assert len(members) == room or n == last[bucket] and len(members) < room
    texts = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    assert {r["doc_id"]: r["length"] for r in pack_texts(texts).collect()} == {1: 2, 2: 0, 3: 0}
    assert pack_texts(texts.limit(0)).collect() == []


def test_texts_are_packed_by_their_tokens(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcé漢.1 ") for _ in range(rng.randint(1, 400))) for _ in range(300)] + ["q7" * 3000]
    tokens = {i: len(whole.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    batches = defaultdict(int)
    for r in pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), buckets=4, batch_tokens=8192).collect():
        assert r["length"] == tokens[r["doc_id"]] <= r["padded_length"]
        batches[r["bucket"], r["batch"]] += r["padded_length"]
    assert max(batches.values()) <= 8192
