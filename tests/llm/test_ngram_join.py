"""N-gram groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from parkstream.llm import ngram_join
from parkstream.llm.components import components
from parkstream.llm.ngram_join import ngram_components


def shingles(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute(rows, percent=90):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def made_up_rows():
    """Invented texts: a large group of near copies, chains of edits, shared passages, odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(60))
    texts = []
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    chain = list(base[:90])
    for _ in range(30):
        chain[rng.randrange(90)] = word()
        texts.append(" ".join(chain))
    texts += [passage + " " + " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [" ".join(word() for _ in range(rng.randint(3, 30))) for _ in range(40)]
    texts += ["", None, " \n\t", "one", "ONE", "one two", "two one", "é É", "é é", "a b c d", texts[0].upper(), texts[0]]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, node string, parity int").repartition(5)
    assert sorted(map(tuple, ngram_components(docs).collect())) == brute(rows)


def test_a_shared_passage_is_multiplied_once(spark, monkeypatch):
    """Invented texts in pairs that share a fifth of their words: too little for a link."""
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    rows = [(2 * p + i, " ".join(words(f"p{p}x", 20) + words(f"p{p}t{i}x", 80))) for p in range(4) for i in range(2)]
    kept, stored = {}, ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, label: kept.setdefault(label, stored(df, label)) if label == "shingle-columns" else stored(df, label))
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=60)
    assert sorted(map(tuple, found.collect())) == brute(rows, percent=60)
    columns = {}
    for r in kept["shingle-columns"].collect():
        columns.setdefault(r.gram, set()).add(r.node)
    assert columns and len({frozenset(c) for c in columns.values()}) == len(columns)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (9, None)], "doc_id long, text string")
    got = sorted(map(tuple, ngram_components(docs).collect()), key=str)
    assert got == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (9, 0, 9)], key=str)
    assert ngram_components(docs.limit(0)).collect() == []


def test_near_copy_without_an_id(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (5, " ".join(words[1:])), (8, " ".join(words[2:])), (None, " ".join(words[:-1]))]
    got = sorted(map(tuple, ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(None, 98, None), (5, 97, 5), (8, 96, 5), (None, 97, None)], key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_random_links(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 140)]
    least = {n: n for link in links for n in link}
    for _ in range(60):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: least[n] for n in linked}
