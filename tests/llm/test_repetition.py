"""Repetition measures against a plain version of their definitions."""

import random
import re

from parkstream.llm.repetition import repetition_verdicts


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest = max(longest, n if n >= 8 else 0)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), longest)


def test_measures_equal_their_definitions(spark):
    rng = random.Random(11)
    texts = ["", None, "\n\n", "é# é|", "a b\na b\na b ", "x " * 70, " ".join("abc" * 30), "one\n\none\n"]
    for _ in range(60):
        words = [rng.choice(["ab", "ñu", "c%", "d", "e\n", "f\n\n"]) for _ in range(rng.randint(1, 80))]
        if rng.random() < 0.6:
            at = rng.randrange(len(words))
            words += words[at:at + rng.randint(5, 40)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int").repartition(3)
    got = {r["doc_id"]: r for r in repetition_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == plain(text), text
        assert got[i]["base_failed"] == (plain(text)[0] < 20 or 100 * plain(text)[4] > 30 * plain(text)[0])
    assert repetition_verdicts(docs.limit(0)).collect() == []


def test_verdict_rejects_a_long_repeat_and_keeps_plain_text(spark):
    words = [f"w{i}" for i in range(1000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words + words[100:190])), (3, " ".join(words + words[100:112]))], "doc_id long, text string")
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in repetition_verdicts(docs).collect()} == {1: (False, True), 2: (False, False), 3: (False, True)}
