"""Held-out accuracy on small invented corpora, and odd rows."""

import random

from parkstream.llm.quality import quality_scores
from parkstream.llm.toxicity import build_trie, match, quoted, toxicity_scores


def test_match_allows_one_edit():
    trie = build_trie({"idiot": False, "lowei": True, "scum": False})
    edits = {"idiot": 2, "idi0t": 1, "idiott": 1, "diot": 1, "idoit": 0, "idiots": 1, "loweibar": 2, "lowe": 0, "scum": 2, "scam": 0, "": 0, "id": 0}
    assert {w: match(w, trie) for w in edits} == edits
    assert quoted('he said "you ', ' there" and') and not quoted('"a" b ', ' c "d"x') and quoted("“so ", " it”")


def corpus(rng, n=900):
    """Invented texts: toxic ones hold an insult, low-quality ones symbols after every word."""
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    vocabulary = [word() for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        words, toxic, good = [rng.choice(vocabulary) for _ in range(rng.randint(5, 400))], int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Nitwit,", "dunderhead", "nitwit"])
        if not good:
            words = [w + "%%%" for w in words]
        docs.append((i, " ".join(words), "x"))
        labels.append((i, good, toxic))
    return docs, labels


def test_classifiers_on_held_out_documents(spark):
    docs, labels = corpus(random.Random(8))
    extra = [(5000, None, "x"), (5001, "", "x"), (None, "plain words", "x"), docs[3]]
    frame = spark.createDataFrame(docs + extra, "doc_id long, text string, score string").repartition(3)
    marks = spark.createDataFrame([*labels, (5000, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for scores, column in ((quality_scores, 1), (toxicity_scores, 2)):
        truth = {r[0]: r[column] for r in labels}
        got = scores(frame, marks).collect()
        assert len(got) == len(docs) + 4 and all(0 <= r["score"] <= 1 for r in got)
        tested = [r for r in got if r["held_out"] and r["doc_id"] in truth]
        assert len(tested) > 150
        assert sum(r["predicted"] == truth[r["doc_id"]] for r in tested) >= 0.97 * len(tested)
        assert scores(frame.limit(0), marks).collect() == []
        assert len(scores(frame, marks.limit(0)).collect()) == len(got)


def test_misspelled_inflections_and_inner_symbols(spark):
    # Invented texts: the insult comes in three forms, so that its stem is learned; misspellings are made up for the test.
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    text = lambda *more: " ".join([rng.choice(vocabulary) for _ in range(30)] + list(more) + [rng.choice(vocabulary) for _ in range(30)])
    forms = ["nitwit", "nitwits", "nitwitted"]
    misspelled = lambda word, at: word[:at] + rng.choice("0123456789!$*") + word[at + 1:]
    insult = lambda i: misspelled(forms[i % 3], rng.randint(1, 3)) if i % 4 == 0 else forms[i % 3]
    rows = [(i, text(insult(i // 3)) if i % 3 == 0 else text("well-known")) for i in range(900)]
    tried = {"n1twit": 1, "nit!wit": 1, "ni*wit": 1, "(so/n!twits),": 1, "nitwitty": 1, "nit wit": 0, "well-known": 0, "n1t-w1t": 0}
    docs = spark.createDataFrame(rows + [(10000 + k, text(w)) for k, w in enumerate(tried)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity_scores(docs, marks).collect()}
    assert {w: found[10000 + k] for k, w in enumerate(tried)} == tried
