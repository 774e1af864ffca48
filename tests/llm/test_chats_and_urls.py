import itertools
import random

from pyspark.sql import functions as F

from parkstream.llm.chats import maximal_chats
from parkstream.llm.url_rules import host_of, path_of, url_tokens, url_verdicts


def test_only_maximal_conversations_stay(spark):
    # Invented chat turns: 2 and 3 are snapshots of 1, 4 equals 1, 5 differs in its last turn.
    hello = [("user", "hello"), ("assistant", "hi"), ("user", "bye")]
    chats = {1: hello, 2: hello[:2], 3: hello[:1], 4: hello, 5: [*hello[:2], ("user", None)], 6: [("user", "")], 7: [(None, "hello")]}
    rows = [(c, t, role, text, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(4)
    got = maximal_chats(turns).orderBy("conv_id", "position").collect()
    assert [(r["conv_id"], r["position"]) for r in got] == [(1, 0), (1, 1), (1, 2), (5, 0), (5, 1), (5, 2), (6, 0), (7, 0)]
    assert got[0]["rendered"] == "<|user|>\nhello\n<|end|>\n" and got[-1]["rendered"].startswith("<|unknown|>")
    assert maximal_chats(turns.limit(0)).collect() == []


def test_rules_win_and_mined_combinations_decide_the_rest(spark):
    urls = {
        1: ("http://A.Example.ORG/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("http://example.org/en/12?x#y", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        4: ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        5: ("x://b.com/de/?q=http://c.org/", "b.com", "/de/", "com/de/", "block"),
        6: (None, "", "", None, "allow"), 7: ("no scheme", "", "", None, "allow"), 8: ("http://x.org", "x.org", "", None, None),
        9: ("http://shop.net/de/casino", "shop.net", "/de/casino", None, "block"),
        10: ("http://shop.net/fr/news", "shop.net", "/fr/news", None, "allow"),
    }
    rows = [(i, u[0], "x") for i, u in urls.items()]
    rows += [(100 + i, f"http://s{i}.com/de/casino", "x") for i in range(30)] + [(200 + i, f"http://s{i}.com/fr/news", "x") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in url_verdicts(pages).collect()}
    assert len(got) == len(rows)
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert verdict is None or got[i]["verdict"] == verdict, i
    assert url_verdicts(pages.limit(0)).collect() == []


def test_verdicts_equal_a_search_through_all_combinations(spark):
    rng = random.Random(5)
    # Made-up urls: two fixed rules label them, the net ones are open.
    hosts = ["a.org", "b.org", "c.com/de", "d.com/de", "e.net"]
    urls = [f"http://{rng.choice(hosts)}/" + "/".join(rng.sample(["p", "q", "r", "s", "t"], rng.randint(0, 4))) for _ in range(250)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_verdicts(pages, min_support=0.03, min_confidence=0.55).collect()}
    tokens = {r[0]: frozenset(r[1]) for r in pages.select("page_id", url_tokens(F.col("url"), host_of(F.col("url")), path_of(F.col("url")))).collect()}
    labelled = [(tokens[i], r["verdict"]) for i, r in got.items() if r["rule"]]
    followed = 0
    for i, r in got.items():
        if r["rule"]:
            continue
        found = []
        for size in range(1, len(tokens[i]) + 1):
            for needs in itertools.combinations(sorted(tokens[i]), size):
                says = [v for held, v in labelled if held.issuperset(needs)]
                for verdict in set(says):
                    n = says.count(verdict)
                    if n / len(labelled) >= 0.03 and n / len(says) >= 0.55:
                        found.append((n / len(says), n, verdict))
        best = {v for c, n, v in found if (c, n) == max(found)[:2]} or {"allow"}
        followed += best == {"block"}
        assert r["verdict"] in best, (urls[i], best)
    assert followed


def test_common_long_paths_are_judged(spark):
    # Made-up urls: one path of 30 parts under both verdicts, and one of 30 parts under `block` only, of which each url lacks another part.
    shared, own = ["/".join(f"{c}{i}x" for i in range(30)) for c in "ab"]
    lacking = [own.replace(f"b{i}x", "none") for i in range(30)]
    urls = [f"http://s{i}.{end}/{shared}" for i in range(20) for end in ("org", "com/de")] + [f"http://s.com/de/{path}" for path in lacking]
    urls += [f"http://shop.net/{own}", f"http://shop.net/{lacking[3]}"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_verdicts(pages).collect()}
    assert len(got) == len(urls) and got[len(urls) - 1] == got[len(urls) - 2] == "block"
