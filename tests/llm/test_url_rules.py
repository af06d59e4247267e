"""Verdicts on web addresses: by hand, against trying every rule, and against SQL."""

import os
import random

import pytest

from poolspeed.llm.jobs import PAGE_VERDICTS_SQL, page_verdicts
from poolspeed.llm.url_rules import Rule, judged, longest_match, trie
from tests.frames import assert_same, duck


def test_longest_rule_decides(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/"), Rule("allow", "a.org", "/x/1"),
             Rule("allow", "b.org", "/"), Rule("block", "b.org", "/")]
    cases = {
        "http://A.org/X/1": ("a.org", "/X/1", "org/", "allow"), "http://s.a.org/x/": ("s.a.org", "/x/", "a.org/x/", "block"),
        "http://a.org/x/12?q=/x/": ("a.org", "/x/12", "a.org/x/1", "allow"), "http://a.org/x": ("a.org", "/x", "org/", "allow"),
        "http://aa.org/x/#a": ("aa.org", "/x/", "org/", "allow"), "https://b.org/": ("b.org", "/", "b.org/", "block"),
        "http://a.org?x": ("a.org", "", None, "block"), "u://v.net/w://x.org/": ("v.net", "/w://x.org/", None, "block"),
        "a.org/x/": ("", "", None, "block"), "": ("", "", None, "block"), None: ("", "", None, "block"),
        "http://\u0130.org/\n": ("\u0130.org", "/\n", "org/", "allow"), "x://" + "a/" * 20000: ("a", "/" + "a/" * 19999, None, "block")}
    pages = spark.createDataFrame([(u, "mine", k) for k, u in enumerate([*cases, "http://a.org/x"])],
                                  "url string, host string, found long")
    got = judged(pages, rules, otherwise="block")
    assert got.columns == ["url", "found", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert tuple(r)[2:] == cases[r["url"]]
    assert judged(pages.limit(0), rules).count() == 0


def test_same_as_trying_every_rule():
    rng = random.Random(4)
    hosts = ["", "a", "b.a", "a.a", "a.b.a", "b"]
    paths = ["", "/", "/a", "/a/", "/ab", "/a/b", "/a/b/", "/ab/a", "//"]
    for _ in range(200):
        rules = {(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(6)}
        root = trie([Rule(v, *k) for k, v in rules.items()])
        for host in hosts[1:]:
            for path in paths:
                fits = [(h.count(".") if h else -1, len(p), h + p, v) for (h, p), v in rules.items()
                        if (not h or ("." + host).endswith("." + h)) and path.startswith(p)]
                assert longest_match(root, host, path) == (max(fits)[2:] if fits else None)


def test_rules_must_allow_or_block():
    with pytest.raises(ValueError):
        trie([Rule("deny", "a.org", "/")])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_verdicts_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(page_verdicts(spark, root), duck(root, PAGE_VERDICTS_SQL))
