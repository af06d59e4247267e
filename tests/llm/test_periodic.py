"""Periodic runs against a search over all periods."""

import random

from poolspeed.llm.jobs import run_summary
from poolspeed.llm.periodic import find_runs, with_runs
from poolspeed.llm.shared import word_hashes


def all_runs(words):
    """Every run as start, length, period, by trying each period at each word."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period):
                runs.setdefault((start, at + period - start), period)
            at += 1
    return sorted(([*r, period] for r, period in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs_are_those_of_brute_force():
    rng, texts = random.Random(5), []
    for _ in range(600):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([0, 1, 23, 24, 60, 400]))]
        for _ in range(rng.randrange(4) if words else 0):
            start = rng.randrange(len(words))
            unit = words[start:start + rng.randint(1, max(1, (len(words) - start) // 3))]
            words[start:start + len(unit)] = unit * rng.randint(1, 5) + unit[:rng.randrange(len(unit) + 1)]
        texts.append(words)
    found = find_runs([word_hashes([w.encode() for w in words]) for words in texts])
    assert sum(map(len, found)) > 100
    for words, runs in zip(texts, found, strict=True):
        assert runs.tolist() == all_runs(words)


def test_one_period_longer_than_a_direct_transform():
    unit = [str(k).encode() for k in range(700)]
    words = [b"x", *unit * 3, *unit[:10], b"y"]
    assert [r.tolist() for r in find_runs([word_hashes(words)])] == [[[1, 2110, 700]]]


def test_texts_keep_their_first_period(docs, texts, empty):
    got = {r["doc_id"]: r for r in with_runs(docs.union(docs.where("doc_id = 48"))).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        if key != 48:
            words = (text or "").encode().split()
            assert got[key]["runs"] == [] and got[key]["strongest"] is None
            assert got[key]["collapsed"] == b" ".join(words).decode()
    assert got[48]["runs"] == [got[48]["strongest"]] == [(0, 800, 2)] and got[48]["collapsed"] == "a b"
    assert with_runs(empty).count() == 0


def test_strongest_run_has_most_periods(spark):
    text = " ".join(["a"] * 30 + ["-"] + "b c".split() * 45 + ["+"] + ["d"] * 45)
    row = run_summary(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 31, 90, 2, 45000)  # the last run has 45 periods too, but starts later
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None) and row[1]["runs_sha256"] == row[1]["collapsed_sha256"]
