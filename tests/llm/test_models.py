"""Language identification, document scores and sharding."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolspeed.llm import scoring
from poolspeed.llm.language import fit, identified, train
from poolspeed.llm.lattice import Lattice, vocabulary
from poolspeed.llm.scoring import scored
from poolspeed.llm.sharding import read_slot_map, save_slot_map, shard, slot_map
from tests.llm.conftest import prose


def test_held_out_languages_are_told_apart(spark, docs, empty):
    marks = {"aa": "", "bb": "q", "cc": "ü", "dd": "zh"}
    rows = [(k, prose(k, 12 + k % 30).replace("a", f"a{mark}"), lang)
            for k in range(400) for lang, mark in [list(marks.items())[k % 4]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(table.where("doc_id % 5 <> 0"), sample=200)
    got = {r["doc_id"]: r for r in identified(table.where("doc_id % 5 = 0"), model).collect()}
    assert sum(got[k]["lang_pred"] == lang for k, _, lang in rows if k % 5 == 0) >= 0.95 * len(got)
    odd = {r["doc_id"]: r for r in identified(docs, model).collect()}
    assert [odd[k]["lang_pred"] for k in (40, 41, 42)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in odd.values()) and identified(empty, model).count() == 0
    nothing = fit(empty)
    assert {r["lang_pred"] for r in identified(docs, nothing).collect()} == {"und"}


PIECES = ["▁a", "a", "b", "▁", "ab", "▁ab", "ba"]


def segmentations(text, weights):
    """(log probability, pieces) of every way to write ``text``."""
    if not text:
        return [(0.0, ())]
    out = [(weights[k] + rest, (k, *more)) for k, p in enumerate(PIECES) if text.startswith(p)
           for rest, more in segmentations(text[len(p):], weights)]
    if text[0] not in PIECES:
        n = len(text[0].encode())
        out += [(n * (weights[len(PIECES)] - math.log(256)) + rest, (len(PIECES),) * n + more)
                for rest, more in segmentations(text[1:], weights)]
    return out


def test_numbers_are_no_letters(spark):
    rows = spark.createDataFrame([(1, "\u00b2 \u00bd \u2167 12_3"), (2, "\u00b2 \u00bd a")], "doc_id long, text string")
    model = train(["a b c", "x y z"], ["aa", "bb"])
    assert {r["doc_id"]: r["lang_pred"] == "und" for r in identified(rows, model).collect()} == {1: True, 2: False}


def test_lattice_sums_over_all_segmentations():
    weights = np.log(np.arange(1, 10) / 45)
    words, counts = ["abab", "b", "aé", "x", "baba"], np.array([1, 2, 3, 1, 5.0])
    lattice, used = Lattice(PIECES, weights), np.zeros(9)
    for word, n, score in zip(words, counts, lattice.scores(words), strict=True):
        ways = segmentations("▁" + word, weights)
        total = math.fsum(math.exp(p) for p, _ in ways)
        assert score == pytest.approx(math.log(total))
        for p, pieces in ways:
            np.add.at(used, list(pieces), n * math.exp(p) / total)
    assert lattice.expected(words, counts) == pytest.approx(used)


def test_scores(docs, texts, empty):
    pieces = vocabulary("piece_bpe_32k.model")
    got = {r["doc_id"]: r for r in scored(docs, F.col("doc_id") % 3 != 0, *pieces).collect()}
    words = {k: [w.lower() for w in (t or "").encode().split()] for k, t in texts.items()}
    known, ends = Counter(w for k, ws in words.items() if k % 3 for w in ws), sum(k % 3 != 0 for k in words)
    n, distinct = sum(known.values()) + ends, len(known) + 1
    smooth = lambda c: math.log10((c + 0.1) / (n + 0.1 * (distinct + 1)))
    for key, own in words.items():
        r = got[key]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own) + 1, sum(w in known for w in own) + 1, n)
        assert r["base_score"] == pytest.approx(sum(smooth(known[w]) for w in own) + smooth(ends))
        assert -math.inf < r["score"] < 0
    assert scored(empty, F.lit(True), *pieces).count() == 0
    untrained = scored(docs.where("doc_id < 5"), F.lit(False), *pieces).collect()
    assert len(untrained) == 5 and all(math.isfinite(r["score"]) and r["n_known"] == 0 for r in untrained)


def test_scores_do_not_depend_on_blocks(docs, monkeypatch):
    """Wordless texts fill some of the small blocks alone."""
    pieces = vocabulary("piece_bpe_32k.model")
    whole = sorted(scored(docs, F.col("doc_id") % 3 != 0, *pieces).collect())
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 5_000)
    parts = sorted(scored(docs, F.col("doc_id") % 3 != 0, *pieces).collect())
    assert [tuple(r) for r in parts] == [pytest.approx(tuple(r)) for r in whole]


def test_shards_have_equal_bytes_and_gapless_places(docs, texts, empty):
    rows = shard(docs.where("doc_id < 46"), 4).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len((t or "").encode()) + 1 for k, t in texts.items() if k < 46}
    loads, places = Counter(), defaultdict(list)
    for r in rows:
        loads[r["shard"]] += r["size"]
        places[r["shard"]].append(r["place"])
    assert max(loads.values()) - min(loads.values()) < 0.05 * sum(loads.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shard(empty, 4).count() == 0


def test_rebalancing_edits_few_slots_and_keeps_versions(spark, tmp_path):
    sizes = spark.range(200).select(F.col("id").cast("int").alias("slot"), (F.col("id") * 37 % 101 + 5).alias("bytes"))
    old = save_slot_map(slot_map(sizes, 4), str(tmp_path), 1)
    new = save_slot_map(slot_map(sizes, 5, old), str(tmp_path), 2)
    moved = old.alias("a").join(new.alias("b"), "slot").where("a.shard <> b.shard")
    share = sizes.join(moved, "slot").agg(F.sum("bytes")).first()[0] / sizes.agg(F.sum("bytes")).first()[0]
    loads = [r["sum(bytes)"] for r in new.join(sizes, "slot").groupBy("shard").sum("bytes").collect()]
    assert share < 0.25 and len(loads) == 5 and max(loads) - min(loads) < 0.05 * sum(loads)
    assert read_slot_map(spark, str(tmp_path), 1).where("shard = 4").count() == 0
