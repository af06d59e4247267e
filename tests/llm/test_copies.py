"""Near copies, repeated passages, leaks and fingerprints against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolspeed.llm import fingerprints, leakage, order, repeats
from poolspeed.llm.components import connected
from poolspeed.llm.leakage import leaks
from poolspeed.llm.near_copies import divided, linkable, near_copies, shingle_sets, sketches
from poolspeed.llm.repeats import cleaned, without_repeats
from poolspeed.llm.shared import by_span, span_of, window_hashes
from tests.llm.conftest import prose


def words(text, lower=True):
    found = (text or "").encode().split()
    return [w.lower() for w in found] if lower else found


def shingle_set(text, n=5):
    w = words(text)
    return {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


def smallest_reachable(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_of_near_copies(docs, texts, empty):
    sets = {k: shingle_set(t) for k, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = smallest_reachable(links, texts)
    for r in near_copies(docs).collect():
        key = r["doc_id"]
        assert tuple(r)[:4] == (key, len(sets[key]), root[key], root[key] == key)
    assert near_copies(empty).count() == 0


def test_crowd_of_edited_copies_is_one_group(spark):
    base = prose(9, 200).split()
    rows = [(k, " ".join(w if (j * 31 + k * 17) % 997 > 6 else f"w{k}" for j, w in enumerate(base)))
            for k in range(300)] + [(k, prose(k, 80)) for k in range(300, 330)]
    sets = [shingle_set(t) for _, t in rows]
    links = [(a, b) for b in range(len(rows)) for a in range(b)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: r["component_id"] for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == smallest_reachable(links, range(len(rows)))


def test_copies_that_link_only_to_their_original(spark):
    base = prose(8, 400).split()
    rows = [(0, " ".join(base))]
    for k in range(1, 1001):  # invented edits, different in every copy
        edited = random.Random(k).sample(range(len(base)), 12)
        rows.append((k, " ".join(f"w{k}x{j}" if j in edited else w for j, w in enumerate(base))))
    sets = [shingle_set(t) for _, t in rows]
    links = [(a, b) for b in range(len(rows)) for a in range(b)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) > 400 and all(a == 0 for a, _ in links)
    got = {r["doc_id"]: r["component_id"] for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    linked = {b for _, b in links}
    assert got == {k: 0 if k in linked else k for k in range(len(rows))}


def test_crowded_rows_that_can_link_to_none_meet_none(spark):
    base = prose(7, 150).split()

    def edited(k, n):  # invented edits, different in every copy
        at = random.Random(k).sample(range(5, 145, 5), n)
        return " ".join(f"w{k}x{j}" if j in at else w for j, w in enumerate(base))

    rows = [(k, edited(k, 2 if k < 20 else 9)) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    nodes = sketches(docs, 5).selectExpr("doc_id AS id", "signature", "doc_id AS component")
    nodes = linkable(nodes, shingle_sets(docs, nodes.select("id"), 5), 75)
    assert {r["id"] for r in nodes.filter("able = 1").collect()} == set(range(20))
    met = {r["id"] for r in divided(nodes, range(32)).select("id").distinct().collect()}
    assert met == set(range(20))


def test_rows_without_or_with_equal_ids(spark):
    text = prose(1, 50)
    got = near_copies(spark.createDataFrame(
        [(None, text), (5, text), (5, text), (8, text)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (8, 5, False)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select((F.col("id") * 7 % 211).alias("u"), ((F.col("id") + 1) * 7 % 211).alias("v"))
    links = [tuple(r) for r in chain.collect()]
    root = smallest_reachable(links, {x for link in links for x in link})
    assert {r["node"]: r["root"] for r in connected(chain).collect()} == {k: v for k, v in root.items() if k != v}


def kept_words(texts, width):
    each = {k: words(t, lower=False) for k, t in texts.items()}
    n = Counter(tuple(w[k:k + width]) for w in each.values() for k in range(len(w) - width + 1))
    for key, w in each.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if n[tuple(w[k:k + width])] > 1:
                gone.update(range(k, k + width))
        yield key, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()


def test_repeated_passages_go(docs, texts, empty):
    got = {r["doc_id"]: r for r in without_repeats(docs, width=35).collect()}
    for key, n, gone, kept in kept_words(texts, 35):
        assert (got[key]["n_words"], got[key]["n_removed"], got[key]["kept"]) == (n, gone, kept)
    assert got[30]["n_removed"] == 60 and without_repeats(empty, width=35).count() == 0


@pytest.mark.parametrize("spans", [1, 7, 1000, 2**31 - 1])
def test_hashes_are_sent_in_no_more_parts_than_there_are(spans):
    values = np.unique(np.random.default_rng(spans).integers(0, 2**64, 500, np.uint64, endpoint=False))
    own, parts = by_span(values, spans)
    assert len(own) == len(parts) <= min(spans, len(values)) and all(map(len, parts))
    assert (np.concatenate(parts) == values).all() and (np.repeat(own, [*map(len, parts)]) == span_of(values, spans)).all()
    assert (np.diff(own) > 0).all() and 0 <= own[0] and own[-1] < spans
    assert by_span(values[:0], spans)[1] == []


def test_many_small_blocks_remove_the_same_passages(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5_000)
    got = {r["doc_id"]: r["kept"] for r in without_repeats(docs, width=35).collect()}
    assert got == {key: kept for key, _, _, kept in kept_words(texts, 35)}


def test_cleaned_keeps_columns_and_untouched_texts(docs, texts):
    out = cleaned(docs, width=35)
    assert out.columns == docs.columns
    got = {r["doc_id"]: r for r in out.collect()}
    assert all(r["kept"] == "mine" for r in got.values())
    for key, _, gone, kept in kept_words(texts, 35):
        assert got[key]["text"] == (kept if gone else texts[key])


def test_benchmark_items_are_found_and_others_not(spark, docs, texts, empty):
    long = texts[15].split()
    items = [(1, " ".join(long[40:75])), (2, texts[9].upper()), (3, prose(77, 30)), (4, None), (5, ""),
             (6, " ".join(long[10:30] + ["changed"] + long[31:60])), (7, " ".join(texts[19].split()[:16])),
             (1, " ".join(long[40:75]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in leaks(docs, table).collect()}
    assert set(got) == {(15, 1), (9, 2), (15, 6), (19, 7)}
    assert (got[15, 1]["first_word"], got[15, 1]["n_words"], got[15, 1]["similarity"]) == (40, 35, 1.0)
    assert 0.75 <= got[15, 6]["similarity"] < 1
    assert leaks(empty, table).count() == leaks(docs, table.limit(0)).count() == 0


def test_each_pass_is_stored_before_the_next_index(spark, docs, texts, monkeypatch):
    steps, index, store = [], leakage.Index, leakage.stored
    monkeypatch.setattr(leakage, "ITEMS", 2)
    monkeypatch.setattr(leakage, "Index", lambda *a: steps.append("index") or index(*a))
    monkeypatch.setattr(leakage, "stored", lambda *a: steps.append("stored") or store(*a))
    table = spark.createDataFrame([(k, texts[k]) for k in range(5, 11)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks(docs, table).collect()} == {(k, k) for k in range(5, 11)}
    assert steps == ["index", "stored"] * 3


@pytest.mark.parametrize("n", [90, 130, 300, 1000])
def test_long_items_changed_at_both_ends_are_found(spark, n):
    changed = n * 6 // 100
    items, rows = [], []
    for k in range(40):  # invented items, and documents that hold their middle
        words = prose(500 + k, n).split()
        items.append((k, " ".join(words)))
        rows.append((k, " ".join([prose(600 + k, 50 + changed), *words[changed:n - changed], prose(700 + k, 90)])))
    got = leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(k, k) for k in range(40)}


@pytest.mark.parametrize(("n", "changed"), [(45, 1), (60, 3), (80, 6), (120, 12), (200, 23), (300, 36), (1000, 130)])
@pytest.mark.parametrize("place", [0.0, 0.5, 0.8])
def test_nine_in_ten_items_with_a_changed_run_are_found(n, changed, place):
    """Invented items near the limit: the index must offer a window that the exact check accepts."""
    rng = random.Random(n)
    draw = lambda k: [f"w{rng.randrange(3000)}" for _ in range(k)]
    items = [draw(n) for _ in range(40)]
    index = leakage.Index([(k, " ".join(x)) for k, x in enumerate(items)], 5)
    at, found = int(place * (n - changed)), 0
    for k, item in enumerate(items):
        copy = item[:at] + draw(changed) + item[at + changed:]
        a, b = shingle_set(" ".join(item)), shingle_set(" ".join(copy))
        assert len(a & b) >= 0.75 * len(a | b)
        hashes, weights = leakage._words(" ".join(draw(100) + copy + draw(100)))
        found += any(i == k and leakage.similarity(index.items[k], window_hashes(hashes[start - before:start - before + n], 5)) >= 0.75
                     for start, before, i in index.candidates(leakage.Votes(hashes, weights), len(hashes)) if start >= before)
    assert found >= 0.9 * len(items)


def test_fingerprints_follow_weighted_similarity(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(order, "STRETCH_BYTES", 20_000)  # several stretches
    rows = sorted(fingerprints.fingerprinted(docs).collect())
    keys = list(texts)
    errors = []
    for r, key, after in zip(rows, keys, keys[1:] + keys[:1], strict=True):
        text, following = texts[key] or "", texts[after] or ""
        n = len(text) // 4
        edited = text[:len(text) - n] + following[:n]
        assert (r["doc_id"], r["n_chars"]) == (key, len(text))
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = Counter(words(text, False)), Counter(words(edited, False))
        if a and b:
            errors.append(r["near_edited"] - sum((a & b).values()) / sum((a | b).values()))
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert prints[20] == prints[21] != prints[22]
    assert abs(sum(errors) / len(errors)) < 0.05 and max(map(abs, errors)) < 0.3
    assert fingerprints.fingerprinted(empty).count() == 0


@pytest.mark.parametrize("n", [1, 2])
def test_few_documents_follow_each_other(spark, n):
    docs = spark.createDataFrame([(k, f"aaaa bbbb {k}") for k in range(n)], "doc_id long, text string")
    assert [r["n_chars"] for r in fingerprints.fingerprinted(docs).collect()] == [11] * n
