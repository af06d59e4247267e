"""Hard negatives against a plain ranking of all scores."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from poolspeed.llm.hard_negatives import best_rows, hard_negatives, packed_scores

SCHEMA = "label int, vec_id long, embedding array<double>, score string"


def ranked(rows, anchor, positives=5, negatives=10):
    """The expected rows of one anchor, by sorting all others."""
    def steps(v):
        return [math.floor(256 * x) for x in v]

    scores = {k: sum(a * b for a, b in zip(steps(rows[anchor][1]), steps(v))) for k, (_, v) in rows.items()}
    order = sorted((k for k in rows if k != anchor), key=lambda k: (-scores[k], k))
    own = rows[anchor][0]
    for p in [k for k in order if rows[k][0] == own][:positives]:
        fits = [k for k in order if rows[k][0] != own and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
        for rank, k in enumerate(fits[:negatives], 1):
            yield anchor, p, rank, k, scores[p], scores[k]


def test_same_as_sorting_all_scores(spark):
    rng = random.Random(2)
    rows = {k: (rng.randrange(3), [rng.gauss(0.1, 0.3) for _ in range(6)]) for k in range(300)}
    rows |= {k: (k % 2, [0.5] * 6) for k in range(300, 420)}  # many ties
    odd = [(None, 500, [0.1] * 6, None), (1, 501, None, None), (1, 502, [0.1, None], None),
           (1, None, [0.1] * 6, None), (1, 503, [math.nan] * 6, None), (1, 504, [math.inf] * 6, None)]
    table = spark.createDataFrame([(label, k, v, "mine") for k, (label, v) in rows.items()] + odd, SCHEMA)
    got = hard_negatives(table.union(table.where("vec_id < 50")), F.col("vec_id") % 20 == 0).collect()
    want = [r for k in rows if k % 20 == 0 for r in ranked(rows, k)]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 500
    assert hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert hard_negatives(table, F.col("vec_id") < 0).count() == 0


def test_products_are_exact_at_any_size():
    rng = np.random.default_rng(1)
    for high in (1, 300, 1 << 20, 1 << 27, 1 << 29):
        a, r = rng.integers(-high, high, (5, 7)), rng.integers(-high // 2, high, (11, 7))
        assert (packed_scores(a, r) == a @ r.T).all()
    assert packed_scores(np.array([[1 << 60]]), np.array([[1 << 60], [-3], [-9]])).tolist() == [
        [1 << 62, -3 << 60, -1 << 62]]  # cut off at the largest score
    assert packed_scores(np.empty((2, 0), int), np.ones((3, 4), int)).tolist() == [[0] * 3] * 2


def test_best_rows_over_many_slices():
    rng = np.random.default_rng(3)
    a, r = rng.integers(-3, 3, (4, 2)), rng.integers(-3, 3, (5000, 2))
    limits = np.full((4, 1), -100), np.full((4, 1), 5)
    slot, row, score = best_rows(a, *limits, lambda part: np.ones((4, len(r[part])), bool), r, 7)
    for k in range(4):
        scores = r @ a[k]
        want = sorted((-s, n) for n, s in enumerate(scores.tolist()) if s <= 5)[:7]
        assert list(zip((-score[slot == k]).tolist(), row[slot == k].tolist(), strict=True)) == want
