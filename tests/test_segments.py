"""Lasting level changes against a search over all cuts."""

import itertools
import math

import numpy as np
import pytest

from poolspeed.operators.segments import LEAST, cuts
from poolspeed.plans import market


def cheapest(x):
    """Segment starts of the lowest cost, by trying every set of cuts."""
    n = len(x)
    price = np.mean(np.diff(x) ** 2) * math.log(n) if n > 1 else 0.0
    found = []
    for k in range(n // LEAST + 1):
        for inner in itertools.combinations(range(LEAST, n - LEAST + 1), k):
            starts = [0, *inner]
            sizes = np.diff([*starts, n])
            if k and sizes.min() < LEAST:
                continue
            cost = sum(((p - p.mean()) ** 2).sum() for p in np.split(x, inner)) + price * len(starts)
            found.append((round(cost, 12), len(starts), starts))
    return min(found)[2]


def test_cuts_cost_least():
    rng = np.random.default_rng(2)
    for _ in range(150):
        n = int(rng.integers(1, 27))
        x = rng.normal(0, 0.3, n) + np.repeat(rng.normal(0, 1, 5), 6)[:n]
        assert cuts(x) == cheapest(x) == cuts(x + 5)
    assert cuts(np.full(20, 0.1)) == [0] and cuts(np.array([1.0])) == [0]
    assert cuts(np.repeat([0.1, 0.2], 6)) == [0, 6]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_segments_cover_each_issuer(spark, request, folder):
    root = request.getfixturevalue(folder)
    series = {}
    for r in market.model_backtest(spark, root).orderBy("as_of").collect():
        series.setdefault(r["issuer"], []).append((r["as_of"], r["observed_smm"] - r["predicted_smm"]))
    got = {}
    for r in market.speed_change_points(spark, root).orderBy("first_month").collect():
        got.setdefault(r["issuer"], []).append(r)
    assert got.keys() == series.keys() and got
    for issuer, rows in got.items():
        months, x = zip(*series[issuer], strict=True)
        starts = cuts(np.array(x))
        assert [r["first_month"] for r in rows] == [months[s] for s in starts]
        assert [r["last_month"] for r in rows] == [months[s - 1] for s in [*starts[1:], len(x)]]
        means = [np.mean(x[a:b]) for a, b in zip(starts, [*starts[1:], len(x)], strict=True)]
        assert [r["excess_smm"] for r in rows] == pytest.approx(means) and rows[0]["change"] is None
        assert [r["change"] for r in rows[1:]] == pytest.approx(np.diff(means).tolist())
