"""Pool lives by scenario and released speeds, against month-by-month calculations."""

import math
import tempfile

import pytest

from poolspeed.plans import models
from poolspeed.plans.context import Book


def smm(model, age, t, wac, rate):
    """One month's speed from the model's definition; None if it can't be calculated."""
    month = age + t + 1
    if model["model_type"] == "CONST_CPR":
        cpr = model["param"]
    elif model["model_type"] == "PSA":
        cpr = min(model["param"] * 0.002 * min(month, 30), 1.0)
    elif rate is None or math.isnan(rate):
        return None
    else:
        low, high, middle, slope, ramp = (model[f"scurve_{c}"] for c in (
            "floor", "ceiling", "midpoint", "steepness", "seasoning_months"))
        x = -slope * (wac - rate - middle)
        cpr = (low + (high - low) / (1 + math.exp(min(x, 700)))) * (min(month / ramp, 1) if ramp > 1 else 1)
    return 1 - (1 - cpr) ** (1 / 12)


@pytest.fixture(scope="module")
def registry(spark, tiny):
    return {(r["model_id"], r["model_version"]): r.asDict() for r in Book(spark, tiny).registry.collect()}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_changed_releases_are_reported(spark, request, folder):
    root = request.getfixturevalue(folder)
    book, out = Book(spark, root), tempfile.mkdtemp(prefix="released-")
    registry = {(r["model_id"], r["model_version"]): r.asDict() for r in book.registry.collect()}
    cases = {r["case_id"]: r for r in book.tables.released_speeds.collect()}
    counts = {key: [0, 0, 0, None] for key in registry}
    for c in cases.values():
        key = c["model_id"], c["model_version"]
        own = counts.setdefault(key, [0, 0, 0, None])
        own[0] += 1
        for t, stored in enumerate(c["smm"] or []):
            own[1] += 1
            rates, now = c["mortgage_rate"] or [], None
            if key in registry and c["age"] is not None and 0 <= c["age"] < 1 << 32:
                now = smm(registry[key], c["age"], t, c["wac"] or 0.0, rates[t] if t < len(rates) else None)
            numbers = now is not None and stored is not None and not math.isnan(now) and not math.isnan(stored)
            if not numbers or abs(now - stored) > 1e-12:
                own[2] += 1
                if numbers:
                    own[3] = max(own[3] or 0, abs(now - stored))
    got = {(r["model_id"], r["model_version"]): r for r in
           models.released_speed_regression(spark, root, out_dir=out).collect()}
    assert got.keys() == counts.keys()
    for key, (n, cells, changed, most) in counts.items():
        r = got[key]
        status = ("NOT_REGISTERED" if key not in registry else "NOT_STORED" if not cells
                  else "CHANGED" if changed else "SAME")
        assert (r["status"], r["n_cases"], r["n_cells"], r["n_diff"]) == (status, n, cells, changed), key
        assert r["max_abs_diff"] == (None if most is None else pytest.approx(most, abs=1e-11))
    assert spark.read.parquet(f"{out}/changed_cells").count() == sum(c[2] for c in counts.values())
