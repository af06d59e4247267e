"""Jobs without an exact SQL result, checked against brute force."""

import math

import numpy as np
import pytest

from poolspeed.operators import calibration as CAL
from poolspeed.operators import cashflows as CF
from poolspeed.plans import analytics, market, observed
from poolspeed.plans.expected_sql import ALL, HISTORY, SPEEDS, scurve_cpr
from tests.frames import duck


def _rank_ok(values, p, q, tol=0.01):
    """p is one of the values and its rank lies within tol * n of q * n."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    # The two engines may differ in the last bit of pow, so match values closely.
    same = np.isclose(v, p, rtol=1e-12, atol=1e-15)
    if not same.any():
        return False
    lo = int(np.argmax(same)) + 1
    hi = int(len(same) - np.argmax(same[::-1]))
    target = q * n
    return (lo - tol * n - 1 <= target <= hi + tol * n + 1)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_observed_cpr_quantiles_ranks(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, rows = duck(root, f"WITH {SPEEDS} SELECT as_of, cpr FROM speeds2 "
                         "WHERE cpr IS NOT NULL AND NOT isnan(cpr)")
    by = {}
    for as_of, c in rows:
        by.setdefault(as_of, []).append(c)
    out = observed.observed_cpr_quantiles(spark, root).collect()
    assert {r["as_of"] for r in out} == set(by)
    for r in out:
        vals = by[r["as_of"]]
        assert r["n"] == len(vals)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(vals, r[col], q), (r["as_of"], col)


def test_projected_cpr_quantiles_ranks(spark, tiny):
    sql = ALL["scenario_average_speeds"]
    # Brute force: every (pool, scenario of the set) S-curve CPR per month.
    body = sql.split("x AS (")[0]
    rows = duck(tiny, body + f"""
        x AS (SELECT g.t, {scurve_cpr('g.wac - r.mortgage_rate', 'g.loan_month')} AS cpr
              FROM grid g JOIN rates r ON g.t = r.t JOIN sets s ON s.scenario_id = r.scenario_id
              WHERE s.set_name = 'mc_2026q4')
        SELECT t, cpr FROM x""")[1]
    by = {}
    for t, c in rows:
        by.setdefault(t, []).append(c)
    out = analytics.projected_cpr_quantiles(spark, tiny).collect()
    assert {r["t"] for r in out} == set(by)
    for r in out:
        vals = by[r["t"]]
        assert r["n"] == len(vals)
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert _rank_ok(vals, r[col], q), (r["t"], col)


def test_scurve_calibration_near_best_fit(spark, tiny):
    _, rows = duck(tiny, f"""WITH {HISTORY}
        SELECT incentive, cpr, balance + unscheduled_principal FROM history
        WHERE incentive IS NOT NULL AND age BETWEEN 30 AND 4294967295 AND cpr IS NOT NULL
          AND balance + unscheduled_principal > 0""")
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    w = np.array([r[2] for r in rows])
    res = market.scurve_calibration(spark, tiny).collect()[0]
    assert res["n_records"] == len(rows)
    assert 0 <= res["scurve_floor"] <= res["scurve_ceiling"] <= 1 and res["scurve_steepness"] >= 0

    def loss(fl, ce, mid, k):
        c = fl + (ce - fl) / (1 + np.exp(-k * (x - mid)))
        return float(np.sum(w * (c - y) ** 2) / np.sum(w))

    reported = loss(res["scurve_floor"], res["scurve_ceiling"], res["scurve_midpoint"],
                    res["scurve_steepness"])
    assert math.isclose(reported, res["loss"], rel_tol=1e-9)
    # Brute force over a dense grid of all four parameters.
    best = math.inf
    for mid in np.linspace(-0.03, 0.03, 61):
        for k in np.concatenate([[0.0], np.geomspace(5, 5000, 40)]):
            lg = 1 / (1 + np.exp(-k * (x - mid)))
            for fl in np.linspace(0, 0.3, 16):
                for ce in np.linspace(fl, 1, 21):
                    c = fl + (ce - fl) * lg
                    best = min(best, float(np.sum(w * (c - y) ** 2) / np.sum(w)))
    assert res["loss"] <= best * 1.02


def test_cashflows_match_month_by_month_recurrence(spark):
    rows = [(1, 0, 360, 1_000_000.0, 0.065, 0.06), (2, 100, 360, 250_000.0, 0.0, 0.0),
            (3, 170, 180, 125_000.0, 0.07, 0.065), (4, 359, 360, 5_000.0, 0.05, 0.045),
            (5, 360, 360, 9_000.0, 0.05, 0.045)]
    pools = spark.createDataFrame(rows, "pool_id bigint, age bigint, original_term bigint,"
                                        " balance double, wac double, note_rate double")
    flows = CF.projected_cashflows(pools, 1.0).collect()
    got = {}
    for r in flows:
        got.setdefault(r["pool_id"], {})[r["t"]] = r
    assert 5 not in got
    for pid, age, term, bal, wac, note in rows:
        n = term - age
        if n <= 0:
            continue
        assert sorted(got[pid]) == list(range(n))
        b, rr = bal, wac / 12
        for t in range(n):
            m = n - t
            sched = b / m if rr == 0 else b * rr / ((1 + rr) ** m - 1)
            cpr = min(1.0 * 0.002 * min(age + t + 1, 30), 1.0)
            smm = 1 - (1 - cpr) ** (1 / 12)
            pre = smm * (b - sched)
            r = got[pid][t]
            assert r["opening_balance"] == pytest.approx(b, rel=1e-9, abs=1e-6)
            assert r["scheduled_principal"] == pytest.approx(sched, rel=1e-9, abs=1e-6)
            assert r["prepaid_principal"] == pytest.approx(pre, rel=1e-9, abs=1e-6)
            assert r["interest"] == pytest.approx(b * note / 12, rel=1e-9, abs=1e-6)
            b = b - sched - pre
        assert got[pid][n - 1]["closing_balance"] == 0.0


def test_top_fast_pools_is_whole_and_ordered(spark, odd):
    out = observed.top_fast_pools(spark, odd).collect()
    by = {}
    for r in out:
        by.setdefault(r["issuer"], []).append(r)
    for rows in by.values():
        rows.sort(key=lambda r: r["rank_no"])
        assert [r["rank_no"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        keys = [(-r["cpr_3m"], r["pool_id"]) for r in rows]
        assert keys == sorted(keys)


def test_rate_shock_law(spark, tiny):
    out = analytics.rate_shock_sensitivity(spark, tiny).collect()
    by = {}
    for r in out:
        by.setdefault(r["pool_id"], {})[r["shock_bp"]] = r["cpr_12m"]
    for shocks in by.values():
        vals = [shocks[s] for s in sorted(shocks)]
        assert all(b <= a + 1e-15 for a, b in zip(vals, vals[1:]))


@pytest.mark.parametrize("midpoint", [-0.1, -0.02, 0.0075, 0.05, 0.1])
def test_scurve_is_found_wherever_its_midpoint_lies(spark, midpoint):
    rng = np.random.default_rng(4)
    x = np.round(rng.uniform(-0.03, 0.06, 4000), 4)
    y = 0.04 + 0.5 / (1 + np.exp(-150 * (x - midpoint))) + rng.normal(0, 0.01, len(x))
    stats = CAL.collapse(spark.createDataFrame(
        [(*map(float, r), 1.0) for r in zip(x, y)], "incentive double, y double, w double"))
    params = CAL.fit_scurve(stats.cache())
    loss, n = CAL.scurve_loss(stats, params).first()
    true = 0.04 + 0.5 / (1 + np.exp(-150 * (x - midpoint)))
    assert n == len(x) and loss <= 1.02 * np.mean((true - y) ** 2)
    fitted = params["scurve_floor"] + (params["scurve_ceiling"] - params["scurve_floor"]) / (
        1 + np.exp(np.minimum(700, -params["scurve_steepness"] * (x - params["scurve_midpoint"]))))
    assert loss == pytest.approx(np.mean((fitted - y) ** 2), rel=1e-8)
    assert 0 <= params["scurve_floor"] <= params["scurve_ceiling"] <= 1


def test_scurve_of_no_rows(spark):
    stats = CAL.collapse(spark.createDataFrame([], "incentive double, y double, w double"))
    params = CAL.fit_scurve(stats)
    assert set(params.values()) == {0.0} and tuple(CAL.scurve_loss(stats, params).first()) == (None, 0)
