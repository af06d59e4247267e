"""Weighted scenarios in place of whole sets, against every possible exchange."""

import numpy as np
import pytest

from poolspeed.operators import reduction
from poolspeed.plans import scenarios
from poolspeed.plans.expected_sql import long_rates_cte, rates_cte
from tests.frames import duck


def nearest(paths, chosen):
    """Distance from each path to the nearest chosen one, and which that is."""
    far = np.sqrt(((paths[:, None] - paths[chosen]) ** 2).mean(axis=2))
    far[chosen, range(len(chosen))] = -1
    return np.maximum(far.min(axis=1), 0), far.argmin(axis=1)


def assert_no_exchange_helps(paths, chosen):
    error = nearest(paths, chosen)[0].mean()
    for k in range(len(chosen)):
        for new in set(range(len(paths))) - set(chosen):
            assert nearest(paths, [*chosen[:k], new, *chosen[k + 1:]])[0].mean() >= error * 0.999


def test_exchanges_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(reduction, "SAMPLE", 8)
    monkeypatch.setattr(reduction, "BLOCK", 16)
    rng = np.random.default_rng(3)
    sets = {"a": rng.normal(0, 1, (70, 3)) + np.repeat(rng.normal(0, 4, (7, 3)), 10, axis=0),
            "b": rng.normal(0, 1, (3, 3)), "c": np.ones((9, 3))}
    rows = [(name, k, path.tolist()) for name, paths in sets.items() for k, path in enumerate(paths)]
    table = spark.createDataFrame(rows, "set_name string, scenario_id long, path array<double>").cache()
    found = reduction.reduced_sets(table, 5)
    assert {name: len(ids) for name, (ids, _) in found.items()} == {"a": 5, "b": 3, "c": 5}
    assert_no_exchange_helps(sets["a"], found["a"][0].tolist())
    for r in reduction.represented(table, found).collect():
        ids, paths = found[r["set_name"]][0].tolist(), sets[r["set_name"]]
        far, place = nearest(paths, ids)
        assert r["chosen_id"] == ids[place[r["scenario_id"]]]
        assert r["distance"] == pytest.approx(far[r["scenario_id"]], abs=1e-12)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_sets_are_covered(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    sets = {}
    for name, scenario, path in duck(root, f"""WITH {long_rates_cte()}, {rates_cte(360)}
            SELECT set_name, scenario_id, list(mortgage_rate ORDER BY t) FROM rates
            JOIN (SELECT DISTINCT set_name, scenario_id FROM rate_paths) USING (scenario_id) GROUP BY 1, 2""")[1]:
        sets.setdefault(name, {})[scenario] = path
    rows = scenarios.scenario_reduction(spark, root, str(tmp_path)).orderBy("set_name", "path_no").collect()
    assert {r["set_name"] for r in rows} == sets.keys()
    for name, members in sets.items():
        mine, ids = [r for r in rows if r["set_name"] == name], sorted(members)
        paths, chosen = np.array([members[k] for k in ids]), sorted(r["scenario_id"] for r in mine)
        far, place = nearest(paths, [ids.index(k) for k in chosen])
        counts = np.bincount(place, minlength=len(chosen))
        assert len(mine) == min(10, len(ids)) and [r["path_no"] for r in mine] == list(range(1, len(mine) + 1))
        assert mine == sorted(mine, key=lambda r: (-r["weight"], r["scenario_id"]))
        for r in mine:
            assert r["n_scenarios"] == len(ids) and r["weight"] == counts[chosen.index(r["scenario_id"])] / len(ids)
            assert r["error"] == pytest.approx(far.mean(), abs=1e-12)
        assert_no_exchange_helps(paths, [ids.index(k) for k in chosen])
    stored = spark.read.parquet(f"{tmp_path}/rate_paths.parquet")
    assert stored.count() == 360 * len(rows) and {"scenario_id", "t", "mortgage_rate", "set_name"} < set(stored.columns)
