"""Seasonality and burnout adjustments against brute force and their laws."""

import pytest

from poolspeed.plans import analytics
from poolspeed.plans.expected_sql import RECORDS
from tests.frames import duck


def test_seasonal_factors_and_scaling(spark, tiny):
    _, rows = duck(tiny, f"""WITH {RECORDS},
        r AS (SELECT * FROM records WHERE balance IS NOT NULL AND unscheduled_principal IS NOT NULL),
        m AS (SELECT month(as_of) AS mo, sum(unscheduled_principal) AS u,
                     sum(balance + unscheduled_principal) AS d FROM r GROUP BY 1)
        SELECT mo, (u / d) / ((SELECT sum(u) FROM m) / (SELECT sum(d) FROM m)) FROM m""")
    factors = dict(rows)
    out = analytics.seasonality_adjusted_projection(spark, tiny).collect()
    assert out
    for r in out:
        assert r["factor"] == pytest.approx(factors.get(r["month_of_year"], 1.0), rel=1e-12)
        assert r["smm_adj"] == pytest.approx(min(r["smm"] * r["factor"], 1.0), rel=1e-12)
        # Month t falls in the calendar month after the book month plus t.
        assert r["month_of_year"] == (12 + r["t"]) % 12 + 1


def test_burnout_only_dampens(spark, tiny):
    out = analytics.burnout_projection(spark, tiny).collect()
    assert out
    for r in out:
        assert r["cpr"] <= r["base_cpr"] + 1e-15
        if r["burnout"] == 0:
            assert r["cpr"] == pytest.approx(r["base_cpr"], rel=1e-12)
    no_burn = analytics.burnout_projection(spark, tiny, rate=0.0).collect()
    for r in no_burn:
        assert r["cpr"] == pytest.approx(r["base_cpr"], rel=1e-12)
