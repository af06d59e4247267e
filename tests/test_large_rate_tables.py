"""Projections give the same rows when the rate table is too big to broadcast."""

import pytest

from poolspeed.operators import projection as PR
from poolspeed.plans import projections
from tests.frames import assert_same, duck
from poolspeed.plans.expected_sql import ALL


@pytest.mark.parametrize("name", ["project_refi_scurve", "project_models"])
def test_bucketed_join_matches_sql(spark, tiny, monkeypatch, name):
    monkeypatch.setattr(PR, "BROADCAST_RATE_ROWS", 50)
    result = getattr(projections, name)(spark, tiny)
    assert_same(result, duck(tiny, ALL[name]))
