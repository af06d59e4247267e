"""Pools and scenarios that agree in what speeds depend on are projected once, with whole results."""

import duckdb
import pytest
from pyspark.sql import functions as F
from poolspeed.operators import projection as PR
from poolspeed.plans.expected_sql import ALL
from tests.frames import TABLES


@pytest.fixture(scope="module")
def tripled(tiny, tmp_path_factory):
    """The small tables with two more copies of every pool and scenario under ids of their own."""
    root = str(tmp_path_factory.mktemp("tripled"))
    changed = {"pool_tapes": "pool_id + k * 1000000000000 AS pool_id, file_name || '#' || k AS file_name",
               "rate_paths": "scenario_id + k * 1000000000000 AS scenario_id",
               "rate_curves": "scenario_id + k * 1000000000000 AS scenario_id"}
    for name in TABLES:
        rows = f"SELECT * FROM '{tiny}/{name}.parquet'"
        if name in changed:
            rows = f"SELECT * EXCLUDE (k) REPLACE ({changed[name]}) FROM ({rows}), range(3) AS copies(k)"
        duckdb.sql(f"COPY ({rows}) TO '{root}/{name}.parquet' (FORMAT parquet)")
    return root


def test_large_groups_of_equal_pools_are_cut(spark, monkeypatch):
    monkeypatch.setattr(PR, "POOLS_PER_ROW", 10)
    pools = spark.range(200).select(F.col("id").alias("pool_id"), F.lit(5).alias("age"))
    rows = PR.alike(pools, "age")
    assert rows.count() > 10
    assert sorted(r["pool_id"] for r in PR.each_pool(rows).collect()) == list(range(200))
