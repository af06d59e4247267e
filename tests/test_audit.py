"""Past requests reproduced from filtered tables, one request at a time."""

import duckdb
import pytest

from poolspeed.plans import audit
from poolspeed.plans.expected_sql import RUN_REQUESTS_EXECUTE_SQL

#: The column that says since when a row existed.
TIMES = {"pool_tapes": "received_at", "model_configs": "created_at", "rate_curves": "published_at", "rate_paths": None}


def results(root: str, run, time) -> dict:
    """The result of one request over the rows that existed at ``time`` (all if None)."""
    con = duckdb.connect()
    for name, column in TIMES.items():
        known = f"WHERE {column} <= TIMESTAMP '{time}'" if column and time else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet') {known}")
    con.execute("CREATE VIEW projection_runs AS SELECT * FROM "
                f"read_parquet('{root}/projection_runs.parquet') WHERE run_id = {run}")
    cur = con.execute(RUN_REQUESTS_EXECUTE_SQL)
    names = [d[0] for d in cur.description]
    return {r["t"]: r for r in (dict(zip(names, row, strict=True)) for row in cur.fetchall())}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_runs_as_known_match_filtered_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    runs = spark.read.parquet(f"{root}/projection_runs.parquet").select("run_id", "requested_at").distinct().collect()
    got = {(r["run_id"], r["t"]): r for r in audit.runs_as_known(spark, root).collect()}
    n = 0
    for run in runs:
        then, now = results(root, run["run_id"], run["requested_at"]), results(root, run["run_id"], None)
        for t in then.keys() | now.keys():
            row, n = got[run["run_id"], t], n + 1
            for side, want in (("then", then.get(t)), ("now", now.get(t))):
                assert row[f"n_pools_{side}"] == (want["n_pools"] if want else 0)
                smm = want and want["smm_avg"]
                assert row[f"smm_{side}"] == (smm if smm is None else pytest.approx(smm, rel=1e-9))
    assert n == len(got) > 0


def test_records_change_as_deliveries_arrive(spark):
    from pyspark.sql import functions as F

    from poolspeed.operators.history import known_at, record_versions
    # Made up for the test: a first file, a restatement that came with another file, and a late repeat.
    rows = [(1, "2020-01-01", 5.0, "2020-02-05", "a", 1), (1, "2020-01-01", 5.0, "2020-02-05", "a", 1),
            (1, "2020-01-01", 6.0, "2020-03-01", "b", 1), (1, "2020-01-01", 7.0, "2020-03-01", "c", 1)]
    tapes = (spark.createDataFrame(rows, "pool_id long, as_of string, balance double, received_at string,"
                                         " file_name string, line_no long")
             .withColumns({c: F.to_timestamp_ntz(c) for c in ("as_of", "received_at")}))
    versions = record_versions(tapes, ["balance"])
    assert versions.count() == 2
    for time, want in [("2020-02-04", []), ("2020-02-05", [5.0]), ("2020-02-29", [5.0]), ("2020-03-01", [7.0])]:
        now = versions.where(known_at(F.to_timestamp_ntz(F.lit(time)))).collect()
        assert [r["balance"] for r in now] == want
