"""Closed-form cases of the projection formulas on small pool tables."""

import math

import pytest
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.operators import pools as P
from poolspeed.operators import projection as PR
from poolspeed.plans import projections
from poolspeed.plans.context import Book


def pools(spark, ages, **cols):
    rows = [(i, a) for i, a in enumerate(ages)]
    df = spark.createDataFrame(rows, "pool_id bigint, age bigint")
    for k, v in cols.items():
        df = df.withColumn(k, F.lit(v))
    return df


def monthly(cpr):
    """The monthly speed that compounds to an annual one."""
    return -math.expm1(math.log1p(-cpr) / 12) if cpr < 1 else 1.0


def ramp(age, t, speed):
    """The PSA ramp as its definition reads: 0.2% a month of life, level from month 30."""
    month_of_life = age + t + 1
    return min(speed * (0.06 if month_of_life > 29 else month_of_life / 500), 1.0)


@pytest.mark.parametrize("speed", [0.0, 0.35, 1.65, 7.25, 18.0])
def test_every_psa_cell_follows_the_definition(spark, speed):
    ages = [3, 17, 27, 28, 29, 33, 211]
    cells = PR.project_psa(pools(spark, ages), PR.Psa(speed), 9).collect()
    assert {(r["pool_id"], r["t"]) for r in cells} == {(p, t) for p in range(len(ages)) for t in range(9)}
    for r in cells:
        cpr = ramp(ages[r["pool_id"]], r["t"], speed)
        assert r["loan_month"] == ages[r["pool_id"]] + r["t"] + 1
        assert r["cpr"] == pytest.approx(cpr, abs=1e-13)
        assert r["smm"] == pytest.approx(monthly(cpr), abs=1e-13)


def test_flat_speed_ignores_age_and_month(spark):
    cells = PR.project_const_cpr(pools(spark, [2, 88, 340]), PR.ConstCpr(0.183), 7)
    assert cells.select("cpr", "smm").distinct().count() == 1
    assert cells.first()["smm"] == pytest.approx(monthly(0.183), abs=1e-14)


def test_annual_and_monthly_speeds_are_inverse(spark):
    annual = spark.range(101).select((F.col("id") / 100).alias("cpr"))
    there = annual.withColumn("smm", S.cpr_to_smm("cpr")).withColumn("back", S.smm_to_cpr("smm"))
    for r in there.collect():
        assert r["smm"] == pytest.approx(monthly(r["cpr"]), abs=1e-14)
        assert r["back"] == pytest.approx(r["cpr"], abs=1e-14)


def test_registered_path_jobs_agree_with_the_definition(spark, tiny):
    paths = {r["pool_id"]: r["smm"] for r in projections.smm_matrix(spark, tiny).collect()}
    annual = {r["pool_id"]: r["cpr"] for r in projections.smm_to_cpr(spark, tiny).collect()}
    ages = {r["pool_id"]: r["age"] for r in Book(spark, tiny).pool_batch.collect()}
    assert ages and ages.keys() == paths.keys() == annual.keys()
    for pool, age in ages.items():
        want = [ramp(age, t, 1.5) for t in range(360)]
        assert paths[pool] == pytest.approx([monthly(c) for c in want], abs=1e-12)
        assert annual[pool] == pytest.approx(want, abs=1e-12)


def test_array_round_trip(spark):
    m = PR.smm_matrix(pools(spark, [0, 29]), PR.Psa(1.5), 360)
    r = m.select(S.cpr_array_to_smm(S.smm_array_to_cpr("smm")).alias("b"), "smm").collect()
    for row in r:
        assert len(row["smm"]) == 360
        assert row["b"] == pytest.approx(row["smm"], abs=1e-15)


def test_long_form_equals_array_form(spark):
    p = pools(spark, [0, 7, 45])
    long = {(r["pool_id"], r["t"]): r["smm"] for r in PR.project_psa(p, PR.Psa(1.5), 50).collect()}
    for r in PR.smm_matrix(p, PR.Psa(1.5), 50).collect():
        assert [long[(r["pool_id"], t)] for t in range(50)] == r["smm"]


@pytest.mark.parametrize("bad", [lambda: PR.ConstCpr(1.5), lambda: PR.ConstCpr(-0.01),
                                 lambda: PR.Psa(-1.0), lambda: PR.Psa(float("nan")),
                                 lambda: PR.RefiSCurve(0.5, 0.3, 0.0075, 400, 30),
                                 lambda: PR.RefiSCurve(0.05, 0.45, 0.0075, -1, 30)])
def test_invalid_models_raise(bad):
    with pytest.raises(ValueError):
        bad()


@pytest.mark.parametrize("h", [0, -3])
def test_non_positive_horizon_raises(spark, h):
    with pytest.raises(ValueError):
        PR.month_grid(pools(spark, [0]), h)


def test_missing_age_column_raises(spark):
    df = spark.createDataFrame([(1, 0.05)], "pool_id bigint, wac double")
    with pytest.raises(KeyError):
        P.pool_ingest(df, keys=("pool_id",))


def test_defaults_fill_absent_and_null_fields(spark):
    df = spark.createDataFrame([(1, 5, None), (2, None, float("nan"))],
                               "pool_id bigint, age bigint, wac double")
    out = {r["pool_id"]: r for r in P.pool_ingest(df, keys=("pool_id",)).collect()}
    assert out[1]["original_term"] == 360 and out[1]["balance"] == 0.0 and out[1]["wac"] == 0.0
    assert math.isnan(out[2]["wac"]) and out[2]["age"] is None
    status = {r["pool_id"]: r["status"] for r in P.pool_validate(P.pool_ingest(df, keys=("pool_id",))).collect()}
    assert status == {1: "OK", 2: "INVALID_ARG"}


# S-curve values computed from the formula in exact decimal arithmetic.
SCURVE = PR.RefiSCurve(0.05, 0.45, 0.0075, 400.0, 30.0)
SCURVE_CASES = [  # (age, rate, cpr, smm) at t = 0 with wac 0.065
    (60, 0.0575, 0.25, 0.023688424223),
    (60, 0.065, 0.068970349271, 0.005937648239),
    (60, 0.05, 0.431029650729, 0.045906794898),
    (0, 0.0575, 0.008333333333, 0.000697111044),
]


@pytest.mark.parametrize("age,rate,cpr,smm", SCURVE_CASES)
def test_scurve_values(spark, age, rate, cpr, smm):
    p = pools(spark, [age], wac=0.065)
    rates = spark.createDataFrame([(1, 0, rate)], "scenario_id bigint, t int, mortgage_rate double")
    r = PR.project_refi_scurve(p, rates, SCURVE, 1).collect()[0]
    assert r["cpr"] == pytest.approx(cpr, abs=1e-12)
    assert r["smm"] == pytest.approx(smm, abs=1e-12)


def test_scurve_falls_as_rates_rise(spark):
    p = pools(spark, [0, 20, 60], wac=0.065)
    rates = spark.createDataFrame([(s, t, 0.04 + 0.005 * s) for s in range(6) for t in range(12)],
                                  "scenario_id bigint, t int, mortgage_rate double")
    out = PR.project_refi_scurve(p, rates, SCURVE, 12).collect()
    by = {(r["pool_id"], r["t"], r["scenario_id"]): r["cpr"] for r in out}
    for (pid, t, s), c in by.items():
        if s + 1 < 6:
            assert by[(pid, t, s + 1)] <= c


def test_result_does_not_depend_on_how_pools_are_split(spark):
    book = pools(spark, [7 * k % 53 for k in range(41)], wac=0.0725)
    splits = [book.coalesce(1), book.repartition(5, "age"), book.repartition(13)]
    first, *others = [sorted(PR.project_psa(x, PR.Psa(0.85), 17).collect()) for x in splits]
    assert all(x == first for x in others)


def test_project_dispatches_by_type_and_stamps(spark):
    p = pools(spark, [0, 40], wac=0.065)
    psa = PR.project(p, PR.Psa(1.0, model_version=7, model_id="psa100"), 3)
    rows = psa.collect()
    assert {(r["model_id"], r["model_version"], r["scenario_id"]) for r in rows} == {("psa100", 7, None)}
    rates = spark.createDataFrame([(5, t, 0.0575) for t in range(3)],
                                  "scenario_id bigint, t int, mortgage_rate double")
    refi = PR.project(p, SCURVE, 3, rates).collect()
    assert {r["scenario_id"] for r in refi} == {5} and len(refi) == 6
    with pytest.raises(ValueError):
        PR.project(p, SCURVE, 3)


def test_dataframe_rate_conversions(spark):
    df = spark.createDataFrame([(0.06, [0.06, 0.0])], "cpr double, arr array<double>")
    r = S.with_cpr(S.with_smm(df), "smm", "back").collect()[0]
    assert r["back"] == pytest.approx(0.06, abs=1e-15)
    a = S.with_smm(df, "arr", "arr_smm").collect()[0]["arr_smm"]
    assert a[1] == 0.0 and a[0] == pytest.approx(0.005143012832, abs=1e-12)


def test_null_age_gives_null_speeds_not_the_plateau(spark):
    df = spark.createDataFrame([(1, None)], "pool_id bigint, age bigint")
    rows = PR.project_psa(df, PR.Psa(1.0), 3).collect()
    assert len(rows) == 3 and all(r["cpr"] is None and r["smm"] is None for r in rows)
    season = PR.seasoning_ramp(PR.month_grid(df, 2), 30).collect()
    assert all(r["season"] is None for r in season)
