"""Plan checks: projections stay JVM-side, expand after spreading, push filters down."""

from pyspark.sql import DataFrame

from poolspeed.plans import observed, projections


def physical(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df: DataFrame) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _above_generate(plan: str) -> str:
    """Plan text of operators above the first Generate (the month expansion)."""
    lines = plan.splitlines()
    idx = next(i for i, line in enumerate(lines) if "Generate" in line)
    return "\n".join(lines[:idx])


def test_projection_has_no_python_and_no_shuffle_after_expansion(spark, tiny):
    for df in [projections.project_psa(spark, tiny), projections.project_const_cpr(spark, tiny),
               projections.seasoning_ramp(spark, tiny), projections.project_refi_scurve(spark, tiny),
               projections.project_models(spark, tiny)]:
        plan = formatted(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "Exchange" not in _above_generate(plan)


def test_book_month_filter_reaches_the_scan(spark, tiny):
    plan = formatted(projections.project_psa(spark, tiny))
    scan = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("as_of" in line for line in scan)


def test_narrow_jobs_read_only_needed_columns(spark, tiny):
    plan = formatted(observed.observed_speeds(spark, tiny))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "servicer_note" not in schema and "pool_code" not in schema
    assert ",scheduled_principal:" not in schema


def test_top_k_is_limited_before_the_shuffle(spark, tiny):
    plan = formatted(observed.top_fast_pools(spark, tiny))
    assert "WindowGroupLimit" in plan
