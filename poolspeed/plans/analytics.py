"""Book-level projection analytics: scenario sets, rate shocks, speed curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.functions.months import ts
from poolspeed.operators import market as MK
from poolspeed.operators import projection as PR
from poolspeed.plans.context import Book
from poolspeed.plans.projections import REFI_KEY, weighted_speed

PSA100_KEY = ("psa100", 1)
MC_SET = "mc_2026q4"
# Parallel shocks to the flat current-rate path, in basis points.
SHOCKS_BP = [-200, -100, 0, 100, 200]


def _scurve_levels(pools: DataFrame, rates: DataFrame, model, horizon: int, *keys: str) -> DataFrame:
    """S-curve speeds of groups of ``pools`` at each different rate of a month.

    ``n`` is the number of pools and ``scenarios`` that of the scenarios that a row stands for.
    """
    return PR.project_refi_scurve(pools, PR.rate_levels(rates, *keys), model, horizon)


def scenario_average_speeds(spark: SparkSession, root: str, horizon: int = 60) -> DataFrame:
    """Per scenario set, each pool's S-curve SMM averaged over the set's scenarios.

    Averages are taken once for pools of equal coupon and seasoning, over the
    different rates of each month.  Pools get their months last, so no
    pool-month is shuffled.
    """
    book = Book(spark, root)
    model = book.model(*REFI_KEY)
    sets = book.tables.rate_paths.select("scenario_id", "set_name").distinct()
    rates = book.rates(horizon).join(sets, "scenario_id")
    pools = PR.seasoned(book.pool_batch, model).select("pool_id", "age", "wac", "balance")
    proj = _scurve_levels(PR.grouped(pools, "age", "wac"), rates, model, horizon, "set_name")
    like = ["age", "wac", "set_name"]
    n = F.sum("scenarios")
    means = (proj.groupBy(*like, "t")
             .agg(n.alias("n_scenarios"), (F.sum(F.col("smm") * F.col("scenarios")) / n).alias("smm_mean"))
             .withColumn("cpr", S.smm_to_cpr("smm_mean"))
             .groupBy(*like).agg(F.collect_list(F.struct("t", "n_scenarios", "smm_mean", "cpr")).alias("months")))
    return pools.join(means, ["age", "wac"]).select("set_name", "pool_id", F.inline("months"))


def rate_shock_sensitivity(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """One-year S-curve prepayment of each pool under parallel rate shocks.

    The paths are built from the book month's market rate, held flat and
    shifted by each shock; each pool's 12-month CPR is 1 - prod(1 - smm).
    Pools of equal age and coupon respond alike and are projected once.
    """
    book = Book(spark, root)
    monthly = MK.market_rate_monthly(book.tables.market_rates)
    base = monthly.where(F.col("rate_month") == ts(book.book_month)).select("rate_30y")
    paths = (base.select(F.explode(F.array(*[F.lit(s) for s in SHOCKS_BP])).alias("shock_bp"),
                         "rate_30y")
             .withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
             .select(F.col("shock_bp").cast("long").alias("scenario_id"), "t",
                     (F.col("rate_30y") + F.col("shock_bp") / F.lit(10000.0)).alias("mortgage_rate")))
    proj = PR.project_refi_scurve(PR.grouped(book.pool_batch, "age", "wac"), paths, book.model(*REFI_KEY), horizon)
    agg = (proj.groupBy("pool_id", "age", "wac", "scenario_id")
           .agg(F.sum(F.log1p(-F.col("smm"))).alias("_ls"),
                F.max(F.when(F.col("smm") >= 1, 1).otherwise(0)).alias("_dead")))
    pools = book.pool_batch.select("pool_id", "age", "wac")
    return pools.join(agg.drop("pool_id"), ["age", "wac"]).select(
        "pool_id", F.col("scenario_id").cast("int").alias("shock_bp"),
        F.when(F.col("_dead") == 1, F.lit(1.0)).otherwise(F.lit(1.0) - F.exp("_ls")).alias("cpr_12m"))


def projected_cpr_quantiles(spark: SparkSession, root: str, horizon: int = 60,
                            set_name: str = MC_SET) -> DataFrame:
    """5th, 50th and 95th percentile of projected CPR over pools x scenarios.

    Each different speed of a month is counted with the pools and scenarios
    that have it, so the percentiles are exact.
    """
    book = Book(spark, root)
    model = book.model(*REFI_KEY)
    in_set = (book.tables.rate_paths.where(F.col("set_name") == set_name)
              .select("scenario_id").distinct())
    rates = book.rates(horizon).join(in_set, "scenario_id", "left_semi")
    pools = PR.grouped(PR.seasoned(book.pool_batch, model), "age", "wac")
    month = Window.partitionBy("t")
    speeds = (_scurve_levels(pools, rates, model, horizon)
              .groupBy("t", "cpr").agg(F.sum(F.col("n") * F.col("scenarios")).alias("n"))
              .withColumn("_up_to", F.sum("n").over(month.orderBy("cpr")))
              .withColumn("_all", F.sum("n").over(month)))

    def quantile(q: float):
        return F.min(F.when(F.col("_up_to") >= q * F.col("_all"), F.col("cpr")))

    return speeds.groupBy("t").agg(F.sum("n").alias("n"), quantile(0.05).alias("p05"), quantile(0.5).alias("p50"),
                                   quantile(0.95).alias("p95"))


def portfolio_speed_curve(spark: SparkSession, root: str, horizon: int = 360,
                          model_key=PSA100_KEY) -> DataFrame:
    """Balance-weighted PSA speed curve of the whole book for each future month."""
    book = Book(spark, root)
    model = book.model(*model_key)
    proj = PR.project_psa(PR.grouped(book.pool_batch, "age"), model, horizon)
    return weighted_speed(proj, ["t"]).select("t", "n_pools", "smm_avg", "cpr")


def issuer_projected_speeds(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Balance-weighted S-curve speed per issuer, valid scenario and month.

    Speeds are averaged once for each different rate of a month, and then
    given to all scenarios that have it.
    """
    book = Book(spark, root)
    model = book.model(*REFI_KEY)
    rates = book.rates(horizon)
    pools = PR.grouped(PR.seasoned(book.pool_batch, model), "issuer", "age", "wac")
    speeds = weighted_speed(_scurve_levels(pools, rates, model, horizon), ["issuer", "t", "mortgage_rate"])
    return PR.join_rates(speeds, rates, on=("t", "mortgage_rate")).select(
        "issuer", "scenario_id", "t", "n_pools", "smm_avg", "cpr")


def model_version_regression(spark: SparkSession, root: str, horizon: int = 12,
                             tolerance: float = 1e-12) -> DataFrame:
    """Cells that change between consecutive versions of each rate-free model.

    Both versions of a pair are evaluated on the same month of pools of equal
    age, so the comparison is a single pass with no join of result tables.
    """
    book = Book(spark, root)
    version = F.struct("model_version", "model_type", "param")
    pairs = (book.registry.where(F.col("model_type").isin("CONST_CPR", "PSA"))
             .withColumn("old", F.lag(version).over(Window.partitionBy("model_id").orderBy("model_version")))
             .where(F.col("old").isNotNull()).select("model_id", "old", version.alias("new")))

    def smm(side: str):
        param = F.col(f"{side}.param")
        return S.cpr_to_smm(F.when(F.col(f"{side}.model_type") == "CONST_CPR", param)
                            .otherwise(S.psa_cpr(param, F.col("loan_month"))))

    grid = PR.month_grid(PR.grouped(book.pool_batch, "age"), horizon).select("loan_month", "n")
    cells = PR.paired(grid, pairs).withColumn("d", F.abs(smm("new") - smm("old")))
    keys = ["model_id", F.col("old.model_version").alias("old_version"),
            F.col("new.model_version").alias("new_version")]
    found = cells.groupBy(*keys).agg(
        F.sum("n").alias("n_cells"), F.sum(F.when(F.col("d") > tolerance, F.col("n")).otherwise(0)).alias("n_diff"),
        F.max("d").alias("max_abs_diff"))
    return (pairs.select(*keys).join(found, ["model_id", "old_version", "new_version"], "left")
            .select("model_id", "old_version", "new_version",
                    F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
                    F.coalesce("n_diff", F.lit(0)).cast("long").alias("n_diff"), "max_abs_diff"))


def seasonality_adjusted_projection(spark: SparkSession, root: str, horizon: int = 12,
                                    model_key=PSA100_KEY) -> DataFrame:
    """The book's PSA projection scaled by month-of-year factors from its own history."""
    from poolspeed.operators import adjustments as AD
    book = Book(spark, root)
    model = book.model(*model_key)
    proj = PR.project_psa(book.pool_batch, model, horizon)
    factors = AD.seasonal_factors(book.current("balance", "unscheduled_principal"))
    out = AD.apply_seasonality(proj, factors)
    return out.select("pool_id", "t", "month_of_year", "smm", "factor", "smm_adj", "cpr_adj")


def burnout_projection(spark: SparkSession, root: str, horizon: int = 12, model_key=REFI_KEY,
                       rate: float | None = None) -> DataFrame:
    """S-curve speeds damped by each pool's past in-the-money exposure, per valid scenario.

    Exposure is summed over the pool's reported months up to the book month,
    using the monthly market rate of each month.  Speeds are computed once for
    pools of equal age, coupon and exposure, at each different rate of a month.
    """
    from poolspeed.operators import adjustments as AD
    book = Book(spark, root)
    model = book.model(*model_key)
    monthly = MK.market_rate_monthly(book.tables.market_rates)
    history = MK.refi_incentive_history(book.current("wac"), monthly)
    exposure = AD.burnout_exposure(history, ts(book.book_month))
    pools = book.pool_batch.join(exposure, "pool_id", "left")
    inc = PR.refi_incentive(PR.alike(pools, "age", "wac", "burnout", "itm_months"),
                            PR.rates_alike(book.rates(horizon)), horizon)
    r = AD.BURNOUT_RATE if rate is None else rate
    cpr = AD.burnout_scurve_cpr(F.col("incentive"), F.col("loan_month"), model, F.col("burnout"), r)
    base = S.scurve_cpr("incentive", "loan_month", model.floor, model.ceiling, model.midpoint,
                        model.steepness, model.seasoning_months)
    out = (inc.withColumn("cpr", cpr).withColumn("smm", S.cpr_to_smm("cpr"))
              .withColumn("base_cpr", base)
              .withColumn("burnout", F.coalesce("burnout", F.lit(0.0)))
              .withColumn("itm_months", F.coalesce("itm_months", F.lit(0).cast("long"))))
    return PR.each_scenario(PR.each_pool(out)).select(
        "pool_id", "scenario_id", "t", "incentive", "burnout", "itm_months", "base_cpr", "smm", "cpr")
