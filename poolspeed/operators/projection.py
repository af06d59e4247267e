"""Projection of prepayment speeds over a month grid.

A projection expands each pool to one row per month ``t`` in ``[0, H)`` and
computes SMM and CPR from the pool's age (PSA), a constant (CONST_CPR), or the
pool's coupon against a scenario's mortgage rate (REFI_SCURVE).  The
expansion is a ``Generate`` over a literal sequence, so the whole projection
is one pipelined stage with no shuffle after the month expansion; inputs are
spread over the cluster before expanding because the output is H times larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.session import cut_lineage

# Largest scenario rate table (scenario-months) joined by broadcast; larger
# ones are joined with a shuffle that AQE can split when skewed.
BROADCAST_RATE_ROWS = 2_000_000
# Pools that ``alike`` puts into one row, about.
POOLS_PER_ROW = 1000
# Pools, counted once per model, that ``speed_paths`` broadcasts at once.
BROADCAST_POOLS = 10_000_000


def check_horizon(horizon: int) -> int:
    """A horizon must be a positive number of months."""
    if horizon is None or int(horizon) <= 0:
        raise ValueError(f"at least one month must be projected, not {horizon!r}")
    return int(horizon)


@dataclass(frozen=True)
class ConstCpr:
    """Flat annual CPR, ignoring age and rates."""
    cpr: float
    model_version: int = 0
    model_id: str = "const_cpr"

    def __post_init__(self):
        c = float(self.cpr)
        if not (0.0 <= c <= 1.0):
            raise ValueError(f"a yearly speed is a share of the balance from 0 to 1, not {self.cpr!r}")


@dataclass(frozen=True)
class Psa:
    """PSA ramp at a speed multiple (1.0 = 100 PSA)."""
    speed: float = 1.0
    model_version: int = 0
    model_id: str = "psa"

    def __post_init__(self):
        s = float(self.speed)
        if not s >= 0.0:
            raise ValueError(f"a PSA multiple cannot be below zero or NaN: {self.speed!r}")


@dataclass(frozen=True)
class RefiSCurve:
    """Refinancing S-curve in the pool's incentive (wac - mortgage rate)."""
    floor: float
    ceiling: float
    midpoint: float
    steepness: float
    seasoning_months: float
    model_version: int = 0
    model_id: str = "refi"

    def __post_init__(self):
        vals = [self.floor, self.ceiling, self.midpoint, self.steepness, self.seasoning_months]
        if not all(v is not None and math.isfinite(float(v)) for v in vals):
            raise ValueError("S-curve fields must all be finite")
        if not (0.0 <= self.floor <= self.ceiling <= 1.0) or self.steepness < 0:
            raise ValueError("S-curve needs 0 <= floor <= ceiling <= 1 and steepness >= 0")


def spread(pools: DataFrame, key: str = "pool_id") -> DataFrame:
    """Hash-spread pools before a many-fold row expansion.

    The rows are few and small until then, so the number of tasks comes from
    the session's shuffle setting; adaptive planning would merge them.
    """
    return pools.repartition(int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def grouped(pools: DataFrame, *keys: str) -> DataFrame:
    """Pools that agree in ``keys`` as one pool with their balance and number ``n``.

    Speeds depend on such keys only, and cash flows are proportional to the
    balance, so sums over pools can be taken before months multiply the rows.
    pool_id is the smallest of the group.
    """
    return pools.groupBy(*keys).agg(F.sum("balance").alias("balance"), F.count(F.lit(1)).alias("n"),
                                    F.min("pool_id").alias("pool_id"))


def alike(pools: DataFrame, *keys: str, balance: bool = False) -> DataFrame:
    """Pools that agree in ``keys`` as rows with the array ``pools`` of their ids.

    Speeds are then computed once for all of them.  ``each_pool`` gives the
    pools their own rows again; equal speeds then stand next to each other,
    which column files store in little space.  Large groups are cut, so that
    no row or task holds too many pools.  A balance is added up.
    """
    sums = [F.sum("balance").alias("balance")] if balance else []
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*keys)) / POOLS_PER_ROW)
    return (pools.withColumn("_part", F.pmod(F.xxhash64("pool_id"), parts)).groupBy(*keys, "_part")
            .agg(F.min("pool_id").alias("pool_id"), F.sort_array(F.collect_list(F.struct("pool_id"))).alias("pools"), *sums)
            .drop("_part"))


def each_pool(rows: DataFrame) -> DataFrame:
    """One row for each pool of the rows that came from ``alike``."""
    return rows.withColumn("pool_id", F.explode("pools.pool_id")).drop("pools")


def seasoned(pools: DataFrame, model: RefiSCurve) -> DataFrame:
    """``pools`` with ages cut where seasoning ends, as the model's speeds no longer depend on them."""
    return pools.withColumn("age", F.least("age", F.lit(math.ceil(max(model.seasoning_months, 1)))))


def rate_levels(rates: DataFrame, *keys: str) -> DataFrame:
    """Different rates of each month with the number of ``scenarios`` that have them.

    A month's speed depends on its rate only, whichever scenario it is from.
    scenario_id is the smallest of them.
    """
    return rates.groupBy(*keys, "t", "mortgage_rate").agg(F.min("scenario_id").alias("scenario_id"),
                                                          F.count(F.lit(1)).alias("scenarios"))


def rates_alike(rates: DataFrame) -> DataFrame:
    """Different rates of each month with the array ``scenarios`` of the ids that have them.

    ``each_scenario`` gives the scenarios their own rows again.
    """
    return rates.groupBy("t", "mortgage_rate").agg(
        F.min("scenario_id").alias("scenario_id"), F.sort_array(F.collect_list("scenario_id")).alias("scenarios"))


def each_scenario(rows: DataFrame) -> DataFrame:
    """One row for each scenario of the rows that came from ``rates_alike``."""
    return rows.withColumn("scenario_id", F.explode("scenarios")).drop("scenarios")


def paired(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Every row with every row of a small ``table`` that has other columns.

    The table is broadcast up to BROADCAST_RATE_ROWS rows; a larger one is
    dealt to buckets of that size, each joined on its own key.
    """
    buckets = max(1, -(-table.count() // BROADCAST_RATE_ROWS))
    dealt = table.withColumn("_bucket", F.pmod(F.xxhash64(*table.columns), F.lit(buckets)).cast("int"))
    rows = rows.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return rows.join(F.broadcast(dealt) if buckets == 1 else dealt, "_bucket").drop("_bucket")


def month_grid(pools: DataFrame, horizon: int, spread_first: bool = True) -> DataFrame:
    """One row per pool and month t in [0, H) with loan_month = age + t + 1."""
    h = check_horizon(horizon)
    src = spread(pools) if spread_first else pools
    return (src.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(h - 1))))
               .withColumn("loan_month", S.loan_month("age", "t")))


def with_speeds(grid: DataFrame, cpr: Column) -> DataFrame:
    """Add smm and cpr columns from a CPR expression."""
    return grid.withColumn("cpr", cpr).withColumn("smm", S.cpr_to_smm("cpr"))


def project_const_cpr(pools: DataFrame, model: ConstCpr, horizon: int) -> DataFrame:
    """Constant CPR for every pool and month."""
    return with_speeds(month_grid(pools, horizon), F.lit(float(model.cpr)))


def project_psa(pools: DataFrame, model: Psa, horizon: int) -> DataFrame:
    """Age-aware PSA ramp, scaled by speed, CPR capped at 1."""
    return with_speeds(month_grid(pools, horizon), S.psa_cpr(float(model.speed), F.col("loan_month")))


def seasoning_ramp(grid: DataFrame, months: float) -> DataFrame:
    """Add ``season``: rises linearly to 1 over the first ``months`` of life."""
    return grid.withColumn("season", S.season("loan_month", float(months)))


def smm_matrix(pools: DataFrame, model: Psa, horizon: int) -> DataFrame:
    """Each pool's whole PSA SMM path as one array in month order."""
    h = check_horizon(horizon)
    speed = float(model.speed)
    path = F.transform(
        F.sequence(F.lit(0), F.lit(h - 1)),
        lambda t: S.cpr_to_smm(S.psa_cpr(speed, S.loan_month(F.col("age"), t))))
    return pools.select("pool_id", path.alias("smm"))


def scenario_rates(rates: DataFrame, horizon: int) -> DataFrame:
    """Rate rows (scenario_id, t, mortgage_rate, ...) with 0 <= t < H."""
    h = check_horizon(horizon)
    return rates.where((F.col("t") >= 0) & (F.col("t") < h))


def join_rates(grid: DataFrame, rates: DataFrame, on=("t",), how: str = "inner") -> DataFrame:
    """Line each pool-month up with every scenario's rate for that month.

    The rate table (scenarios x months) is broadcast when its checked row
    count is within BROADCAST_RATE_ROWS.  A larger table is cut into B
    buckets of scenarios of about that size: each pool-month is repeated
    once per bucket and the join runs on (t, bucket), so the pool x scenario
    product spreads over H * B join keys instead of piling onto H months.
    """
    on = list(on)
    n = rates.count()
    if n <= BROADCAST_RATE_ROWS:
        return grid.join(F.broadcast(rates), on, how)
    buckets = -(-n // BROADCAST_RATE_ROWS)
    r = rates.withColumn("_bucket", F.pmod(F.xxhash64("scenario_id"), F.lit(buckets)))
    g = grid.withColumn("_bucket", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.lit(buckets - 1).cast("long"))))
    out = g.join(r, on + ["_bucket"], how)
    if how == "left":
        # A left row must survive once when no bucket matched, not once per bucket.
        out = out.where(F.col("scenario_id").isNotNull() | (F.col("_bucket") == 0))
    return out.drop("_bucket")


def refi_incentive(pools: DataFrame, rates: DataFrame, horizon: int) -> DataFrame:
    """Per pool, scenario and month: the scenario's rate and wac - rate."""
    grid = month_grid(pools, horizon)
    return (join_rates(grid, scenario_rates(rates, horizon))
            .withColumn("incentive", F.col("wac") - F.col("mortgage_rate")))


def project_refi_scurve(pools: DataFrame, rates: DataFrame, model: RefiSCurve,
                        horizon: int) -> DataFrame:
    """S-curve speeds per pool, scenario and month."""
    inc = refi_incentive(pools, rates, horizon)
    cpr = S.scurve_cpr("incentive", "loan_month", model.floor, model.ceiling,
                       model.midpoint, model.steepness, model.seasoning_months)
    return with_speeds(inc, cpr)


def model_cpr(model_type: Column, param: Column, floor: Column, ceiling: Column,
              midpoint: Column, steepness: Column, seasoning: Column,
              loan_month_col: Column, incentive: Column) -> Column:
    """CPR chosen by a model-type column, for tables of many models."""
    return (F.when(model_type == "CONST_CPR", param)
             .when(model_type == "PSA", S.psa_cpr(param, loan_month_col))
             .when(model_type == "REFI_SCURVE",
                   S.scurve_cpr(incentive, loan_month_col, floor, ceiling, midpoint,
                                steepness, seasoning)))


def speed_paths(pools: DataFrame, models: DataFrame, rates: DataFrame, horizon: int,
                cpr: Callable[[int], Column]) -> DataFrame:
    """Stamped speeds of pools from ``alike`` with balances under all ``models``, with the months as arrays.

    A row has the speeds ``smm`` and ``cpr`` from month 0 on that all its
    ``pools`` have under one model and scenario.  ``cpr`` gives the speed of
    month t from the columns of the pools, the model ``_m`` and the scenario's
    ``rates``; models that are not REFI_SCURVE have null ``rates``.

    Scenarios are dealt to the tasks and the pools broadcast, so the product of
    both is never shuffled or sorted: a task makes all rows of a model_version
    and scenario_id, one after the other.
    """
    stamps = ["model_version", "scenario_id"]
    months = F.sort_array(F.collect_list(F.struct("t", "mortgage_rate")))["mortgage_rate"]
    paths = scenario_rates(rates, horizon).groupBy("scenario_id").agg(months.alias("rates"))
    models = models.withColumn("model_version", F.col("_m.model_version")).withColumn(
        "_driven", F.col("_m.model_type") == "REFI_SCURVE")
    versions = models.select("model_version", "_driven").distinct()
    runs = (versions.where("_driven").crossJoin(paths)
            .unionByName(versions.where("NOT _driven"), allowMissingColumns=True))
    # Models of the same pools stand together, so files hold the same ids next to each other.
    under = cut_lineage(paired(pools, models).sort("pool_id", "model_version"))
    buckets = max(1, -(-(under.agg(F.sum(F.size("pools"))).first()[0] or 0) // BROADCAST_POOLS))
    under = under.withColumn("_part", F.pmod(F.xxhash64("pool_id"), F.lit(buckets)).cast("int"))
    tasks = int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (runs.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
            .repartition(tasks, *stamps).sortWithinPartitions(*stamps))
    cells = runs.join(F.broadcast(under) if buckets == 1 else under, ["model_version", "_driven", "_part"])
    # One expression for each month is compiled; a function over an array would not be.
    each = range(check_horizon(horizon))
    return (cells.select("*", *[cpr(t).alias(f"_cpr{t}") for t in each])
            .withColumn("cpr", F.array(*[f"_cpr{t}" for t in each]))
            .withColumn("smm", F.array(*[S.cpr_to_smm(f"_cpr{t}") for t in each]))
            .select(F.col("_m.model_id").alias("model_id"), *stamps,
                    "pools", "balance", "smm", "cpr"))


def each_month(paths: DataFrame) -> DataFrame:
    """One row for each month ``t`` of the rows that came from ``speed_paths``."""
    months = F.posexplode(F.arrays_zip("smm", "cpr")).alias("t", "_speed")
    return (paths.select(*[c for c in paths.columns if c not in ("smm", "cpr")], months)
            .select("*", "_speed.smm", "_speed.cpr").drop("_speed"))


def project(pools: DataFrame, model, horizon: int, scenarios: DataFrame | None = None) -> DataFrame:
    """Project ``pools`` under one model: the formula is chosen by its type.

    Rate-driven models need ``scenarios`` (checked rates: scenario_id, t,
    mortgage_rate); rate-free models ignore them.  The result carries the
    model's stamps (model_id, model_version, and scenario_id where it applies).
    """
    if isinstance(model, ConstCpr):
        out = project_const_cpr(pools, model, horizon)
    elif isinstance(model, Psa):
        out = project_psa(pools, model, horizon)
    elif isinstance(model, RefiSCurve):
        if scenarios is None:
            raise ValueError("a rate-driven model needs scenarios")
        out = project_refi_scurve(pools, scenarios, model, horizon)
    else:
        raise ValueError(f"unknown model {model!r}")
    return audit_stamp(out, model)


def audit_stamp(df: DataFrame, model, scenario_id: int | None = None) -> DataFrame:
    """Stamp result rows with the model and scenario that produced them.

    A scenario_id column already on ``df`` (one per scenario) is kept;
    otherwise ``scenario_id`` is added, null for rate-free results.
    """
    out = (df.withColumn("model_id", F.lit(model.model_id))
             .withColumn("model_version", F.lit(int(model.model_version)).cast("long")))
    if "scenario_id" not in df.columns:
        out = out.withColumn("scenario_id", F.lit(scenario_id).cast("long"))
    return out
