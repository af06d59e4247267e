"""Scenario rate paths: ingest and coverage checks.

A scenario is one monthly mortgage-rate path indexed by month offset ``t``.
Paths arrive as rows (scenario_id, t, rate) or as arrays published and later
revised.  ``scenario_ingest`` makes one long table of both; ``scenario_check``
decides, for a horizon H, whether a path has exactly one valid rate for every
month in [0, H).  Projections only ever join paths that passed the check, so
a gap can never silently drop months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.operators.projection import check_horizon


def latest_curves(curves: DataFrame) -> DataFrame:
    """Per scenario_id, the array row with the latest published_at."""
    return (curves.groupBy("scenario_id")
            .agg(F.max_by(F.struct("curve_name", "mortgage_rate"), "published_at").alias("_c"))
            .select("scenario_id", F.col("_c.curve_name").alias("curve_name"),
                    F.col("_c.mortgage_rate").alias("mortgage_rate")))


def scenario_ingest(paths: DataFrame, curves: DataFrame) -> DataFrame:
    """Long (scenario_id, t, mortgage_rate, source) rows from both deliveries."""
    rows = (paths.select("scenario_id", "t", "mortgage_rate").distinct()
            .withColumn("source", F.lit("rows")))
    arr = (latest_curves(curves)
           .select("scenario_id", F.posexplode("mortgage_rate").alias("t", "mortgage_rate"))
           .withColumn("t", F.col("t").cast("int"))
           .withColumn("source", F.lit("array")))
    return rows.unionByName(arr)


def scenario_check(long_rates: DataFrame, horizon: int,
                   requested_ids: DataFrame | None = None) -> DataFrame:
    """Status per scenario for horizon H: OK, SHORT_PATH, INVALID_ARG or UNSUPPORTED.

    Only months in [0, H) count.  A month with a null or NaN rate, or two
    different rates, is INVALID_ARG; a month with no row is SHORT_PATH.
    Requested ids that have no path at all are UNSUPPORTED.
    """
    h = check_horizon(horizon)
    in_h = (F.col("t") >= 0) & (F.col("t") < h)
    r = F.col("mortgage_rate")
    per_month = (long_rates.where(in_h)
                 .groupBy("scenario_id", "t")
                 .agg(F.max(F.when(r.isNull() | F.isnan(r), 1).otherwise(0)).alias("_bad"),
                      F.count_distinct(r).alias("_n_rates")))
    per_scen = (per_month.groupBy("scenario_id")
                .agg(F.count(F.lit(1)).alias("n_months"),
                     F.max(F.when((F.col("_bad") == 1) | (F.col("_n_rates") > 1), 1)
                           .otherwise(0)).alias("_invalid")))
    ids = long_rates.select("scenario_id").distinct()
    out = (ids.join(per_scen, "scenario_id", "left")
           .select("scenario_id",
                   F.coalesce(F.col("n_months"), F.lit(0)).cast("long").alias("n_months"),
                   F.when(F.col("_invalid") == 1, F.lit("INVALID_ARG"))
                    .when(F.coalesce(F.col("n_months"), F.lit(0)) < h, F.lit("SHORT_PATH"))
                    .otherwise(F.lit("OK")).alias("status")))
    if requested_ids is not None:
        missing = (requested_ids.where(F.col("scenario_id").isNotNull())
                   .select("scenario_id").distinct()
                   .join(ids, "scenario_id", "left_anti")
                   .select("scenario_id", F.lit(0).cast("long").alias("n_months"),
                           F.lit("UNSUPPORTED").alias("status")))
        out = out.unionByName(missing)
    return out


def valid_rates(long_rates: DataFrame, horizon: int, set_names: DataFrame | None = None) -> DataFrame:
    """Rates of scenarios whose path is OK for horizon H, months t < H only.

    Each (scenario_id, t) then has exactly one rate.
    """
    h = check_horizon(horizon)
    ok = scenario_check(long_rates, h).where(F.col("status") == "OK").select("scenario_id")
    rates = (long_rates.where((F.col("t") >= 0) & (F.col("t") < h))
             .select("scenario_id", "t", "mortgage_rate").distinct())
    return rates.join(ok, "scenario_id", "left_semi")


def rates_with_reach(long_rates: DataFrame) -> DataFrame:
    """Usable rates with ``reach``: the longest horizon that the scenario is OK for.

    A month is usable when it has one rate that is a number; the path reaches
    as far as months from 0 on are usable without a gap.
    """
    r = F.col("mortgage_rate")
    months = (long_rates.where("t >= 0").groupBy("scenario_id", "t")
              .agg(F.min(r).alias("mortgage_rate"), F.count_distinct(r).alias("_rates"),
                   F.max(r.isNull() | F.isnan(r)).alias("_bad"))
              .where((F.col("_rates") == 1) & ~F.col("_bad")))
    path = Window.partitionBy("scenario_id")
    nth = F.row_number().over(path.orderBy("t")) - 1
    return (months.withColumn("_nth", nth).where(F.col("_nth") == F.col("t"))
            .withColumn("reach", F.count(F.lit(1)).over(path))
            .select("scenario_id", "t", "mortgage_rate", "reach"))


def mean_paths(rates: DataFrame) -> DataFrame:
    """Mean rates of each set's scenarios, over those that reach far enough.

    ``rates`` has set_name and the columns of ``rates_with_reach``.  A path
    averages the scenarios of its ``reach`` or a longer one, and serves horizons
    above ``below``, the next shorter reach in the set.
    """
    sums = rates.groupBy("set_name", F.col("reach").alias("_own"), "t").agg(
        F.sum("mortgage_rate").alias("_sum"), F.count("*").alias("_n"))
    shorter = F.lag("reach", 1, 0).over(Window.partitionBy("set_name").orderBy("reach"))  # a row for each reach
    reaches = rates.select("set_name", "reach").distinct().withColumn("below", shorter)
    return (sums.join(reaches, "set_name").where((F.col("_own") >= F.col("reach")) & (F.col("t") < F.col("reach")))
            .groupBy("set_name", "reach", "below", "t").agg((F.sum("_sum") / F.sum("_n")).alias("mortgage_rate"))
            .withColumn("scenario_id", F.concat_ws(":", "reach", "set_name")))


def scenario_summary(paths: DataFrame, curves: DataFrame, long_rates: DataFrame,
                     horizon: int = 360) -> DataFrame:
    """Per scenario: source, set, curve name, months, rate range and status."""
    h = check_horizon(horizon)
    r = F.col("mortgage_rate")
    in_h = (F.col("t") >= 0) & (F.col("t") < h)
    stats = (long_rates.groupBy("scenario_id")
             .agg(F.first("source").alias("source"),
                  F.count_distinct(F.when(in_h, F.col("t"))).alias("n_months"),
                  F.min(F.when(in_h & r.isNotNull() & ~F.isnan(r), r)).alias("min_rate"),
                  F.max(F.when(in_h & r.isNotNull() & ~F.isnan(r), r)).alias("max_rate")))
    sets = paths.groupBy("scenario_id").agg(F.first("set_name").alias("set_name"))
    names = latest_curves(curves).select(
        "scenario_id", F.regexp_replace("curve_name", r"^\s+|\s+$", "").alias("curve_name"))
    status = scenario_check(long_rates, h).select("scenario_id", "status")
    return (stats.join(sets, "scenario_id", "left")
            .join(names, "scenario_id", "left")
            .join(status, "scenario_id", "left")
            .select("scenario_id", "source", "set_name", "curve_name",
                    F.col("n_months").cast("long"), "min_rate", "max_rate", "status"))
