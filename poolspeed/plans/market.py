"""Market-rate jobs: monthly rates, observed incentive, empirical S-curve, backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.operators import calibration as CAL
from poolspeed.operators import market as MK
from poolspeed.operators.observed import observed_smm_col
from poolspeed.operators.segments import segmented
from poolspeed.plans.context import Book

REFI_KEY = ("refi", 1)


def market_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """One clean market mortgage rate per month."""
    return MK.market_rate_monthly(Book(spark, root).tables.market_rates)


def _history(book: Book) -> DataFrame:
    monthly = MK.market_rate_monthly(book.tables.market_rates)
    recs = book.current("issuer", "age", "wac", "balance", "unscheduled_principal")
    return MK.refi_incentive_history(recs, monthly)


def refi_incentive_history(spark: SparkSession, root: str) -> DataFrame:
    """Each pool-month's coupon minus that month's market rate."""
    return _history(Book(spark, root)).select("pool_id", "as_of", "wac", "market_rate", "incentive")


def empirical_scurve(spark: SparkSession, root: str) -> DataFrame:
    """Observed speed of seasoned pool-months per 25 bp incentive bucket."""
    return MK.empirical_scurve(_history(Book(spark, root))).select(
        "bucket_bp", "n_records", "smm", "cpr")


def incentive_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Book pools and balance per incentive bucket against the book month's rate."""
    book = Book(spark, root)
    monthly = MK.market_rate_monthly(book.tables.market_rates)
    return MK.incentive_buckets(book.pool_batch, monthly)


def model_backtest(spark: SparkSession, root: str, model_key: tuple[str, int] = REFI_KEY) -> DataFrame:
    """Predicted versus observed speed per issuer and month at the rates of the time.

    The loan month of a historical record is its reported age.
    """
    book = Book(spark, root)
    m = book.model(*model_key)
    h = _history(book)
    age = F.col("age")
    w = F.col("balance") + F.col("unscheduled_principal")
    keep = (F.col("incentive").isNotNull() & S.valid_age("age") & F.col("balance").isNotNull()
            & F.col("unscheduled_principal").isNotNull() & (w > 0))
    cpr = S.scurve_cpr("incentive", age, m.floor, m.ceiling, m.midpoint, m.steepness,
                       m.seasoning_months)
    rows = h.where(keep).withColumn("_w", w).withColumn("_pred", S.cpr_to_smm(cpr))
    agg = (rows.groupBy("issuer", "as_of")
           .agg(F.count(F.lit(1)).alias("n_records"),
                F.sum("unscheduled_principal").alias("_u"),
                F.sum("_w").alias("_sw"),
                F.sum(F.col("_w") * F.col("_pred")).alias("_sp")))
    return agg.select("issuer", "as_of", "n_records",
                      (F.col("_u") / F.col("_sw")).alias("observed_smm"),
                      (F.col("_sp") / F.col("_sw")).alias("predicted_smm"),
                      (F.col("_sp") / F.col("_sw") - F.col("_u") / F.col("_sw")).alias("error"))


def scurve_training_rows(book: Book) -> DataFrame:
    """Seasoned pool-months with incentive, observed CPR y and weight w."""
    rows = MK.seasoned_with_incentive(_history(book))
    smm = observed_smm_col()
    return (rows.withColumn("y", S.smm_to_cpr(smm))
            .withColumn("w", F.col("balance") + F.col("unscheduled_principal"))
            .where(F.col("y").isNotNull() & (F.col("w") > 0))
            .select("incentive", "y", "w"))


def scurve_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Fit the S-curve's floor, ceiling, midpoint and steepness to observed speeds."""
    from poolspeed.session import cut_lineage
    book = Book(spark, root)
    train = scurve_training_rows(book)
    stats = cut_lineage(CAL.collapse(train))
    params = CAL.fit_scurve(stats)
    loss = CAL.scurve_loss(stats, params)
    return loss.select(*[F.lit(float(params[k])).alias(k) for k in
                         ("scurve_floor", "scurve_ceiling", "scurve_midpoint", "scurve_steepness")],
                       "loss", "n_records")


def speed_change_points(spark: SparkSession, root: str, model_key: tuple[str, int] = REFI_KEY) -> DataFrame:
    """Lasting changes in each issuer's speed that rates, coupons and age do not explain.

    What the model leaves unexplained is cut into segments of steady level.
    """
    excess = model_backtest(spark, root, model_key).withColumn("excess", -F.col("error"))
    return segmented(excess, "issuer", "as_of", "excess").withColumnRenamed("mean", "excess_smm")
