"""Observed-speed jobs over the current tape records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions.months import add_months_ts, ts
from poolspeed.operators import observed as O
from poolspeed.operators import tape_statistics as TS
from poolspeed.plans.context import BOOK_MONTH, Book


def _speeds(book: Book) -> DataFrame:
    return O.observed_speeds(book.current("issuer", "age", "balance", "unscheduled_principal"))


def observed_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Observed SMM and CPR per pool-month."""
    return _speeds(Book(spark, root)).select("pool_id", "as_of", "issuer", "age", "smm", "cpr")


def observed_cpr_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 1-, 3- and 12-month observed CPR per pool-month."""
    sp = _speeds(Book(spark, root)).select("pool_id", "as_of", "smm")
    return O.observed_cpr_rolling(sp).select("pool_id", "as_of", "cpr_1m", "cpr_3m", "cpr_12m")


def issuer_speed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate observed speed and balance per issuer and month."""
    recs = Book(spark, root).current("issuer", "balance", "unscheduled_principal")
    return O.issuer_speed_summary(recs).select(
        "issuer", "as_of", "n_pools", "balance", "smm", "cpr")


def psa_equivalent_speed(spark: SparkSession, root: str) -> DataFrame:
    """Observed CPR as a PSA multiple at the reported age."""
    return O.psa_equivalent_speed(_speeds(Book(spark, root))).select(
        "pool_id", "as_of", "age", "cpr", "psa_speed")


def fitted_psa_speed(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares PSA speed per pool over its history."""
    rows = O.psa_equivalent_speed(_speeds(Book(spark, root)))
    return O.fitted_psa_speed(rows)


def coupon_vintage_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Speeds by product, coupon, vintage and reporting month."""
    recs = Book(spark, root).current("product", "age", "note_rate", "balance", "unscheduled_principal")
    return O.coupon_vintage_cohorts(recs).select(
        "product", "coupon", "vintage", "as_of", "n_pools", "balance", "smm", "cpr")


def top_fast_pools(spark: SparkSession, root: str, as_of: str = BOOK_MONTH, k: int = 10) -> DataFrame:
    """Each issuer's fastest pools by 3-month CPR in the latest month."""
    month = ts(as_of)
    recent = (Book(spark, root).current("issuer", "age", "balance", "unscheduled_principal")
              .where(F.col("as_of").between(add_months_ts(month, -2), month)))  # all that 3 months need
    sp = O.observed_speeds(recent).select("pool_id", "as_of", "issuer", "smm")
    rolling = O.observed_cpr_rolling(sp)
    return O.top_fast_pools(rolling, as_of, k)


def observed_cpr_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of observed CPR per month."""
    return O.observed_cpr_quantiles(_speeds(Book(spark, root)))


def empirical_seasoning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Observed speed by month of loan life, with the PSA speed it implies."""
    recs = Book(spark, root).current("age", "balance", "unscheduled_principal")
    return O.empirical_seasoning_curve(recs).select(
        "age", "n_records", "smm", "cpr", "psa_speed")


def pool_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """Share of pools that survives to each month of loan life, by product and vintage."""
    lives = TS.pool_lives(Book(spark, root).current("product", "age", "balance"))
    return TS.survival_curves(lives)
