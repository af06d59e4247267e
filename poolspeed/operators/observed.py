"""Observed prepayment speeds measured from tape records.

A pool-month's observed SMM is prepaid principal over the balance left after
scheduled principal (balance + prepaid).  Aggregates over many pools sum
numerators and denominators separately, so they are balance-weighted by
construction rather than a mean of pool speeds.  Windows here run per pool
over tape records, which hold at most one row per pool and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.functions.months import month_index


def observed_smm_col():
    """Observed SMM of a record (see ``speeds.observed_smm``)."""
    return S.observed_smm()


def observed_speeds(records: DataFrame) -> DataFrame:
    """smm and cpr per tape record (not clamped)."""
    return (records
            .withColumn("smm", S.observed_smm())
            .withColumn("cpr", S.smm_to_cpr("smm")))


def speed_aggregates(prefix: str = "") -> list:
    """Balance-weighted aggregate SMM parts over records with both inputs."""
    both = F.col("balance").isNotNull() & F.col("unscheduled_principal").isNotNull()
    return [
        F.sum(F.when(both, F.col("unscheduled_principal"))).alias(prefix + "_num"),
        F.sum(F.when(both, F.col("balance") + F.col("unscheduled_principal"))).alias(prefix + "_den"),
    ]


def finish_speed(df: DataFrame, prefix: str = "") -> DataFrame:
    """Turn the summed parts into smm and cpr columns."""
    smm = S.ratio_smm(F.col(prefix + "_num"), F.col(prefix + "_den"))
    return (df.withColumn("smm", smm).withColumn("cpr", S.smm_to_cpr("smm"))
              .drop(prefix + "_num", prefix + "_den"))


def issuer_speed_summary(records: DataFrame) -> DataFrame:
    """Per issuer and reporting month: records, balance and aggregate speed."""
    agg = (records.groupBy("issuer", "as_of")
           .agg(F.count(F.lit(1)).alias("n_pools"),
                F.coalesce(F.sum("balance"), F.lit(0.0)).alias("balance"),
                *speed_aggregates()))
    return finish_speed(agg)


def _window_product(k: int):
    """Frame over the pool's records for as_of and the k - 1 months before."""
    return (Window.partitionBy("pool_id").orderBy("_m")
            .rangeBetween(-(k - 1), 0))


def observed_cpr_rolling(speeds: DataFrame) -> DataFrame:
    """Trailing 1-, 3- and 12-month CPR per pool-month.

    A k-month value needs a record with a non-null SMM in each of the k
    calendar months; gaps give null, never a shorter window.  The product is
    folded exactly over the at most k factors in the frame.
    """
    df = speeds.withColumn("_m", month_index("as_of"))
    out = df.withColumn("cpr_1m", S.smm_to_cpr("smm"))
    for k in (3, 12):
        w = _window_product(k)
        factors = F.collect_list(F.when(F.col("smm").isNotNull(), F.lit(1.0) - F.col("smm"))).over(w)
        prod = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)
        full = F.size(factors) == F.lit(k)
        out = out.withColumn(
            f"cpr_{k}m",
            F.when(full, F.lit(1.0) - F.pow(prod, F.lit(12.0 / k))))
    return out.drop("_m")


def psa_equivalent_speed(speeds: DataFrame) -> DataFrame:
    """Observed CPR as a PSA multiple at the reported age (months 1..)."""
    age = F.col("age")
    keep = (F.col("cpr").isNotNull() & age.isNotNull() & (age >= 1)
            & (age <= F.lit(S.AGE_MAX)))
    return (speeds.where(keep)
            .withColumn("psa_speed",
                        F.col("cpr") / (F.lit(S.PSA_STEP) * F.least(age, F.lit(S.PSA_RAMP_MONTHS)))))


def fitted_psa_speed(psa_rows: DataFrame) -> DataFrame:
    """Least-squares PSA speed per pool: sum(b*c) / sum(b*b), b = 0.002*min(age, 30)."""
    b = F.lit(S.PSA_STEP) * F.least(F.col("age"), F.lit(S.PSA_RAMP_MONTHS))
    return (psa_rows.groupBy("pool_id")
            .agg((F.sum(b * F.col("cpr")) / F.sum(b * b)).alias("speed"),
                 F.count(F.lit(1)).alias("n_months"),
                 F.min("as_of").alias("first_as_of"),
                 F.max("as_of").alias("last_as_of")))


def coupon_vintage_cohorts(records: DataFrame) -> DataFrame:
    """Speeds by product, 0.5% coupon grid, origination year and month."""
    keep = F.col("note_rate").isNotNull() & S.valid_age("age")
    # Nearest point of the 0.005 grid, as k / 200 so it equals the decimal literal.
    coupon = F.round(F.col("note_rate") * F.lit(200.0)) / F.lit(200.0)
    # Year of the month ``age`` months before as_of, in long arithmetic (ages
    # can exceed 32 bits).
    vintage = F.floor((month_index("as_of").cast("long") - F.col("age")) / F.lit(12)).cast("int")
    agg = (records.where(keep)
           .select("product", "as_of", "balance", "unscheduled_principal",
                   coupon.alias("coupon"), vintage.alias("vintage"))
           .groupBy("product", "coupon", "vintage", "as_of")
           .agg(F.count(F.lit(1)).alias("n_pools"),
                F.sum("balance").alias("balance"),
                *speed_aggregates()))
    return finish_speed(agg)


def top_fast_pools(rolling: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Per issuer, the k pools with the highest 3-month CPR in month ``as_of``.

    ``row_number() <= k`` lets Spark keep only the top k per issuer in each
    task before the shuffle, so a large issuer moves k rows per task.
    """
    from poolspeed.functions.months import ts
    cand = rolling.where((F.col("as_of") == ts(as_of)) & F.col("cpr_3m").isNotNull())
    w = Window.partitionBy("issuer").orderBy(F.col("cpr_3m").desc(), F.col("pool_id").asc())
    return (cand.select("issuer", "pool_id", "cpr_3m")
            .withColumn("rank_no", F.row_number().over(w))
            .where(F.col("rank_no") <= k)
            .select("issuer", F.col("rank_no").cast("int"), "pool_id", "cpr_3m"))


def observed_cpr_quantiles(speeds: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th, 90th percentile of observed CPR per month (approximate).

    ``percentile_approx`` merges sketches built per task, so a month's
    values never gather in one place; rank error is about n / accuracy.
    """
    c = F.col("cpr")
    q = F.percentile_approx(c, [0.1, 0.5, 0.9], accuracy)
    return (speeds.where(c.isNotNull() & ~F.isnan(c))
            .groupBy("as_of")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("as_of", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def empirical_seasoning_curve(records: DataFrame) -> DataFrame:
    """Aggregate observed speed by month of loan life (the seasoning curve).

    Per reported age from 1: records, aggregate SMM and CPR, and the
    PSA speed that CPR implies at that age.  Comparing it with the PSA ramp
    shows how fast the book seasons.
    """
    age = F.col("age")
    agg = (records.where(age >= 1)
           .groupBy("age")
           .agg(F.count(F.lit(1)).alias("n_records"), *speed_aggregates()))
    out = finish_speed(agg)
    return out.withColumn(
        "psa_speed", F.col("cpr") / (F.lit(S.PSA_STEP) * F.least(age, F.lit(S.PSA_RAMP_MONTHS))))
