"""Projected principal and interest cash flows of level-pay pools.

Month t of a pool with n = original_term - age remaining months, balance
B_t, monthly coupon r = wac / 12 and SMM s_t pays

    scheduled_t = B_t * r / ((1 + r)^(n - t) - 1)      (B_t / (n - t) when r = 0)
    prepaid_t   = s_t * (B_t - scheduled_t)
    interest_t  = B_t * note_rate / 12
    B_(t+1)     = B_t - scheduled_t - prepaid_t.

Because B_(t+1) = B_t * (1 - scheduled share) * (1 - s_t), the recurrence has
the closed form B_t = B_0 * A_t * prod_(u<t) (1 - s_u) with the amortization
factor A_t = ((1+r)^n - (1+r)^t) / ((1+r)^n - 1) (or (n - t) / n when r = 0).
The running product is a per-pool window over at most n rows, so every month
is computed in parallel with no sequential loop; A_n = 0 retires the balance
exactly in the last month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.operators.projection import spread


def cashflow_grid(pools: DataFrame) -> DataFrame:
    """One row per pool and remaining month t in [0, original_term - age)."""
    n = F.col("original_term") - F.col("age")
    return (spread(pools.where(n > 0))
            .withColumn("_n", n)
            .withColumn("t", F.explode(F.sequence(F.lit(0), (F.col("_n") - 1).cast("int"))))
            .withColumn("loan_month", S.loan_month("age", "t")))


def amortize(grid: DataFrame, smm: str = "smm", keys: tuple[str, ...] = ("pool_id",)) -> DataFrame:
    """Add opening balance, scheduled, prepaid, interest and closing balance.

    ``keys`` name one cash-flow path (a pool, or a pool under one scenario);
    the running survival product is a window over each path's months.
    """
    r = F.col("wac") / F.lit(12.0)
    n = F.col("_n").cast("double")
    t = F.col("t").cast("double")
    g = F.lit(1.0) + r

    def factor(k):
        return F.when(r == 0, (n - k) / n).otherwise((F.pow(g, n) - F.pow(g, k)) / (F.pow(g, n) - F.lit(1.0)))

    w = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.col(smm)
    # Through month t: running sum of log(1 - smm) and count of fully prepaid
    # months; both use one frame, so Spark computes them in one window pass.
    term = F.when(s < 1, F.log1p(-s)).otherwise(F.lit(0.0))
    dead_now = F.when(s >= 1, 1).otherwise(0)
    out = (grid.withColumn("_term", term).withColumn("_dn", dead_now)
           .withColumn("_ls", F.sum("_term").over(w))
           .withColumn("_dead", F.sum("_dn").over(w))
           .withColumn("_ls_prev", F.col("_ls") - F.col("_term"))
           .withColumn("_dead_prev", F.col("_dead") - F.col("_dn")))
    surv_prev = F.when(F.col("_dead_prev") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_ls_prev")))
    surv = F.when(F.col("_dead") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_ls")))
    b0 = F.col("balance")
    opening = b0 * factor(t) * surv_prev
    m = n - t
    sched = F.when(r == 0, F.col("opening_balance") / m).otherwise(
        F.col("opening_balance") * r / (F.pow(g, m) - F.lit(1.0)))
    return (out.withColumn("opening_balance", opening)
               .withColumn("scheduled_principal", sched)
               .withColumn("prepaid_principal",
                           s * (F.col("opening_balance") - F.col("scheduled_principal")))
               .withColumn("interest", F.col("opening_balance") * F.col("note_rate") / F.lit(12.0))
               .withColumn("closing_balance", b0 * factor(t + F.lit(1.0)) * surv)
               .drop("_term", "_dn", "_ls", "_dead", "_ls_prev", "_dead_prev"))


def projected_cashflows(pools: DataFrame, speed: float = 1.0) -> DataFrame:
    """Cash flows of every pool to maturity under PSA at ``speed``."""
    grid = cashflow_grid(pools)
    grid = grid.withColumn("cpr", S.psa_cpr(float(speed), F.col("loan_month"))) \
               .withColumn("smm", S.cpr_to_smm("cpr"))
    return amortize(grid)


def weighted_average_life(flows: DataFrame) -> DataFrame:
    """WAL in years from principal flows, for pools with positive total principal."""
    prin = F.col("scheduled_principal") + F.col("prepaid_principal")
    agg = (flows.groupBy("pool_id")
           .agg(F.sum((F.col("t") + 1) * prin).alias("_tw"), F.sum(prin).alias("_p"),
                F.count(F.lit(1)).alias("n_months")))
    return (agg.where(F.col("_p") > 0)
            .select("pool_id", (F.col("_tw") / F.col("_p") / F.lit(12.0)).alias("wal_years"),
                    "n_months"))
