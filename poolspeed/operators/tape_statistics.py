"""Statistics of tapes that are still incomplete, and of pools that leave them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.months import month_index
from poolspeed.functions.speeds import valid_age
from poolspeed.operators.tapes import ORDER_COLUMNS, delivered_lines

TOTALS = ["n_pools", "balance", "prepaid"]


def pool_lives(records: DataFrame) -> DataFrame:
    """Each pool's cohort and the ages between which it was observed.

    A pool's origin is the month that most of its valid ages point to, ties
    to the earliest.  Ages are calendar months since then.  ``paid_off`` tells
    whether its last record shows no balance; any other end is a censored
    life.  Pools without a valid age have no origin and are left out.
    """
    month = month_index("as_of").cast("long")
    votes = (records.where(valid_age("age")).groupBy("pool_id", (month - F.col("age")).alias("origin"))
             .agg(F.count("*").alias("n")))
    origins = votes.groupBy("pool_id").agg(F.max_by("origin", F.struct("n", -F.col("origin"))).alias("origin"))
    seen = records.groupBy("pool_id").agg(
        F.min(month).alias("first"), F.max(month).alias("last"),
        F.max_by(F.struct("product", F.coalesce(F.col("balance") == 0, F.lit(False)).alias("paid_off")), "as_of").alias("end"))
    return seen.join(origins, "pool_id").select(
        "pool_id", "end.product", F.floor(F.col("origin") / 12).cast("int").alias("vintage"),
        (F.col("first") - F.col("origin")).alias("first_age"), (F.col("last") - F.col("origin")).alias("last_age"),
        "end.paid_off")


def survival_curves(lives: DataFrame) -> DataFrame:
    """Share of each cohort's pools that survives to each age, from censored lives.

    Equal lives are counted before they are laid out by age, so the expansion
    depends on the calendar and not on the number of pools.
    """
    cohort = ["product", "vintage"]
    alike = lives.groupBy(*cohort, "first_age", "last_age", "paid_off").agg(F.count("*").alias("n"))
    ages = (alike.withColumn("age", F.explode(F.sequence("first_age", "last_age")))
            .groupBy(*cohort, "age")
            .agg(F.sum("n").alias("n_at_risk"),
                 F.sum(F.when(F.col("paid_off") & (F.col("age") == F.col("last_age")), F.col("n")).otherwise(0))
                 .alias("n_paid_off")))
    so_far = Window.partitionBy(*cohort).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ages.withColumn("survival", F.product(1 - F.col("n_paid_off") / F.col("n_at_risk")).over(so_far))


def delayed_totals(tapes: DataFrame) -> DataFrame:
    """Totals of each reporting month as they stood ``delay`` months later.

    Each delivery counts from its own delay until a later one replaces it, so
    all delays come from one pass over the deliveries.  Months with no
    delivery by some delay have no row for it.
    """
    delay = F.greatest(month_index("received_at") - month_index("as_of"), F.lit(0))
    lines = delivered_lines(tapes, ["pool_id", "as_of", "received_at", "balance", "unscheduled_principal"])
    order = Window.partitionBy("pool_id", "as_of").orderBy(*ORDER_COLUMNS)
    versions = lines.withColumn("delay", delay).withColumn("until", F.lead("delay").over(order))
    spans = (versions.where("until IS NULL OR delay < until").groupBy("as_of", "delay", "until")
             .agg(F.count("*").alias("n_pools"), F.coalesce(F.sum("balance"), F.lit(0.0)).alias("balance"),
                  F.coalesce(F.sum("unscheduled_principal"), F.lit(0.0)).alias("prepaid")))
    longest = spans.agg(F.max("delay").alias("longest"))  # one row
    return (spans.join(F.broadcast(longest))
            .withColumn("delay", F.explode(F.expr("sequence(delay, coalesce(until - 1, longest))")))
            .groupBy("as_of", "delay").agg(*[F.sum(c).alias(c) for c in TOTALS]))


def completed(totals: DataFrame, latest: DataFrame) -> DataFrame:
    """Estimate each month's final totals from how earlier months grew.

    The growth from one delay to the next is taken over all months that have
    reached it by ``latest`` (one row with the month number ``now``).  Both
    tables are bounded by the calendar.
    """
    steps = totals.join(F.broadcast(latest)).withColumn("left", F.col("now") - month_index("as_of"))
    # A month without a delivery by some delay has totals of 0 there.
    before = steps.select("as_of", (F.col("delay") + 1).alias("delay"), *[F.col(c).alias(f"_{c}") for c in TOTALS])

    def growth(c: str) -> Column:
        return F.when(F.sum(f"_{c}") != 0, F.coalesce(F.sum(c), F.lit(0)) / F.sum(f"_{c}")).otherwise(1.0).alias(f"f_{c}")

    factors = (steps.where("delay > 0 AND delay <= left").join(before, ["as_of", "delay"], "left")
               .groupBy((F.col("delay") - 1).alias("step")).agg(*map(growth, TOTALS)))
    newest = steps.groupBy("as_of", "left").agg(*[F.max_by(c, "delay").alias(c) for c in TOTALS])
    grown = (newest.join(F.broadcast(factors), F.col("step") >= F.col("left"), "left")
             .groupBy("as_of", *TOTALS).agg(*[F.coalesce(F.product(f"f_{c}"), F.lit(1.0)).alias(f"f_{c}") for c in TOTALS]))
    return grown.select("as_of", *TOTALS, *[(F.col(c) * F.col(f"f_{c}")).alias(f"{c}_final") for c in TOTALS])


def balance_breaks(records: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Records whose balance does not follow from the month before and the principal paid.

    Only records of neighbouring calendar months are compared, and only where
    all four amounts are known.
    """
    months = Window.partitionBy("pool_id").orderBy("as_of")
    pairs = (records.withColumn("prev_balance", F.lag("balance").over(months))
             .withColumn("_since", month_index("as_of") - F.lag(month_index("as_of")).over(months)))
    gap = F.col("balance") - (F.col("prev_balance") - F.col("scheduled_principal") - F.col("unscheduled_principal"))
    return (pairs.where("_since = 1").withColumn("gap", F.round(gap, 2)).where(F.abs("gap") > tolerance)
            .select("pool_id", "as_of", "prev_balance", "balance", "gap"))
