"""Repairing tape fields from the other months of the same pool."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.functions.months import month_index

#: Fields that stay the same over a pool's life, or move slowly.
TERMS = ["original_term", "wac", "note_rate"]
#: Fields tied by: balance = last month's balance - scheduled - unscheduled principal.
AMOUNTS = ["balance", "scheduled_principal", "unscheduled_principal"]
FIELDS = ["age", *TERMS, *AMOUNTS]


def _nearest(value: Column) -> Column:
    """``value``, or where it is null that of the nearest month with one; the earlier of two."""
    pool = Window.partitionBy("pool_id")
    known = F.when(value.isNotNull(), F.struct(F.col("_month").alias("month"), value.alias("value")))
    past = (Window.unboundedPreceding, -1)
    before = F.last(known, ignorenulls=True).over(pool.orderBy("as_of").rowsBetween(*past))
    after = F.last(known, ignorenulls=True).over(pool.orderBy(F.desc("as_of")).rowsBetween(*past))
    later = before.isNull() | (after["month"] - F.col("_month") < F.col("_month") - before["month"])
    return F.coalesce(value, F.when(later, after["value"]), before["value"])


def _amount(solved: Column) -> Column:
    """A solved amount in cents, or null if it is negative."""
    cents = F.round(solved, 2)
    return F.when(cents >= 0, cents)


def repaired(records: DataFrame) -> DataFrame:
    """Tape records with their fields repaired, and ``repairs``: what changed.

    Needs one row for each pool_id and as_of with ``FIELDS``.  Every repair
    rests on delivered values only.

    * age counts the calendar months since the pool's origin, the month that
      most of its records with a valid age agree on (the earliest of several).
    * original_term, wac and note_rate come from the nearest month that has
      them; a rate of 0 counts as missing.
    * A missing balance or principal payment follows from the other amounts
      and the previous month's balance, a balance also from the next month.

    What no other month tells is null.  ``repairs`` lists each field that got a
    new value, with the delivered one.
    """
    pool = Window.partitionBy("pool_id")  # one row for each month of a pool's life
    months = pool.orderBy("as_of")
    month = F.col("_month")
    known = {c: F.when(~F.isnan(c), F.col(c)) for c in ["wac", "note_rate", *AMOUNTS]}
    known |= {c: F.when(known[c] != 0, known[c]) for c in ["wac", "note_rate"]}
    known["original_term"] = F.col("original_term")
    balance, scheduled, unscheduled = (known[c] for c in AMOUNTS)

    rows = (records.select("pool_id", "as_of", *FIELDS, month_index("as_of").alias("_month"))
            .withColumn("_origin", F.when(S.valid_age(), month - F.col("age")))
            .withColumn("_owed", F.when(F.lag("_month").over(months) == month - 1, F.lag(balance).over(months)))
            .withColumn("_next", F.when(F.lead("_month").over(months) == month + 1,
                                        F.lead(balance + scheduled + unscheduled).over(months))))
    owed, age = F.col("_owed"), month - F.mode("_origin", True).over(pool)
    new = {
        "age": F.when(age < 0, 0).otherwise(age).cast("long"),
        **{c: _nearest(known[c]) for c in TERMS},
        "balance": F.coalesce(balance, _amount(owed - scheduled - unscheduled), _amount(F.col("_next"))),
        "scheduled_principal": F.coalesce(scheduled, _amount(owed - balance - unscheduled)),
        "unscheduled_principal": F.coalesce(unscheduled, _amount(owed - balance - scheduled)),
    }
    rows = rows.withColumns({f"_new_{c}": value for c, value in new.items()})

    def change(c: str) -> Column:
        value = F.col(f"_new_{c}")
        return F.when(value.isNotNull() & ~value.eqNullSafe(F.col(c)), F.struct(
            F.lit(c).alias("field"), F.col(c).cast("double").alias("delivered"), value.cast("double").alias("repaired")))

    return rows.select("pool_id", "as_of", *[F.col(f"_new_{c}").alias(c) for c in FIELDS],
                       F.array_compact(F.array(*map(change, FIELDS))).alias("repairs"))
