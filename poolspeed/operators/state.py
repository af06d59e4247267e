"""Current state per pool, kept by an idempotent merge.

A pool's state is the record of its latest reporting month (ties within a
month resolved like the tape dedup: latest received_at, then file_name, then
line_no), its first reporting month and the set of months it reported.  The
merge of two states takes the greater record, the earlier first month and
the union of month sets.  That merge is associative, commutative and
idempotent, so loading tapes in any split, in any order, or replaying a batch
after a restart always ends in the same table and never double counts
months.  A pool's month set is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.text import norm_code

STATE_FIELDS = ["issuer", "age", "original_term", "balance", "wac", "note_rate"]
_ORDER = ["as_of", "received_at", "file_name", "line_no"]
STATE_SCHEMA = (
    "pool_id bigint, best struct<as_of: timestamp_ntz, received_at: timestamp_ntz, file_name: string,"
    " line_no: bigint, issuer: string, age: bigint, original_term: bigint, balance: double,"
    " wac: double, note_rate: double>, first_as_of timestamp_ntz, months array<timestamp_ntz>")


def pool_state_delta(tapes: DataFrame) -> DataFrame:
    """State of each pool seen in a batch of raw tape rows."""
    rec = F.struct(*[F.col(c) for c in _ORDER],
                   *[(norm_code("issuer").alias("issuer") if c == "issuer" else F.col(c))
                     for c in STATE_FIELDS])
    return (tapes.groupBy("pool_id")
            .agg(F.max(rec).alias("best"),
                 F.min("as_of").alias("first_as_of"),
                 F.array_sort(F.collect_set("as_of")).alias("months")))


def merge_pool_state(stored: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Merge a batch's states into the stored states (idempotent)."""
    both = delta if stored is None else stored.select(*delta.columns).unionByName(delta)
    return (both.groupBy("pool_id")
            .agg(F.max("best").alias("best"),
                 F.min("first_as_of").alias("first_as_of"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("months")))).alias("months")))


def pool_state_view(state: DataFrame) -> DataFrame:
    """The published columns of the state table."""
    return state.select(
        "pool_id", F.col("best.as_of").alias("as_of"),
        *[F.col(f"best.{c}").alias(c) for c in STATE_FIELDS],
        "first_as_of", F.size("months").cast("long").alias("n_months"))


def newest_state(changes: DataFrame) -> DataFrame:
    """Per pool, the state of its newest change partition (column ``batch``).

    A pool changes at most once per upsert, so each pool's group holds one
    row per upsert that touched it.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("pool_id").orderBy(F.col("batch").desc())
    return (changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("pool_id", "best", "first_as_of", "months"))
