"""Streaming pool state kept in Spark's state store.

Each pool's current state is a streaming aggregation keyed by pool_id: the
greatest record by (as_of, received_at, file_name, line_no), the earliest
month and the set of reported months.  The aggregation state lives in the
state store and, in update mode, a micro-batch emits only the pools it
touched, already merged with their stored state.  The sink writes each
batch's changes as its own partition (rewritten, not appended, when a batch
is replayed), and the current table is the newest change per pool.  Work per
batch is proportional to the batch, not to the whole book, and stays in the
JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.operators import state as ST


def stream_pool_state_changes(tapes: DataFrame) -> DataFrame:
    """Per micro-batch, the merged state of every pool the batch touches."""
    return ST.pool_state_view(ST.pool_state_delta(tapes))


def current_pool_state(changes: DataFrame) -> DataFrame:
    """The newest change per pool (a pool changes at most once per batch)."""
    w = Window.partitionBy("pool_id").orderBy(F.col("batch").desc())
    latest = changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select("pool_id", "as_of", *ST.STATE_FIELDS, "first_as_of",
                         F.col("n_months").cast("long").alias("n_months"))
