"""Tape cleaning and control jobs.

Monthly pool factor files come repeated, late and restated.  These jobs
resolve one current record per pool-month, conform and validate it, and
report on the deliveries themselves (per file, per issuer-month, per pool).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions.months import month_index, ts
from poolspeed.operators import pools as P
from poolspeed.operators import repair as RP
from poolspeed.operators import state as ST
from poolspeed.operators import tape_statistics as TS
from poolspeed.operators import tapes as TP
from poolspeed.plans.context import Book
from poolspeed.session import output_dir
from poolspeed.sources.store import committed, path_exists, write_table


def tape_dedup_latest(spark: SparkSession, root: str, out_dir: str | None = None,
                      deliveries: list[DataFrame] | None = None) -> DataFrame:
    """Keep a table of one current record per (pool_id, as_of), by reporting month.

    Without ``deliveries`` the table is made anew from all of pool_tapes.
    Otherwise each delivery is merged into the months that it touches, by the
    same rule, so any split, order or repeat of deliveries gives the same table.
    """
    path = f"{output_dir(spark, 'tape_dedup_latest', out_dir, root)}/records"
    if deliveries is None:
        write_table(TP.record_delta(Book(spark, root).tables.pool_tapes), path, ["as_of"])
    for rows in deliveries or []:
        delta = TP.record_delta(rows)
        if path_exists(spark, path):
            months = F.broadcast(rows.select("as_of").distinct())  # a row for each calendar month
            delta = TP.merge_records(_records(spark, path).join(months, "as_of", "left_semi"), delta)
        write_table(delta, path, ["as_of"], replace="partitions")
    return TP.record_view(_records(spark, path))


def _records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TP.DELTA_SCHEMA).parquet(path)


def pool_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every current tape record conformed to the pool schema."""
    return Book(spark, root).conformed


def pool_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every conformed record tagged 'OK' or 'INVALID_ARG' by its age."""
    return (P.pool_validate(Book(spark, root).conformed)
            .select("pool_id", "as_of", "age", "status", "detail"))


def tape_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Control report per delivered file."""
    return TP.tape_file_summary(Book(spark, root).tables.pool_tapes)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How late each issuer's monthly records arrive."""
    return TP.late_arrivals(Book(spark, root).tables.pool_tapes)


def restatement_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pool-months delivered more than once with different contents."""
    return TP.restatement_changes(Book(spark, root).tables.pool_tapes)


def pool_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pools reported under more than one pool code."""
    return TP.pool_code_conflicts(Book(spark, root).tables.pool_tapes)


def tape_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months missing inside each pool's reporting history."""
    return TP.tape_month_gaps(Book(spark, root).current())


def age_sequence_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Records whose loan age does not advance with the calendar."""
    return TP.age_sequence_breaks(Book(spark, root).current("age"))


def tape_ingest_summary(validated: DataFrame) -> DataFrame:
    """Per (as_of, issuer, status): records, pools and conformed balance."""
    return (validated.groupBy("as_of", "issuer", "status")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.lit(1)).alias("n_pools"),  # a pool has one record a month
                 F.sum("balance").alias("balance")))


CLEAN_SCHEMA = (
    "pool_id bigint, issuer string, age bigint, original_term bigint, balance double,"
    " wac double, note_rate double, status string, as_of timestamp_ntz")
QUARANTINE_SCHEMA = (
    "pool_id bigint, issuer string, age bigint, original_term bigint, balance double,"
    " wac double, note_rate double, status string, detail string, as_of timestamp_ntz")
_CLEAN_COLS = ["pool_id", "issuer", "age", "original_term", "balance", "wac", "note_rate",
               "status"]


def tape_ingest_write(book: Book, out: str, month: str | None = None) -> str:
    """Write OK records partitioned by as_of and the rest to a quarantine table.

    Without ``month`` both tables are replaced as a whole, so a rerun after
    a stop leaves them as one complete run would.  With ``month`` only that
    reporting month is read (the filter reaches the scan); its tables lie in
    a folder of their own, replaced as a whole even when no rows are left.
    Returns the clean path.
    """
    conformed = book.conformed
    if month:
        conformed = conformed.where(F.col("as_of") == ts(month))
        out = f"{out}/{month}"
    write_table(P.pool_validate(conformed).select(*_CLEAN_COLS, "detail", "as_of"),
                f"{out}/validated", ["as_of"])
    validated = read_quarantine(book.spark, f"{out}/validated")
    clean = validated.where(F.col("status") == "OK").select(*_CLEAN_COLS, "as_of")
    quarantine = validated.where(F.col("status") != "OK").select(*_CLEAN_COLS, "detail", "as_of")
    write_table(clean, f"{out}/clean", ["as_of"])
    write_table(quarantine, f"{out}/quarantine", ["as_of"])
    return f"{out}/clean"


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean table with its declared schema (as_of stays zone-free)."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantine table with its declared schema."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def tape_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest tapes into clean and quarantine tables; summarize by month, issuer, status."""
    book = Book(spark, root)
    out = output_dir(spark, "tape_ingest", out_dir, root)
    tape_ingest_write(book, out)
    clean = read_clean(spark, f"{out}/clean")
    quarantine = read_quarantine(spark, f"{out}/quarantine").select(*clean.columns)
    return tape_ingest_summary(clean.unionByName(quarantine)).select(
        "as_of", "issuer", "status", "n_records", "n_pools", "balance")


def _stored_pool_states(spark: SparkSession, out: str) -> DataFrame | None:
    """Newest state per pool: the latest snapshot plus the changes after it.

    A snapshot ``upto=N`` holds the newest state of every pool over change
    partitions 1..N, so only later change partitions are read with it; the
    filter on ``batch`` prunes the older ones at the file listing.
    """
    changes, snaps = f"{out}/changes", f"{out}/snapshots"
    upto = max(committed(spark, snaps, "upto"), default=0)
    parts = []
    if upto:
        parts.append(spark.read.schema(ST.STATE_SCHEMA).parquet(f"{snaps}/upto={upto}")
                     .withColumn("batch", F.lit(upto)))
    later = [f"{changes}/batch={n}" for n in committed(spark, changes, "batch") if n > upto]
    if later:
        parts.append(spark.read.schema(f"{ST.STATE_SCHEMA}, batch int")
                     .option("basePath", changes).parquet(*later))
    if not parts:
        return None
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return ST.newest_state(both)


def pool_state_upsert(spark: SparkSession, root: str, out_dir: str | None = None,
                      batches: list[DataFrame] | None = None,
                      snapshot_every: int = 16) -> DataFrame:
    """Upsert tape deliveries into the stored per-pool state table.

    ``batches`` are raw tape deliveries in arrival order (default: the whole
    pool_tapes table as one delivery).  Each upsert reads the stored states
    of the pools it touches only, merges (idempotent: any split, order or
    replay ends in the same table) and writes the merged states of those
    pools as a new change partition; the table is the newest change per
    pool.  Writes therefore follow the delivery, not the book.  Once
    ``snapshot_every`` change partitions have gathered since the last
    snapshot, the current table is written as a new snapshot, so reads cover
    one snapshot and at most that many change partitions however many
    deliveries came before.  Older partitions stay in place, unread.  Folders
    that a stopped write left incomplete are ignored and later replaced.
    """
    out = output_dir(spark, "pool_state_upsert", out_dir, root)
    changes = f"{out}/changes"
    if batches is None:
        batches = [Book(spark, root).tables.pool_tapes]
    next_id = max(committed(spark, changes, "batch"), default=0) + 1
    for batch in batches:
        delta = ST.pool_state_delta(batch)
        stored = _stored_pool_states(spark, out)
        if stored is not None:
            stored = stored.join(delta.select("pool_id"), "pool_id", "left_semi")
        write_table(ST.merge_pool_state(stored, delta), f"{changes}/batch={next_id}")
        snapshots = committed(spark, f"{out}/snapshots", "upto")
        if next_id - max(snapshots, default=0) >= snapshot_every:
            write_table(_stored_pool_states(spark, out),
                        f"{out}/snapshots/upto={next_id}")
        next_id += 1
    return ST.pool_state_view(_stored_pool_states(spark, out))


def delivery_completion(spark: SparkSession, root: str) -> DataFrame:
    """Estimated final pools, balance and prepaid principal of months still being delivered."""
    tapes = Book(spark, root).tables.pool_tapes
    latest = tapes.agg(F.max(F.greatest(month_index("as_of"), month_index("received_at"))).alias("now"))
    return TS.completed(TS.delayed_totals(tapes), latest)


def tape_balance_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Pool-months whose balance does not follow from the month before and the principal paid."""
    return TS.balance_breaks(Book(spark, root).current("balance", "scheduled_principal", "unscheduled_principal"))


def tape_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tape records with missing and wrong fields repaired from the pool's other months.

    ``<out>/records`` keeps them with ``repairs``: every repaired field with its
    delivered and its new value.  ``n_repaired`` is their number.
    """
    path = f"{output_dir(spark, 'tape_repair', out_dir, root)}/records"
    rows = RP.repaired(Book(spark, root).current(*RP.FIELDS))
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(
        "pool_id", "as_of", *RP.FIELDS, F.size("repairs").alias("n_repaired"))
