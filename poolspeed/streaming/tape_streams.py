"""Structured Streaming jobs over arriving tape files.

Each job reads pool factor files as a stream (one file = one delivery).
Current records and pool states are streaming aggregations whose state lives
in Spark's state store: in update mode a micro-batch emits only the keys it
touched, merged with their stored state, so work per batch follows the
batch, not the book.  The ``foreachBatch`` sinks write each batch's changes
as their own partition, rewritten (not appended) when a batch is replayed
after a restart; with the stream checkpoint this gives exactly-once results.
Each job runs until the files present are consumed (``availableNow``) and
returns its current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.functions.months import add_months_ts
from poolspeed.operators import observed as O
from poolspeed.operators import pools as P
from poolspeed.operators import tapes as TP
from poolspeed.session import output_dir
from poolspeed.sources.store import is_folder, path_exists, write_table
from poolspeed.sources.tables import read_stream, table_path

_STORE_KEYS = ["pool_id", "as_of"]


def _source(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    """Stream of tape rows from a folder.

    When the folder holds the tables of one delivery (``pool_tapes.parquet``
    beside other tables) only that table is read, be it one file or a folder
    of part files; otherwise every file in the folder is a tape delivery.
    """
    table = table_path(folder, "pool_tapes")
    if is_folder(spark, table):
        return read_stream(spark, table, "pool_tapes", max_files)
    glob = "pool_tapes.parquet" if path_exists(spark, table) else None
    return read_stream(spark, folder, "pool_tapes", max_files, glob)


def _run(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    q = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _conformed_status(records: DataFrame) -> DataFrame:
    recs = records.withColumn("issuer", F.upper(F.regexp_replace("issuer", r"^\s+|\s+$", "")))
    conf = P.pool_ingest(recs, keys=("pool_id", "as_of", "issuer", "received_at"))
    status, _ = P.pool_status()
    return conf.withColumn("status", status)


def tape_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current record per pool-month as deliveries stream in.

    The preferred delivery per (pool_id, as_of) is a streaming aggregation
    whose state lives in the state store; each micro-batch emits only the
    pool-months it touched, merged with their stored state.  Those changes
    are written per batch (rewritten on replay), invalid ones also to a
    quarantine table; the current table is the newest change per pool-month.
    """
    out = output_dir(spark, "tape_stream_ingest", out_dir, root)
    changes_dir = f"{out}/changes"

    def step(changes: DataFrame, batch_id: int) -> None:
        write_table(changes, f"{changes_dir}/batch={batch_id}")
        stored = spark.read.parquet(f"{changes_dir}/batch={batch_id}")
        bad = _conformed_status(stored).where(F.col("status") != "OK")
        write_table(bad, f"{out}/quarantine/batch={batch_id}")

    stream = _source(spark, root, max_files_per_trigger).select(*TP.RECORD_COLUMNS)
    latest = TP.latest_per_key(stream, _STORE_KEYS).select(*TP.RECORD_COLUMNS)
    _run(latest, step, f"{out}/_checkpoint", output_mode="update")
    if not path_exists(spark, changes_dir):
        return spark.createDataFrame([], _INGEST_SCHEMA)
    current = _newest(spark.read.parquet(changes_dir), _STORE_KEYS)
    return _conformed_status(current).select(
        "pool_id", "as_of", "issuer", "age", "original_term", "balance", "wac", "note_rate",
        "received_at", "status")


def _newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch per key (a key changes at most once per batch)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


_INGEST_SCHEMA = ("pool_id bigint, as_of timestamp_ntz, issuer string, age bigint,"
                  " original_term bigint, balance double, wac double, note_rate double,"
                  " received_at timestamp_ntz, status string")


def stream_pool_state(spark: SparkSession, root: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each pool's current state as tape rows stream in, in any order.

    The state lives in the streaming state store (only the pools of a batch
    are touched); each batch's changed states are written as their own
    partition of a changelog, and the result is the newest change per pool.
    """
    from poolspeed.streaming.pool_state import current_pool_state, stream_pool_state_changes
    out = output_dir(spark, "stream_pool_state", out_dir, root)
    changes_dir = f"{out}/changes"

    def step(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{changes_dir}/batch={batch_id}")

    changes = stream_pool_state_changes(_source(spark, root, max_files_per_trigger))
    _run(changes, step, f"{out}/_checkpoint", output_mode="update")
    if not path_exists(spark, changes_dir):
        return spark.createDataFrame([], _STATE_SCHEMA)
    return current_pool_state(spark.read.parquet(changes_dir))


_STATE_SCHEMA = ("pool_id bigint, as_of timestamp_ntz, issuer string, age bigint,"
                 " original_term bigint, balance double, wac double, note_rate double,"
                 " first_as_of timestamp_ntz, n_months bigint")


def _project_state(state_view: DataFrame, horizon: int, speed: float) -> DataFrame:
    conf = P.pool_ingest(state_view, keys=("pool_id", "as_of"))
    pools = conf.where(S.valid_age("age"))
    proj = (pools.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
            .withColumn("loan_month", S.loan_month("age", "t"))
            .withColumn("cpr", S.psa_cpr(speed, F.col("loan_month")))
            .withColumn("smm", S.cpr_to_smm("cpr")))
    return proj.select("pool_id", "as_of", "t", "loan_month", "smm", "cpr")


def tape_stream_projection(spark: SparkSession, root: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None, horizon: int = 12,
                           speed: float = 1.0) -> DataFrame:
    """Keep a PSA projection current for every pool as its newest record arrives.

    The pool states come from the state-store aggregation of
    ``stream_pool_state``; each micro-batch projects only the pools it
    touched and writes their rows (none for a pool whose current record is
    invalid) with the list of touched pools.  A pool's current rows are those
    of the newest batch that touched it, so a newer record replaces all of
    the pool's rows.
    """
    from poolspeed.streaming.pool_state import stream_pool_state_changes
    out = output_dir(spark, "tape_stream_projection", out_dir, root)

    def step(changes: DataFrame, batch_id: int) -> None:
        write_table(changes, f"{out}/touched/batch={batch_id}")
        stored = spark.read.schema(changes.schema).parquet(f"{out}/touched/batch={batch_id}")
        write_table(_project_state(stored, horizon, speed), f"{out}/rows/batch={batch_id}")

    changes = stream_pool_state_changes(_source(spark, root, max_files_per_trigger))
    _run(changes, step, f"{out}/_checkpoint", output_mode="update")
    schema = "pool_id bigint, as_of timestamp_ntz, t int, loan_month bigint, smm double, cpr double"
    if not path_exists(spark, f"{out}/touched"):
        return spark.createDataFrame([], schema)
    newest = (spark.read.parquet(f"{out}/touched").groupBy("pool_id")
              .agg(F.max("batch").alias("batch")))
    rows = spark.read.schema(schema + ", batch bigint").parquet(f"{out}/rows")
    return rows.join(newest, ["pool_id", "batch"], "left_semi").drop("batch")


def _issuer_month_speeds(records: DataFrame) -> DataFrame:
    recs = records.withColumn("issuer", F.upper(F.regexp_replace("issuer", r"^\s+|\s+$", "")))
    return O.issuer_speed_summary(recs).select("issuer", "as_of", "n_pools", "balance", "smm", "cpr")


def stream_issuer_speed_window(spark: SparkSession, root: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               late_months: int = 3) -> DataFrame:
    """Issuer speeds per reporting month from streamed rows, up to three months late.

    A row counts only if it arrives before the first day of the fourth month
    after its reporting month; later rows are dropped (and counted).  One
    streaming aggregation per pool-month, with state in the state store,
    keeps the preferred counted delivery, the latest arrival seen and the
    number of dropped rows.  The stream's event-time progress is the latest
    arrival seen so far; once it passes a month's cutoff no counted row can
    still come for that month from files in order of arrival, so its issuer
    rows are emitted once.  Should a file come out of order with a row that
    counts, the month is emitted anew and replaces what was said before, so
    the result does not depend on the order of files.  Months still open when
    the input ends are reported from the current records at the end.
    """
    out = output_dir(spark, "stream_issuer_speed_window", out_dir, root)
    changes_dir, emitted_dir = f"{out}/changes", f"{out}/emitted"
    schema = "issuer string, as_of timestamp_ntz, n_pools bigint, balance double, smm double, cpr double"
    cutoff = add_months_ts("as_of", late_months + 1)
    rest = [c for c in TP.RECORD_COLUMNS if c not in _STORE_KEYS and c not in TP.ORDER_COLUMNS]
    on_time = F.col("received_at") < cutoff
    rec = F.struct(*[F.col(c) for c in TP.ORDER_COLUMNS + rest])
    stream = (_source(spark, root, max_files_per_trigger)
              .groupBy(*_STORE_KEYS)
              .agg(F.max(F.when(on_time, rec)).alias("_best"),
                   F.max("received_at").alias("_seen"),
                   F.sum(F.when(on_time, 0).otherwise(1)).cast("long").alias("n_dropped"))
              .select(*_STORE_KEYS,
                      *[F.col(f"_best.{c}").alias(c) for c in TP.ORDER_COLUMNS + rest],
                      "_seen", "n_dropped"))

    def records(months: DataFrame | None = None) -> DataFrame:
        ch = spark.read.parquet(changes_dir)
        if months is not None:
            ch = ch.join(months, "as_of", "left_semi")
        return _newest(ch, _STORE_KEYS).where(F.col("file_name").isNotNull())

    def step(changes: DataFrame, batch_id: int) -> None:
        write_table(changes, f"{changes_dir}/batch={batch_id}")
        # Per batch, the months it touched and the latest arrival: a table of
        # at most one row per calendar month per batch, so progress never
        # needs a scan of the record changes.
        touched = spark.read.parquet(f"{changes_dir}/batch={batch_id}")
        write_table(touched.groupBy("as_of").agg(F.max("_seen").alias("seen")),
                    f"{out}/progress/batch={batch_id}")
        progress = spark.read.parquet(f"{out}/progress")
        mark = progress.agg(F.max("seen").alias("wm"))
        months = (progress.select("as_of").distinct()
                  .join(F.broadcast(mark), add_months_ts("as_of", late_months + 1) <= F.col("wm"))
                  .select("as_of"))
        if path_exists(spark, emitted_dir):
            # A replayed batch replaces what it emitted, so its own months are not done yet.
            # At most one row per calendar month on both sides: bounded.
            done = (spark.read.schema(schema + ", batch bigint").parquet(emitted_dir)
                    .where(F.col("batch") != batch_id).select("as_of").distinct())
            earlier = spark.read.parquet(changes_dir).where(F.col("batch") != batch_id)
            changed = (touched.where(F.col("file_name").isNotNull()).join(F.broadcast(done), "as_of", "left_semi")
                       .join(earlier, [*_STORE_KEYS, "file_name", "line_no"], "left_anti").select("as_of").distinct())
            months = months.join(F.broadcast(done), "as_of", "left_anti").union(changed)
        write_table(_issuer_month_speeds(records(months)), f"{emitted_dir}/batch={batch_id}")

    _run(stream, step, f"{out}/_checkpoint", output_mode="update")
    if not path_exists(spark, changes_dir):
        return spark.createDataFrame([], schema)
    emitted = spark.createDataFrame([], schema)
    if path_exists(spark, emitted_dir):
        said = spark.read.schema(schema + ", batch bigint").parquet(emitted_dir)
        newest = said.groupBy("as_of").agg(F.max("batch").alias("batch"))  # a row for each calendar month
        emitted = said.join(F.broadcast(newest), ["as_of", "batch"], "left_semi").drop("batch")
    open_months = _issuer_month_speeds(
        records().join(emitted.select("as_of").distinct(), "as_of", "left_anti"))
    return emitted.select(*open_months.columns).unionByName(open_months)


def dropped_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows dropped as too late by ``stream_issuer_speed_window``, per reporting month."""
    current = _newest(spark.read.parquet(f"{out_dir}/changes"), _STORE_KEYS)
    return current.groupBy("as_of").agg(F.sum("n_dropped").alias("n_dropped"))
