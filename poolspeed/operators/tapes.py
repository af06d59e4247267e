"""Operators over delivered pool factor tapes.

A tape row is one pool's record for one reporting month, as an issuer sent
it.  Files are loaded twice, restated (``v2``) or arrive late, so the same
pool-month can come several times.  Rows equal in (file_name, line_no) are
copies of one delivered line.  ``tape_dedup_latest`` resolves all that into
one current record per (pool_id, as_of); the other operators are control
reports over the raw deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.months import add_months_ts, month_index
from poolspeed.functions.speeds import valid_age
from poolspeed.functions.text import norm_code, squash_code
from poolspeed.sources.tables import POOL_TAPES

# Record columns kept by the dedup, in output order.
RECORD_COLUMNS = [
    "pool_id", "as_of", "pool_code", "issuer", "product", "age", "original_term",
    "balance", "wac", "note_rate", "scheduled_principal", "unscheduled_principal",
    "received_at", "file_name", "line_no",
]

# Selection order within a pool-month: latest arrival, then file, then line.
ORDER_COLUMNS = ["received_at", "file_name", "line_no"]


def delivered_lines(tapes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per delivered line: exact copies (same file_name, line_no) once.

    Copies are identical rows, so a distinct over (file_name, line_no) and
    the wanted columns removes them; it combines copies
    map-side before the shuffle (a file loaded many times never piles onto
    one task), reads only those columns and lets filters on them reach the
    Parquet scan.  ``columns`` defaults to every record column.
    """
    cols = columns or [c for c in RECORD_COLUMNS if c in tapes.columns]
    cols = list(dict.fromkeys([*cols, "file_name", "line_no"]))
    return tapes.select(*cols).distinct()


def latest_per_key(lines: DataFrame, keys: list[str], order: list[str] = ORDER_COLUMNS,
                   count_as: str | None = None) -> DataFrame:
    """Keep, per ``keys``, the row greatest by ``order``; optionally count rows.

    Expressed as ``max(struct(order..., rest...))`` in a grouped aggregate, so
    Spark computes partial maxima before the shuffle (skew-safe for hot keys).
    """
    rest = [c for c in lines.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    aggs = [best]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = lines.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in order + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


_RECORD_KEYS = ["pool_id", "as_of"]
_FIELDS = [f for f in POOL_TAPES.fields if f.name in RECORD_COLUMNS and f.name not in _RECORD_KEYS]
_BEST = ORDER_COLUMNS + [f.name for f in _FIELDS if f.name not in ORDER_COLUMNS]
_TYPES = {f.name: f.dataType.simpleString() for f in POOL_TAPES.fields}
#: Per pool-month: the greatest delivered record and the lines that delivered any.
DELTA_SCHEMA = ("pool_id bigint, best struct<" + ", ".join(f"{c}: {_TYPES[c]}" for c in _BEST)
                + ">, lines array<struct<file_name: string, line_no: bigint>>, as_of timestamp_ntz")


def record_delta(tapes: DataFrame) -> DataFrame:
    """Greatest record and delivered lines per pool-month of some tape rows.

    One grouped aggregate: copies of a line fall together before the shuffle.
    """
    return (tapes.groupBy(*_RECORD_KEYS)
            .agg(F.max(F.struct(*_BEST)).alias("best"),
                 F.collect_set(F.struct("file_name", "line_no")).alias("lines"))
            .select("pool_id", "best", "lines", "as_of"))


def merge_records(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge two deltas; the order and repeats make no difference."""
    return (stored.select(*delta.columns).unionByName(delta).groupBy(*_RECORD_KEYS)
            .agg(F.max("best").alias("best"),
                 F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))
            .select(*delta.columns))


def record_view(delta: DataFrame) -> DataFrame:
    """The current record of each pool-month, with its number of distinct lines.

    issuer is trimmed and upper-cased, pool_code loses all white space and is
    upper-cased.
    """
    text = {"issuer": norm_code, "pool_code": squash_code}
    return delta.select(
        *[F.col(c) if c in _RECORD_KEYS else text.get(c, F.col)(f"best.{c}").alias(c) for c in RECORD_COLUMNS],
        F.size("lines").cast("long").alias("n_deliveries"))


def tape_dedup_latest(tapes: DataFrame) -> DataFrame:
    """One current record per (pool_id, as_of).

    The record is the delivery with the latest received_at, ties to the
    greatest file_name then line_no.  servicer_note is dropped, and
    n_deliveries counts the distinct delivered lines.
    """
    return record_view(record_delta(tapes))


def current_records(tapes: DataFrame, columns: list[str]) -> DataFrame:
    """Current record per (pool_id, as_of) with only ``columns`` of it.

    The same selection as ``tape_dedup_latest`` without the delivery count:
    copies cannot change a maximum, so one grouped ``max(struct(...))`` over
    the raw rows picks the record, combining copies before the shuffle.
    Only the requested columns are read from the files.
    """
    cols = [c for c in columns if c not in ("pool_id", "as_of") and c not in ORDER_COLUMNS]
    best = F.max(F.struct(*[F.col(c) for c in ORDER_COLUMNS + cols])).alias("_best")
    out = tapes.groupBy("pool_id", "as_of").agg(best)
    sel = [F.col("pool_id"), F.col("as_of")]
    for c in [c for c in columns if c not in ("pool_id", "as_of")]:
        v = F.col(f"_best.{c}")
        if c == "issuer":
            v = norm_code(v)
        elif c == "pool_code":
            v = squash_code(v)
        sel.append(v.alias(c))
    return out.select(*sel)


def tape_file_summary(tapes: DataFrame) -> DataFrame:
    """Control report per delivered file: rows, repeats, pools, bad ages, balance, arrival."""
    raw = tapes.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    lines = delivered_lines(tapes, ["pool_id", "age", "balance"]).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("pool_id").alias("n_pools"),
        F.sum(F.when(~valid_age("age"), 1).otherwise(0)).cast("long").alias("n_invalid_age"),
        F.sum("balance").alias("balance"),
    )
    return raw.join(lines, "file_name").select(
        "file_name", "n_rows", "n_distinct", "n_pools", "n_invalid_age", "balance",
        "first_received_at", "last_received_at")


def late_arrivals(tapes: DataFrame) -> DataFrame:
    """Per issuer and reporting month: rows, rows arriving after the next month, max delay."""
    lines = delivered_lines(tapes, ["issuer", "as_of", "received_at"])
    cutoff = add_months_ts("as_of", 2)
    delay_days = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("as_of"), F.col("received_at"))
        / F.lit(86400 * 1000000))
    return (lines
            .withColumn("issuer", norm_code("issuer"))
            .groupBy("issuer", "as_of")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.when(F.col("received_at") >= cutoff, 1).otherwise(0)).cast("long").alias("n_late"),
                 F.max(delay_days).cast("long").alias("max_delay_days")))


def restatement_changes(tapes: DataFrame) -> DataFrame:
    """Pool-months delivered more than once with different contents."""
    lines = delivered_lines(tapes, ["pool_id", "as_of", "received_at", "balance"])
    order = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    agg = lines.groupBy("pool_id", "as_of").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by(F.struct("received_at", "balance"), order).alias("_first"),
        F.max_by(F.struct("received_at", "balance"), order).alias("_last"),
    ).where(F.col("n_versions") >= 2)
    return agg.select(
        "pool_id", "as_of", "n_versions",
        F.col("_first.received_at").alias("first_received_at"),
        F.col("_last.received_at").alias("last_received_at"),
        F.col("_first.balance").alias("balance_first"),
        F.col("_last.balance").alias("balance_last"),
        (F.col("_last.balance") - F.col("_first.balance")).alias("balance_change"),
    )


def pool_code_conflicts(tapes: DataFrame) -> DataFrame:
    """Pools reported under two or more codes once case and white space are ignored.

    Codes are first made distinct per pool (a small set), then gathered.
    """
    codes = (tapes.where(F.col("pool_code").isNotNull())
             .select("pool_id", squash_code("pool_code").alias("code"))
             .distinct())
    return (codes.groupBy("pool_id")
            .agg(F.count(F.lit(1)).alias("n_codes"),
                 F.array_sort(F.collect_list("code")).alias("codes"))
            .where(F.col("n_codes") >= 2))


def tape_month_gaps(records: DataFrame) -> DataFrame:
    """Calendar months missing between each pool's first and last record.

    Works on consecutive records of a pool (a window over at most one row per
    month), expanding only the gap between neighbours.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("pool_id").orderBy("as_of")
    pairs = (records.select("pool_id", "as_of")
             .withColumn("_next", F.lead("as_of").over(w))
             .withColumn("_gap", month_index("_next") - month_index("as_of") - F.lit(1))
             .where(F.col("_gap") > 0))
    return pairs.select(
        "pool_id",
        F.explode(F.sequence(F.lit(1), F.col("_gap"))).alias("_k"),
        "as_of",
    ).select("pool_id", add_months_ts("as_of", F.col("_k")).alias("missing_month"))


def age_sequence_breaks(records: DataFrame) -> DataFrame:
    """Records whose age does not advance with the calendar since the previous record."""
    from pyspark.sql import Window
    w = Window.partitionBy("pool_id").orderBy("as_of")
    prev = (records.select("pool_id", "as_of", "age")
            .withColumn("prev_as_of", F.lag("as_of").over(w))
            .withColumn("prev_age", F.lag("age").over(w)))
    months = month_index("as_of") - month_index("prev_as_of")
    return (prev.where(F.col("prev_as_of").isNotNull() & F.col("age").isNotNull()
                       & F.col("prev_age").isNotNull()
                       & ((F.col("age") - F.col("prev_age")) != months))
            .select("pool_id", "as_of", "prev_as_of", "age", "prev_age"))
