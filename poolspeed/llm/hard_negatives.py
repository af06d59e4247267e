"""Mining hard negatives: rows of another label that score close to a true match.

Vectors are rounded to whole numbers, so scores are exact.  Several rows'
components, shifted to be non-negative, share one wide number in separate
fields; one multiplication by an anchor's component then serves them all, and
the sums are cut out of the fields at the end.

Anchors are dealt to groups and all rows to cells; every group meets every
cell in one task, which returns only the best few rows of each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.llm.shared import stored

#: Whole steps that a vector component of 1 is cut into.
STEPS = 256
#: Most anchors of a group, and bytes of vectors in a cell.
GROUP_ANCHORS, CELL_BYTES = 4096, 32 << 20
#: Anchors and rows that are multiplied at once.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 1024
#: Larger components and scores count as this (with their sign).
LARGEST = 1 << 62
#: Whole numbers up to 2**53 are exact in a double, whose products are fast.
EXACT_BITS = 53


def whole(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of whole steps; short ones end in zeros."""
    rows = [np.asarray(v.values, np.float64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return np.clip(np.floor(STEPS * out), -LARGEST, LARGEST).astype(np.int64)


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all ``anchors`` with all ``rows``, exactly.

    Very large components go into Python's unbounded integers instead of doubles.
    """
    size = max(anchors.shape[1], rows.shape[1])
    a, r = (np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (anchors, rows))
    if not a.size or not r.size:
        return np.zeros((len(a), len(r)), np.int64)
    low_a, low_r = min(0, int(a.min())), min(0, int(r.min()))
    field = max(1, (size * (max(0, int(a.max())) - low_a) * (max(0, int(r.max())) - low_r)).bit_length())
    kind, fields = (np.float64, EXACT_BITS // field) if field <= EXACT_BITS else (object, 8)
    a, r = a.astype(kind) - low_a, r.astype(kind) - low_r
    wide = np.zeros((-(-len(r) // fields), size), kind)
    for k in range(fields):
        part = r[k::fields]
        wide[:len(part)] += part * (1 << field * k)
    kind = np.int64 if kind is np.float64 else object
    sums = (a @ wide.T).astype(kind)
    out = np.empty((len(a), len(r)), kind)
    for k in range(fields):
        part = out[:, k::fields]
        part[:] = (sums[:, :part.shape[1]] >> field * k) & ((1 << field) - 1)
    # Undo the shifts: the sum over (a + low_a) * (r + low_r).
    out += low_r * a.sum(axis=1).astype(kind)[:, None] + low_a * r.sum(axis=1).astype(kind)
    out += size * low_a * low_r
    return np.clip(out, -LARGEST, LARGEST).astype(np.int64)


def limits(score: int | None, band: tuple[int, int]) -> tuple[int, int]:
    """Scores must be above the first number and at most the second.

    ``band`` is in percent of ``score``; without a score there are no limits.
    """
    if score is None:
        return -2 * LARGEST, 2 * LARGEST - 1
    return -(-band[0] * score // 100) - 1, band[1] * score // 100


def best_rows(anchors: np.ndarray, above: np.ndarray, most: np.ndarray, allowed, rows: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and each of its limits, the ``k`` rows of highest score.

    ``above`` and ``most`` have a row for each anchor and a column for each
    limit.  ``allowed(part)`` says which anchor may take which row of a slice.
    Earlier rows win ties.  Returns limit (numbered through), row and score.
    """
    above, n_limits = above.copy(), above.shape[1]
    slot = row = score = np.empty(0, np.int64)
    for at in range(0, len(rows), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        scores, free = packed_scores(anchors, rows[part]), allowed(part)
        found = [np.nonzero(free & (scores > above[:, [j]]) & (scores <= most[:, [j]])) for j in range(n_limits)]
        slot = np.concatenate([slot, *(a * n_limits + j for j, (a, _) in enumerate(found))])
        row = np.concatenate([row, *(r + at for _, r in found)])
        score = np.concatenate([score, *(scores[f] for f in found)])
        order = np.lexsort((row, -score, slot))
        slot, row, score = slot[order], row[order], score[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = place == k - 1
        above.reshape(-1)[slot[full]] = score[full]  # later rows must beat the last one kept
        slot, row, score = slot[place < k], row[place < k], score[place < k]
    return slot, row, score


def _cells(rows: DataFrame, anchors: Column) -> tuple[int, int]:
    """Numbers of anchor groups and row cells, with work for every core."""
    n, n_anchors, size = rows.agg(F.count("*"), F.count_if(anchors), F.max(F.size("embedding"))).first()
    groups = max(1, -(-n_anchors // GROUP_ANCHORS))
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return groups, max(1, -(-n * 4 * (size or 0) // CELL_BYTES), -(-tasks // groups))


def _search(wanted: DataFrame, rows: DataFrame, cells: tuple[int, int], same_label: bool, k: int,
            band: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows for each anchor and each entry of its array ``positives``."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * len(names), names)
        order = np.argsort(right["vec_id"].to_numpy())
        ids, labels, vectors = (x[order] for x in (
            right["vec_id"].to_numpy(), right["label"].to_numpy(), whole(right["embedding"])))
        out = []
        for at in range(0, len(left), ANCHORS_AT_ONCE):
            part = left.slice(at, ANCHORS_AT_ONCE)
            own, own_label = part["vec_id"].to_numpy()[:, None], part["label"].to_numpy()[:, None]
            positives = part["positives"].to_pylist()
            n = max(map(len, positives))
            above, most = np.zeros((2, len(part), n), np.int64)  # 0 < score <= 0: nothing fits
            for a, entries in enumerate(positives):
                for j, entry in enumerate(entries):
                    above[a, j], most[a, j] = limits(entry["score"], band)

            def allowed(part, own=own, own_label=own_label):
                return ((labels[part] == own_label) == same_label) & (ids[part] != own)

            slot, row, score = best_rows(whole(part["embedding"]), above, most, allowed, vectors, k)
            chosen = [positives[s // n][s % n] for s in slot.tolist()]
            out.append(pa.table({
                "anchor_id": pa.array(own[slot // n, 0], pa.int64()),
                "positive_id": pa.array([c["id"] for c in chosen], pa.int64()),
                "positive_score": pa.array([c["score"] for c in chosen], pa.int64()),
                "vec_id": pa.array(ids[row], pa.int64()), "score": pa.array(score, pa.int64())}))
        return pa.concat_tables(out)

    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    groups, n_cells = cells
    left = (wanted.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
            .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1)))))
    # Renamed to themselves, because a cogroup loses columns that both sides have from one table.
    right = (rows.select(*[F.col(c).alias(c) for c in rows.columns])
             .withColumn("cell", F.pmod(F.xxhash64("vec_id"), F.lit(n_cells)).cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    found = left.groupBy("group", "cell").cogroup(right.groupBy("group", "cell")).applyInArrow(
        search, ", ".join(f"{c} long" for c in names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    ``rows`` has the columns vec_id, label and embedding; others are left out.
    ``anchors`` is a condition on vec_id.  A score is the inner product of two
    vectors in steps of 1/256, rounded down.  An anchor's ``positives`` are the
    other rows of its label with the highest scores; its negatives are the rows
    of other labels that score highest within ``band``, in percent of the
    positive's score.  Smaller vec_ids win ties.

    Rows without a vec_id, label or vector, and those with a null, NaN or
    infinite component, take no part.  Of rows that share a vec_id, the one
    with the smallest label and vector counts.  Vectors shorter than others
    end in zeros.  An anchor without positives or without fitting negatives
    gives no row, nor does an empty table.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
              .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
              .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row")))
    usable = stored(usable.select("vec_id", "row.*"), "vectors")
    cells = _cells(usable, anchors)
    any_row = F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score")))
    queries = usable.where(anchors)
    matches = stored(_search(queries.withColumn("positives", any_row), usable, cells, True, positives, band)
                     .groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score"))
                                               .alias("positives")), "positives")
    wanted = queries.join(matches.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    return _search(wanted, usable, cells, False, negatives, band).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
