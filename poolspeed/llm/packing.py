"""Packing documents into training sequences of a fixed number of tokens.

Only the lengths decide how well sequences fill, so the packing is planned on
the histogram of lengths (at most one entry per possible length) and then
carried out on all rows by their rank within a length.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.llm.pretokens import PretokenEncoder
from poolspeed.llm.shared import chunks, stored

#: Rows of one length that a task ranks; more are split by a hash.
RANKED_ROWS = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Every document's token ids cut into pieces of at most ``size``.

    Returns doc_id, piece (from 0), start, length and ids_crc32.  ``end_id``
    closes each document, so a null or empty text still gives one piece.
    """
    def cut(batches):
        known = PretokenEncoder(tokenizer)
        for batch in chunks(batches):
            rows = [(key, at // size, at, len(part := ids[at:at + size]), zlib.crc32(part))
                    for key, body in zip(batch.column(0).to_pylist(), known.ids(batch.column(1)), strict=True)
                    for ids in [np.append(body, np.uint32(end_id))] for at in range(0, len(ids), size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), KINDS, strict=True)], NAMES)

    NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
    KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Fill(NamedTuple):
    """``copies`` pieces of one length in each of ``times`` equal sequences."""

    length: int
    first_rank: int
    copies: int
    times: int
    first_sequence: int
    offset: int


def best_two_fit(counts: dict[int, int], size: int) -> list[Fill]:
    """Plan sequences of at most ``size`` tokens for ``counts`` pieces of each length.

    Each sequence takes the longest piece left that fits, again and again.
    Then its shortest piece makes room for two unpacked ones, for as long as
    two fill the gap more tightly.  The same filling is repeated while its
    pieces last, so the plan is short however many pieces there are.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths, used = np.arange(size + 1), np.zeros(size + 1, np.int64)
    fills, sequence = [], 0
    while left.any():
        free, gap, bin_ = left.copy(), size, {}

        def put(length: int, n: int) -> None:
            free[length] -= n
            bin_[length] = bin_.get(length, 0) + n

        while gap and len(fits := np.flatnonzero(free[:gap + 1])):
            length = int(fits[-1])
            n = min(int(free[length]), gap // length)
            put(length, n)
            gap -= n * length
        while gap:
            shortest = min(k for k, n in bin_.items() if n)
            room = gap + shortest
            longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))  # that fits, by room
            one = np.flatnonzero(free[:room])
            if not len(one):
                break
            two = longest[room - one]
            again = (two == one) & (free[one] < 2)
            two[again] = longest[one[again] - 1]
            best = int(np.argmax(np.where(two > 0, one + two, 0)))
            if not two[best] or one[best] + two[best] <= shortest:
                break
            put(shortest, -1)
            put(int(one[best]), 1)
            put(int(two[best]), 1)
            gap = room - int(one[best] + two[best])
        bin_ = {k: n for k, n in bin_.items() if n}
        times, offset = min(int(left[k]) // n for k, n in bin_.items()), 0
        for length, n in bin_.items():
            fills.append(Fill(length, int(used[length]), n, times, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return fills


def ranked(pieces: DataFrame, most: int) -> DataFrame:
    """``pieces`` with ``rank``: from 0 without gaps among those of equal length.

    ``most`` is the largest number of pieces of one length; a length with many
    is ranked in parts, whose sizes then shift the ranks.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"),
                                              F.lit(-(-most // RANKED_ROWS) or 1)))
    cell = Window.partitionBy("length", "salt")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    shift = (salted.groupBy("length", "salt").count()
             .select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    return (salted.withColumn("rank", F.row_number().over(cell.orderBy("doc_id", "piece")) - 1)
            .join(shift, ["length", "salt"])
            .withColumn("rank", F.col("rank") + F.col("shift")).drop("salt", "shift"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``size`` tokens.

    Returns the columns of :func:`token_pieces` with sequence_id and offset.
    Rows that repeat a doc_id are packed as documents of their own; an empty
    table gives no rows; columns other than doc_id and text are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, size), "pieces")
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(best_two_fit(counts, size)), np.int64).reshape(-1, len(Fill._fields))
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in (3, 5))
            fill = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            copy, sequence = np.divmod(rank - fill[:, 1], fill[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(fill[:, 4] + sequence),
                 pa.array(fill[:, 5] + copy * length)], NAMES)

    NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return ranked(pieces, max(counts.values(), default=1)).select(*NAMES[:5], F.col("rank").cast("long")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
               "sequence_id long, offset long")
