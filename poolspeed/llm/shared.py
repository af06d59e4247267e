"""Helpers shared by the text operators: stored tables, task sizes, word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.session import checkpoint_dir, small_side

#: Rows of one Arrow batch that a task turns into Python objects at a time.
CHUNK_ROWS = 2048
#: Most ids that are broadcast to all tasks (8 bytes each).
BROADCAST_IDS = 1_000_000
#: Bytes of text that a task holds at once where whole blocks of documents are needed.
BLOCK_BYTES = 8 << 20


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder for table ``name`` in the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what lies before.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A number for a row's doc_id and text; only rows equal in both share it."""
    return F.xxhash64("doc_id", "text")


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs``, with each row's ``row_key`` for its doc_id.

    Rows that have no doc_id, or share one with another text, can so be told apart.
    """
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not a doc_id of ``keys``.

    Up to ``BROADCAST_IDS`` keys are broadcast, so that no texts are shuffled.
    """
    gone = small_side(stored(keys.select(F.col("doc_id").alias("_key")).distinct(), "dropped"), BROADCAST_IDS)
    return docs.join(gone, row_key() == gone["_key"], "left_anti")


def blocks_for(df: DataFrame, text: str, bytes_per_block: int) -> int:
    """How many blocks of about ``bytes_per_block`` bytes of text ``df`` fills."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-int(total) // bytes_per_block))


def chunks(batches: Iterator[pa.RecordBatch], rows: int = CHUNK_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of bytes other than space and \\t to \\r, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection with full avalanche)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


#: An odd number, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` words, given the words' hashes.

    The polynomial hash modulo 2**64 rolls by prefix sums: the sum of
    h[j] * BASE**-j over a window, times BASE**start, depends only on the
    window's words.
    """
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(INVERSE, n), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(BASE, n - width + 1))


def span_of(values: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` equal spans of the 64-bit numbers each value lies in."""
    return ((values >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int32)


def by_span(values: np.ndarray, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted values cut at the edges of ``n`` spans: the spans that have any, and their values.

    The work follows the number of values, however many spans there are.
    """
    own = span_of(values, n)
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    return own[starts], np.split(values, starts[1:]) if len(starts) else []


def packed(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as differences, byte by byte, which compresses well."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(columns.T).view(np.uint64).ravel(), dtype=np.uint64)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` the sorted array ``known`` holds."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
