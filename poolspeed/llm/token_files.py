"""Corpora as token ids in Parquet files that can be read selectively.

One row holds one document: ``ids`` is a list column whose values are
dictionary-encoded, while ``doc_id``, ``first`` and ``n_tokens`` are
delta-encoded.  Row groups and pages are kept small and carry page indexes, so
a reader of some documents, or of the counts alone, skips the other pages.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolspeed.llm.pretokens import PretokenEncoder
from poolspeed.llm.shared import chunks

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2_000

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
}
SCHEMA = "part int, doc_id long, first long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of every document to Parquet files under ``path``.

    Files follow each other in ascending ``doc_id``, as do the rows in a file;
    rows that share a ``doc_id`` are ordered by text, and rows without one come
    first.  ``end_id`` closes each document; a null or empty text has only
    that.  ``first`` counts the file's ids before the document.  Needs only
    the columns ``doc_id`` and ``text``.
    """
    def encode(batches):
        known, part, at = PretokenEncoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        for batch in chunks(batches):
            ids = known.ids(batch.column(1))
            sizes = np.array([len(x) + 1 for x in ids], np.int64)
            ends = np.cumsum(sizes)
            values = pa.array(np.concatenate([y for x in ids for y in (x, end)]).view(np.int32))
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), batch.column(0),
                 pa.array(at + ends - sizes), pa.array(sizes),
                 pa.ListArray.from_arrays(offsets, values)],
                ["part", "doc_id", "first", "n_tokens", "ids"])
            at += int(ends[-1])

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, SCHEMA)
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``: the number of ids in all documents before."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each file
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (rows.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` (of little-endian unsigned 32-bit ids) for ``ids``."""
    def checksum(batches):
        for batch in batches:
            ids = batch.column(3)
            values = np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), "<u4")
            ends = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))
            sums = [zlib.crc32(values[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
