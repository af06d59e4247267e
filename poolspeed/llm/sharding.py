"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots, and a small table maps slots
to shards.  Rebalancing, or adding a shard, edits that table only: a record's
slot never changes.  Every edit is kept as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolspeed.llm.shared import shared_path, stored

#: Virtual slots; the slot table has at most so many rows at any size of data.
SLOTS = 8192


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual slot of every row.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    Rows that share a doc_id but not their text can fall into different slots.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
            .withColumn("slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")))


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of every slot in use."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def slot_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """slot, shard: a map that gives ``shards`` shards nearly equal bytes.

    With a ``current`` map, each shard first keeps its largest slots up to an
    equal share of all bytes.  Only the other slots move: from the largest to
    the smallest, each to the shard that then has the fewest bytes.
    """
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    if current is None:
        held = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        largest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
        held = (sizes.join(current.select("slot", "shard"), "slot", "left")
                .withColumn("share", share)
                .withColumn("shard", F.when((F.sum("bytes").over(largest) <= F.col("share"))
                                            & (F.col("shard") < shards), F.col("shard"))))
    kept = held.filter("shard IS NOT NULL").select("slot", "shard")
    loads = kept.join(sizes, "slot").groupBy("shard").agg(F.sum("bytes").alias("load"))
    start = (held.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
             .join(loads, "shard", "left")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", F.coalesce("load", F.lit(0)).alias("load")))),
                              lambda x: x["load"]).alias("loads")))
    free = held.filter("shard IS NULL").agg(
        F.sort_array(F.collect_list(F.struct("bytes", "slot")), asc=False).alias("free"))
    dealt = F.expr("""
        aggregate(free,
            named_struct('loads', loads, 'dealt', cast(array() AS array<struct<slot: int, shard: int>>)),
            (done, x) -> named_struct(
                'loads', transform(done.loads, (load, i) ->
                    if(i + 1 = array_position(done.loads, array_min(done.loads)), load + x.bytes, load)),
                'dealt', array_append(done.dealt, named_struct(
                    'slot', x.slot,
                    'shard', cast(array_position(done.loads, array_min(done.loads)) - 1 AS int)))),
            done -> done.dealt)""")
    moved = free.join(start, F.lit(True)).select(F.inline(dealt))
    return kept.unionByName(moved)


def save_slot_map(slots: DataFrame, path: str, version: int) -> DataFrame:
    """Store ``slots`` as ``version`` of the map at ``path``; earlier versions stay."""
    slots.coalesce(1).write.parquet(f"{path}/version={version}")
    return read_slot_map(slots.sparkSession, path, version)


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def placed(records: DataFrame, sizes: DataFrame, slots: DataFrame) -> DataFrame:
    """``records`` with their shard and ``place``: from 0 without gaps in each shard."""
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slots.join(sizes, "slot")
              .select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    in_slot = Window.partitionBy("slot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("nth", F.row_number().over(in_slot))
            .join(F.broadcast(starts), "slot")  # at most one row for each virtual slot
            .withColumn("place", F.col("start") + F.col("nth") - 1).drop("start", "nth"))


def shard(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size, text_crc32, slot, shard and place.  Only doc_id and
    text are read; repeated rows are placed one by one; an empty table gives
    no rows.
    """
    records = stored(slotted(docs, slots), "slotted")
    sizes = stored(slot_sizes(records), "slot-sizes")
    path = shared_path(docs.sparkSession, "slot-map")
    return placed(records, sizes, save_slot_map(slot_map(sizes, shards), path, version=1))
