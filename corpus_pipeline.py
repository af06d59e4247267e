"""From raw documents to packed training sequences.

``run`` applies the stages to the ``documents`` table of a folder.  Each stage
works on what its predecessor kept; all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.llm.language import UNKNOWN, fit, identified
from poolspeed.llm.leakage import leaks
from poolspeed.llm.near_copies import near_copies
from poolspeed.llm.packing import pack
from poolspeed.llm.pretokens import tokenizer_file
from poolspeed.llm.repeats import cleaned
from poolspeed.llm.shared import keyed, row_key, stored, without
from poolspeed.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no language: null texts and texts without letters.

    Where no document has a language label, nothing can be learned, and a
    plain search for letters decides.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identified(keyed(docs), model)
    return without(docs, found.filter(found["lang_pred"] == UNKNOWN))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest doc_id, if any has one.

    Rows that repeat a doc_id or have none are compared like all others.
    """
    groups = stored(near_copies(keyed(docs)).filter("n_shingles > 0").groupBy("doc_id", "component_id")
                    .agg(F.count("*").alias("n")), "groups")
    ids = docs.select(row_key().alias("key"), F.col("doc_id").alias("own")).distinct()
    first = (groups.join(ids, groups["doc_id"] == ids["key"]).groupBy("component_id")
             .agg(F.min(F.struct(F.col("own").isNull(), "own", "key"))["key"].alias("first")))
    marked = stored(groups.join(first, "component_id").filter("doc_id != first OR n > 1")
                    .select("doc_id", (F.col("doc_id") == F.col("first")).alias("stays")), "marked")
    others = without(docs, marked)
    repeated = marked.filter("stays").select(F.col("doc_id").alias("_key"))
    if repeated.isEmpty():
        return others
    once = (docs.withColumn("_key", row_key()).join(repeated, "_key", "left_semi")
            .dropDuplicates(["_key"]).select(*docs.columns))
    return others.unionByName(once)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too."""
    return cleaned(docs, width=35)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return without(docs, leaks(keyed(docs), spark.read.parquet(table_path(sf_dir, "benchmark"))))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of at most 4,096 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, size=4096)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is stored."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
