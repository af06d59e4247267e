"""Removing long passages that occur more than once in a corpus.

Every run of ``width`` words gets a Rabin-Karp hash.  Documents are held in
blocks; each block sends its sorted hashes to ranges of the hash space, where
they are counted over the whole corpus, and gets back those that occur again.
The repeated windows then merge into maximal intervals of removed words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.shared import (
    BLOCK_BYTES, among, blocks_for, by_span, packed, split_words, unpacked, window_hashes, word_hashes,
)


def at_most_twice(values: np.ndarray) -> np.ndarray:
    """Sorted values with no more than two of each, enough to know what repeats."""
    return np.concatenate([values[:2], values[2:][values[2:] != values[:-2]]])


def repeated(values: np.ndarray) -> np.ndarray:
    """The distinct values that a sorted array holds more than once."""
    return np.unique(values[1:][values[1:] == values[:-1]])


def covered(hashes: np.ndarray, again: np.ndarray, n_words: int, width: int) -> np.ndarray:
    """Which words lie in a window whose hash is in the sorted array ``again``."""
    out = np.zeros(n_words + 1, np.int64)
    starts = np.flatnonzero(among(hashes, again))
    out[starts] += 1  # each starts once, so plain indexing adds up
    out[starts + width] -= 1
    return np.cumsum(out[:-1]) > 0


def without_repeats(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with n_words, n_removed and ``kept``: the words left, joined by one space.

    A word goes if any window of ``width`` words around it starts anywhere
    else in the corpus too, in the same document included; all copies go.
    Needs a column ``text``; a null text has no words.  Repeated rows are
    copies of each other.  Input columns named like a new one are replaced.
    """
    added = ["n_words", "n_removed", "kept"]
    names = [c for c in docs.columns if c not in added]
    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)])
    columns, text = plain.columns, f"c{names.index('text')}"
    blocks = blocks_for(docs, "text", BLOCK_BYTES)
    held = (plain.withColumn("block", F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int"))
            .repartition(blocks, "block"))

    def hash_windows(rows: pa.Table) -> pa.Table:
        each = [window_hashes(word_hashes(split_words(x.as_py())), width)
                for x in rows[text]]
        values = at_most_twice(np.sort(np.concatenate(each)))
        own, parts = by_span(values, blocks)
        return pa.table({"span": pa.array(own, pa.int32()),
                         "block": pa.array([rows["block"][0].as_py()] * len(own), pa.int32()),
                         "hashes": pa.array([packed(x) for x in parts], pa.binary())})

    def count_windows(rows: pa.Table) -> pa.Table:
        each = [unpacked(x.as_py()) for x in rows["hashes"]]
        again = repeated(np.sort(np.concatenate(each)))
        found = [np.unique(x[among(x, again)]) for x in each]
        return pa.table({"block": rows["block"],
                         "hashes": pa.array([packed(x) for x in found], pa.binary())})

    def remove(rows: pa.Table, replies: pa.Table) -> pa.Table:
        again = np.sort(np.concatenate([np.empty(0, np.uint64), *(unpacked(x.as_py()) for x in replies["hashes"])]))
        n_words, n_removed, kept = [], [], []
        for value in rows[text]:
            words = split_words(value.as_py())
            gone = covered(window_hashes(word_hashes(words), width), again, len(words), width)
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            if n_removed[-1]:
                words = [words[k] for k in np.flatnonzero(~gone)]
            kept.append(b" ".join(words))
        return pa.table([*(rows[c] for c in columns), pa.array(n_words, pa.int64()),
                         pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                        [*columns, *added])

    # Both readers of ``held`` take all its columns, so that Spark shuffles the texts once.
    asked = held.groupBy("block").applyInArrow(hash_windows, "span int, block int, hashes binary")
    replies = asked.groupBy("span").applyInArrow(count_windows, "block int, hashes binary")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)
    done = held.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        remove, f"{schema}, n_words long, n_removed long, kept string")
    return done.select(*[F.col(f"c{k}").alias(c) for k, c in enumerate(names)], *added)


def cleaned(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` without repeated passages, in the same columns.

    Texts that lose words have the others joined by one space; all other
    texts stay as they are.  A column ``n_chars`` follows the text.
    """
    names = docs.columns
    plain = docs.toDF(*["text" if c == "text" else f"_{k}" for k, c in enumerate(names)])
    done = without_repeats(plain, width)
    changed = F.col("n_removed") > 0
    values = {"text": F.when(changed, F.col("kept")).otherwise(F.col("text"))}
    if "n_chars" in names:
        old = f"_{names.index('n_chars')}"
        values["n_chars"] = F.when(changed, F.length("kept")).otherwise(F.col(old)).cast(docs.schema["n_chars"].dataType)
    return done.select(*[values.get(c, F.col(f"_{k}")).alias(c) for k, c in enumerate(names)])
