"""Language-model scores of documents from a lattice of subwords.

The model is a unigram model over the pieces of an existing vocabulary.  The
probability of a word sums over all ways to write it with those pieces.  The
pieces' scores start from the vocabulary and are re-estimated on the training
words.  A word seen in training also counts as a piece of its own, discounted
so that unseen words keep their share.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.lattice import Lattice, prior
from poolspeed.llm.shared import (
    BLOCK_BYTES, among, blocks_for, by_span, packed, span_of, split_words, stored, unpacked, word_hashes,
)

#: Distinct words that a task counts before it passes them on; rounds of re-estimation.
COUNTED, ROUNDS = 200_000, 2


class Totals(NamedTuple):
    """Of the training tokens: all, distinct, and ends; and the discount of seen words."""

    tokens: int
    distinct: int
    ends: int
    discount: float


def training_words(docs: DataFrame) -> DataFrame:
    """word, n: how often ``docs`` have each word, A-Z in lower case."""
    def count(batches):
        known = Counter()
        def rows():
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(known), pa.binary()).cast(pa.string()), pa.array(list(known.values()), pa.int64())],
                ["word", "n"])
            known.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                known.update([w.lower() for w in split_words(text.as_py())])
                if len(known) > COUNTED:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def totals(words: DataFrame, ends: int) -> Totals:
    n, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return Totals(n + ends, distinct + (ends > 0), ends, (once + 0.5) / (once + 2 * twice + 1))


def fitted(words: DataFrame, pieces: list[str], scores: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of the pieces, re-estimated on every distinct training word."""
    def expected(weights: np.ndarray):
        def run(batches):
            lattice, out = Lattice(pieces, weights), np.zeros(len(weights))
            for batch in batches:
                out += lattice.expected(batch.column(0).to_pylist(), np.ones(batch.num_rows))
            used = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(out[used])], ["piece", "n"])
        return run

    weights = prior(scores)
    for _ in range(rounds):
        sums = (words.select("word").mapInArrow(expected(weights), "piece long, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).collect())  # a row for each piece at most
        n = np.full(len(weights), 0.1)
        n[-1] = 1e-9  # the end of a text is scored apart
        for row in sums:
            n[row["piece"]] += row["n"]
        weights = np.log(n / n.sum())
    return weights


def mixed(counts: np.ndarray, lattice: np.ndarray, of: Totals) -> np.ndarray:
    """log10 probability of words by their training counts and lattice log probabilities."""
    words = of.distinct - (of.ends > 0)
    rest = of.discount * words / of.tokens if words else 1.0  # the share that discounts leave
    own = np.maximum(counts - of.discount, 1e-300) / max(1, of.tokens)
    return np.logaddexp(np.log(own), np.log(rest) + lattice) / np.log(10)


def scored(docs: DataFrame, training: Column, pieces: list[str], scores: np.ndarray) -> DataFrame:
    """Scores of every document by a model of those for which ``training`` holds.

    Tokens are a text's words, A-Z in lower case, and one end.  Returns doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (an
    additively smoothed unigram model) and score, both log10 probabilities of
    the whole text.  A null text has only its end.  ``pieces`` and ``scores``
    are an existing vocabulary.  Rows that repeat a doc_id are scored one by one.
    """
    learned = docs.filter(training)
    words = stored(training_words(learned), "words")
    of = totals(words, learned.count())
    weights = fitted(words, pieces, scores)
    blocks = blocks_for(docs, "text", BLOCK_BYTES)
    held = (docs.select("doc_id", "text")
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
            .repartition(blocks, "block"))

    def hashed(text: str | None) -> np.ndarray:
        return word_hashes([w.lower() for w in split_words(text)])

    def ask(rows: pa.Table) -> pa.Table:
        own = np.unique(np.concatenate([hashed(x.as_py()) for x in rows["text"]]))
        asked, parts = by_span(own, blocks)
        return pa.table({"span": pa.array(asked, pa.int32()),
                         "block": pa.array([rows["block"][0].as_py()] * len(asked), pa.int32()),
                         "hashes": pa.array([packed(x) for x in parts], pa.binary())})

    def weigh(batches):
        lattice = Lattice(pieces, weights)
        for batch in batches:
            names = batch.column(0).to_pylist()
            hashes = word_hashes([x.encode() for x in names])
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_of(hashes, blocks)), pa.array(hashes.view(np.int64)),
                 batch.column(1), pa.array(lattice.scores(names))], ["span", "hash", "n", "weight"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        hashes = known["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        hashes, n, weight = hashes[order], known["n"].to_numpy()[order], known["weight"].to_numpy()[order]
        out = []
        for row in asked["hashes"]:
            own = unpacked(row.as_py())
            at, found = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1), among(own, hashes)
            out.append((n[at] * found if len(n) else np.zeros(len(own), np.int64),
                        weight[at] * found if len(n) else np.zeros(len(own))))
        return pa.table({"span": asked["span"], "block": asked["block"],
                         "n": pa.array([a.astype(np.int64).tobytes() for a, _ in out], pa.binary()),
                         "weight": pa.array([b.tobytes() for _, b in out], pa.binary())})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        each = [hashed(x.as_py()) for x in rows["text"]]
        own, where = np.unique(np.concatenate(each), return_inverse=True)
        answers = answers.sort_by("span")
        n = np.frombuffer(b"".join(answers["n"].to_pylist()), np.int64)
        weight = np.frombuffer(b"".join(answers["weight"].to_pylist())).copy()
        unseen = {}  # words that training lacks get their lattice probability here
        ends = np.cumsum([0, *map(len, each)])
        for k in np.flatnonzero(np.add.reduceat(np.append(n[where] == 0, False), ends[:-1]) * (np.diff(ends) > 0)):
            names = [w.lower() for w in split_words(rows["text"][int(k)].as_py())]
            unseen.update((at, names[j]) for j, at in enumerate(where[ends[k]:ends[k + 1]]) if not n[at])
        if unseen:
            weight[list(unseen)] = Lattice(pieces, weights).scores([w.decode() for w in unseen.values()])
        smooth = lambda c: np.log10((c + 0.1) / (of.tokens + 0.1 * (of.distinct + 1)))
        sums = lambda x: np.diff(np.append(0, np.cumsum(x[where]))[ends])
        exact = lambda x: np.array([x[where[a:b]].sum() for a, b in zip(ends[:-1], ends[1:], strict=True)])
        end = np.log10(max(of.ends, 0.1) / max(1, of.tokens))
        return pa.table({
            "doc_id": rows["doc_id"], "n_tokens": pa.array(np.diff(ends) + 1),
            "n_known": pa.array(sums((n > 0).astype(np.int64)) + int(of.ends > 0)),
            "train_tokens": pa.array(np.full(len(each), of.tokens)),
            "base_score": pa.array(exact(smooth(n)) + smooth(of.ends)),
            "score": pa.array(exact(mixed(n, weight, of)) + end)})

    answers = (held.groupBy("block").applyInArrow(ask, "span int, block int, hashes binary").groupBy("span")
               .cogroup(words.mapInArrow(weigh, "span int, hash long, n long, weight double").groupBy("span"))
               .applyInArrow(answer, "span int, block int, n binary, weight binary"))
    return held.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
