"""Language identification with error-correcting output codes.

Each language has a codeword of signs.  A linear classifier over hashed
letter n-grams predicts each sign, and the language whose codeword costs the
least loss wins, so a few wrong signs do no harm.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.llm.shared import chunks

#: Hashed n-grams of one to three bytes; labelled documents that training reads at most.
FEATURES, SAMPLE = 4096, 2000
UNKNOWN = "und"
#: A text is ambiguous when the best codeword costs less than this much below the next.
GAP = 0.1

_CODES = np.zeros(256, np.uint32)  # letters and bytes beyond ASCII; everything else is a space
_CODES[97:123] = np.arange(1, 27)
_CODES[128:] = np.arange(27, 155)


class Model(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # a row of signs for each language
    weights: np.ndarray  # a column for each sign; the last row is the offset


def features(text: str) -> np.ndarray:
    """Square roots of the text's n-gram frequencies, of length 1, and a 1 for the offset."""
    x = np.append(_CODES[np.frombuffer(text.lower().encode(), np.uint8)], np.uint32(0))
    x = x[(x > 0) | (np.append(np.uint32(1), x[:-1]) > 0)]  # one space at a time
    pairs = x[1:] + x[:-1] * np.uint32(155)
    triples = pairs[1:] + x[:-2] * np.uint32(155 * 155)
    grams = np.concatenate([x, pairs + np.uint32(1 << 10), triples + np.uint32(1 << 16)])
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.append(np.sqrt(counts / max(1, len(grams))), 1).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """Signs for ``n`` languages, far apart: the best of many random tables."""
    rng, best, most = np.random.default_rng(7), np.ones((n, 1)), -1
    if n < 2:
        return best
    for _ in range(200):
        table = rng.choice([-1.0, 1.0], (n, 7 + 10 * int(np.ceil(np.log2(n)))))
        table = table[:, np.abs(table.sum(axis=0)) < n]  # a sign that all share tells nothing
        apart = min((table[a] != table[b]).sum() for a in range(n) for b in range(a))
        if apart > most:
            best, most = table, apart
    return best


def train(texts: list[str], languages: list[str], penalty: float = 0.01) -> Model:
    """Fit the sign classifiers by regularised least squares."""
    names = sorted(set(languages))
    words = codewords(len(names))
    if not names:
        return Model(names, words, np.zeros((FEATURES + 1, 1), np.float32))
    x = np.stack([features(t) for t in texts])
    signs = words[[names.index(a) for a in languages]]
    weights = x.T @ np.linalg.solve(x @ x.T + penalty * np.eye(len(x)), signs)
    return Model(names, words, weights.astype(np.float32))


def decode(model: Model, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword by hinge loss, its share of likelihood, and whether another is near."""
    loss = np.maximum(0, 1 - signs[:, None, :] * model.codewords).mean(axis=2)
    order = np.sort(loss, axis=1)
    share = np.exp(-8 * (loss - order[:, :1]))
    near = order[:, 1] - order[:, 0] < GAP if loss.shape[1] > 1 else np.zeros(len(loss), bool)
    return loss.argmin(axis=1), 1 / share.sum(axis=1), near


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on at most ``sample`` rows (doc_id, text, lang), shared evenly by the languages.

    Rows without a language or a letter are left out.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    n = usable.select("lang").distinct().count()
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (labelled.filter(F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("nth", nth).filter(F.col("nth") <= sample // max(1, n)).select("doc_id"))
    rows = (usable.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")  # at most ``sample`` rows
            .orderBy("doc_id", "text").limit(sample).select("text", "lang").collect())
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every row of ``docs``.

    Only the text decides.  A null text, one without letters, and every text
    under a model without languages is ``und`` with a score of 0.  Repeated
    rows get equal results, and an empty table gives none.
    """
    def predict(batches):
        for batch in chunks(batches, 512):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            known = np.array([bool(model.languages and any(map(str.isalpha, t))) for t in texts])
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            unclear = ~known
            if known.any():
                x = np.stack([features(t) for t, k in zip(texts, known, strict=True) if k])
                best, scores[known], unclear[known] = decode(model, x @ model.weights)
                names[known] = np.array(model.languages, object)[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(unclear)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
