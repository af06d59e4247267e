"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often it has them.  For every
place of a fingerprint, gamma and uniform variables that depend only on the
word and the place choose one (word, weight level) of the document.  Two
documents choose the same with a probability equal to their generalised
Jaccard similarity, so the share of equal places estimates it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poolspeed.llm.order import with_followers
from poolspeed.llm.shared import chunks, mix, split_words, word_hashes

PLACES = 64
#: Documents whose words share one table of random variables in a task.
DOCUMENTS = 256
#: Words whose random variables are drawn at a time.
TERMS = 512


def _variables(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """r and log c, with r and c from Gamma(2, 1), and b from [0, 1), for each term and place."""
    places = np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = lambda x, at: (((x >> np.uint64(at)) & np.uint64(0x1FFFFF)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 21)
    r, c, b = (np.empty((len(terms), PLACES), np.float32) for _ in range(3))
    for at in range(0, len(terms), TERMS):  # in steps that fit a processor's cache
        own = slice(at, at + TERMS)
        first = mix(terms[own, None] + places)
        second = mix(first + np.uint64(0x9E3779B97F4A7C15))
        r[own] = -np.log(bits(first, 0) * bits(first, 21))
        c[own] = np.log(-np.log(bits(first, 42) * bits(second, 0)))
        b[own] = bits(second, 21)
    return r, c, b


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``PLACES`` 16-bit samples for each text; zeros without words."""
    each = [np.unique(word_hashes(split_words(t)), return_counts=True) for t in texts]
    terms, where = np.unique(np.concatenate([h for h, _ in each]), return_inverse=True)
    r, c, b = _variables(terms)
    once = c - r * (1 - b)  # the value to minimise, for a weight of one
    out, at = np.zeros((len(texts), PLACES), np.uint16), 0
    for k, (hashes, counts) in enumerate(each):
        own = where[at:at + len(hashes)]
        at += len(hashes)
        if not len(own):
            continue
        values, more = once[own], np.flatnonzero(counts > 1)
        if len(more):
            x = own[more]
            level = np.floor(np.log(counts[more]).astype(np.float32)[:, None] / r[x] + b[x])
            values[more] = c[x] - r[x] * (level - b[x] + 1)
        chosen = values.min(axis=0) + np.float32(0)  # the least value tells word and level
        out[k] = mix(chosen.view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places: an estimate of the generalised Jaccard similarity."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edited copy ends with the start of the next document in order of
    doc_id.  Returns doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (hexadecimal), near_edited and near_next.  A null text
    counts as empty; texts without words are alike.  Only doc_id and text are
    read; repeated rows are each other's successors.
    """
    def sample(batches):
        waiting = None  # the last row and its fingerprint, until its successor comes
        for batch in chunks(batches, DOCUMENTS):
            rows = batch.to_pylist()
            before = [waiting and waiting[0], *rows[:-1]]
            pairs = [k for k, row in enumerate(before) if row and not row["follower"]]
            changed = [edited(before[k]["text"], rows[k]["text"]) for k in pairs]
            prints = fingerprints([r["text"] for r in rows] + changed)
            own = [waiting and waiting[1], *prints[:len(rows)]]
            waiting = rows[-1], prints[len(rows) - 1]
            if not pairs:
                continue
            out = [(before[k]["doc_id"], len(before[k]["text"]), hashlib.sha256(text.encode()).hexdigest(),
                    own[k].tobytes().hex(), new.tobytes().hex(), likeness(own[k], new), likeness(own[k], own[k + 1]))
                   for k, text, new in zip(pairs, changed, prints[len(rows):], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_followers(docs).mapInArrow(
        sample, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double")
