"""Finding runs: stretches of a text whose words repeat with one period.

At doubling scales the words are cut into blocks.  A number-theoretic transform
gives the sum of squared differences between each block and every place in the
words that follow it.  A sum of zero means the block occurs there again, and
the distance between the two is a candidate period, which is then extended in
both directions as far as it holds.

A run of at least three periods and 24 words holds a whole block together with
its next occurrence at some scale, so none is missed.  All sums are exact:
residues are small enough for their products to fit a double.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.shared import BASE, INVERSE, chunks, mix, powers, split_words, word_hashes

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: The shortest block, and the longest: transforms have twice as many points, and PRIME allows 2**20.
SHORTEST, LONGEST = 8, 1 << 19
#: The transform's modulus, 7 * 2**20 + 1, and a generator of its units.
PRIME, GENERATOR = 7340033, 3
#: Points up to which a transform is one matrix product.
DIRECT = 128
#: Words that are searched together.
CHUNK_WORDS = 1 << 17

RUNS = "array<struct<start: long, length: long, period: long>>"


def reduced(x: np.ndarray) -> np.ndarray:
    """The residues of whole numbers modulo PRIME that are nearest to zero."""
    nearest = x * (1 / PRIME)
    np.rint(nearest, out=nearest)
    nearest *= PRIME
    return np.subtract(x, nearest, out=nearest)


@lru_cache(maxsize=None)
def units(points: int) -> np.ndarray:
    """The powers of a root of unity of order ``points``."""
    root, out = pow(GENERATOR, (PRIME - 1) // points, PRIME), np.ones(1)
    while len(out) < points:
        out = np.concatenate([out, reduced(out * pow(root, len(out), PRIME))])
    return out


@lru_cache(maxsize=None)
def waves(rows: int, columns: int, order: int) -> np.ndarray:
    """A root of unity of the given order, to the power row * column."""
    return units(order)[np.outer(np.arange(rows), np.arange(columns)) % order]


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform along the last axis, whose length is a power of two."""
    points = x.shape[-1]
    if points <= DIRECT:
        return reduced(x @ waves(points, points, points))
    outer = 64
    inner = points // outer
    columns = transform(np.ascontiguousarray(x.reshape(*x.shape[:-1], outer, inner).swapaxes(-1, -2)))
    turned = reduced(columns * waves(inner, outer, points))
    rows = transform(np.ascontiguousarray(turned.swapaxes(-1, -2)))
    return np.ascontiguousarray(rows.swapaxes(-1, -2)).reshape(x.shape)


def recurrences(codes: np.ndarray, size: int, step: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again, and at what distance.

    Looks at distances from step * size up to the next multiple of ``size``.
    ``codes`` are residues of the words, at least step + 2 blocks longer than ``blocks``.
    """
    cut = codes[:(blocks + step + 1) * size].reshape(-1, size)
    spectra = transform(np.pad(cut, ((0, 0), (0, size))))
    signs = np.tile([1.0, -1.0], size)  # moves the second of two blocks behind the first
    text = spectra[step:step + blocks] + signs * spectra[step + 1:]
    backwards = -np.arange(2 * size) % (2 * size)
    products = transform(reduced(spectra[:blocks] * reduced(text[:, backwards])))[:, :size]
    squares = np.concatenate([[0.0], np.cumsum(reduced(codes[:(blocks + step + 1) * size] ** 2))])
    of_text = squares[(step + 1) * size:-1] - squares[step * size:-1 - size]
    own = np.diff(squares[:blocks * size + 1:size])
    # The transform of a transform is 2 * size times the values, so the squares are scaled alike.
    sums = size * reduced(own[:, None] + of_text.reshape(blocks, size)) - products
    block, beyond = np.nonzero(reduced(sums) == 0)
    return block, beyond + step * size


class Agreement:
    """How far words agree from two places on, by hashes of prefixes."""

    def __init__(self, hashes: np.ndarray):
        self.n = len(hashes)
        self.powers = powers(BASE, self.n + 1)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(hashes * powers(INVERSE, self.n), out=self.sums[1:])

    def _same(self, a, b, length):
        one, two = self.sums[a + length] - self.sums[a], self.sums[b + length] - self.sums[b]
        return one * self.powers[a] == two * self.powers[b]

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from a and from b > a on."""
        found = np.zeros(len(a), np.int64)
        for step in 1 << np.arange(self.n.bit_length())[::-1]:
            longer = np.flatnonzero(b + found + step <= self.n)
            ok = self._same(a[longer], b[longer], found[longer] + step)
            found[longer[ok]] += step
        return found

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree up to, but without, a and b > a."""
        found = np.zeros(len(a), np.int64)
        for step in 1 << np.arange(self.n.bit_length())[::-1]:
            longer = np.flatnonzero(a - found - step >= 0)
            length = found[longer] + step
            ok = self._same(a[longer] - length, b[longer] - length, length)
            found[longer[ok]] += step
        return found


def explained(runs: np.ndarray, size: int, blocks: int, block: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Which recurrences lie in a known run and only repeat its period.

    Runs of smaller periods cannot share two blocks, so each block has one at most.
    """
    end, period = np.zeros(blocks, np.int64), np.ones(blocks, np.int64)
    first, last = -(-runs[:, 0] // size), np.minimum(runs[:, 1] // size - 2, blocks - 1)
    n = np.maximum(last - first + 1, 0)
    inside = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    end[inside], period[inside] = np.repeat(runs[:, 1], n), np.repeat(runs[:, 2], n)
    return (distance % period[block] == 0) & ((block + 1) * size + distance <= end[block])


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """All runs of each text, given the hashes of its words: rows of start, length, period.

    A run cannot be extended without breaking its period, which is its
    smallest.  Rows are ordered by start, then period.
    """
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    lengths = np.array([len(texts[k]) for k in order], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1  # one word of its own separates two texts
    longest = int(lengths.max(initial=0))
    total = int((lengths + 1).sum())
    tail = 4 * max(SHORTEST, longest)
    hashes = mix(np.arange(1, total + tail + 1, dtype=np.uint64))
    for start, k in zip(starts, order, strict=True):
        hashes[start:start + len(texts[k])] = texts[k]
    codes = reduced((hashes % np.uint64(PRIME)).astype(np.float64))
    agreement, runs = None, np.empty((0, 3), np.int64)
    size, step = SHORTEST, 0
    while longest >= max(LEAST_WORDS, LEAST_PERIODS * size * step):
        long_enough = lengths >= max(LEAST_WORDS, LEAST_PERIODS * size * step)
        blocks = int(-(-(starts + lengths)[long_enough][-1] // size))
        block, distance = recurrences(codes, size, step, blocks)
        new = (distance > 0) & ~explained(runs, size, blocks, block, distance)
        a, distance = block[new] * size, distance[new]
        if len(a):
            agreement = agreement or Agreement(hashes)
            begin = a - agreement.backward(a, a + distance)
            end = a + distance + agreement.forward(a, a + distance)
            ok = end - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance)
            runs = np.unique(np.concatenate([runs, np.stack([begin, end, distance], axis=1)[ok]]), axis=0)
            # Multiples of a run's period give the same stretch again.
            again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
            runs = runs[np.concatenate([[True], ~again])[:len(runs)]]
        size, step = (size, step + 1) if step == 0 or size == LONGEST else (2 * size, 1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    edges = np.searchsorted(runs[:, 0], np.stack([starts, starts + lengths + 1]))
    out = [None] * len(texts)
    for k, start, low, high in zip(order, starts, *edges, strict=True):
        mine = runs[low:high]
        out[k] = np.stack([mine[:, 0] - start, mine[:, 1] - mine[:, 0], mine[:, 2]], axis=1)
    return out


def beyond_first_period(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Which words lie in a run after its first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def strongest(runs: np.ndarray) -> dict | None:
    """The run with most periods; of equal ones the first, then that of the smallest period."""
    if not len(runs):
        return None
    start, length, period = max(runs.tolist(), key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    return {"start": start, "length": length, "period": period}


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """doc_ids and words of some rows at a time, about CHUNK_WORDS words or one long text."""
    ids, texts, n = [], [], 0
    for batch in chunks(batches):
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc_id.as_py())
            texts.append(split_words(text.as_py()))
            n += len(texts[-1])
            if n >= CHUNK_WORDS:
                yield ids, texts
                ids, texts, n = [], [], 0
    if ids:
        yield ids, texts


def with_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs``, the ``strongest`` run, and the ``collapsed`` text of every row of ``docs``.

    A run is a stretch of at least 24 words and three periods in which words
    one period apart are the same.  ``runs`` lists them by start, then period,
    counting words from 0.  ``strongest`` has the most periods and is null
    where there is no run.  ``collapsed`` keeps the first period of each run
    and all words outside, joined by one space.

    Needs columns ``doc_id`` and ``text``; others are left out.  Null and empty
    texts have no words, hence no runs and an empty ``collapsed``.  Repeated
    rows each give a row; an empty table gives none.  Words are compared by
    hashes of 64 bits.
    """
    def search(batches):
        for ids, texts in _gathered(batches):
            found = find_runs([word_hashes(words) for words in texts])
            kept = []
            for words, runs in zip(texts, found, strict=True):
                if len(runs):
                    words = [words[k] for k in np.flatnonzero(~beyond_first_period(runs, len(words)))]
                kept.append(b" ".join(words))
            listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
                      for runs in found]
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(listed, pa.list_(run)),
                 pa.array([strongest(r) for r in found], run), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "strongest", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, runs {RUNS}, strongest {RUNS[6:-1]}, collapsed string")
