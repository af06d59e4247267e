"""Finding benchmark items inside training documents.

Windows of a document as long as a benchmark item get a SimHash fingerprint,
whose bits are majority votes of the window's words.  A multi-index over four
blocks of the fingerprint finds every item within ``RADIUS`` bits, because at
least one block then differs in no more than a quarter of those bits.  What it
finds is confirmed by the exact similarity of the word shingles.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.shared import chunks, split_words, stored, window_hashes, word_hashes

#: Within 11 bits, one of four blocks differs in two bits at most.
RADIUS, BLOCKS = 11, 4
#: Benchmark items that tasks hold at once; more take several passes.
ITEMS = 5000
#: Longest windows of words whose votes fit counters of 8 and of 16 bits.
SHORT, LONGEST = 80, 20_000

_ONES = np.uint64(0x0101010101010101)
_GATHER = np.uint64(0x0102040810204080)
#: The eight bits of each byte as eight counters in one 64-bit number.
_SPREAD = np.array([sum(1 << 8 * k for k in range(8) if byte >> k & 1) for byte in range(256)], np.uint64)

#: The same for four bits and counters of 16 bits.
_FOUR = np.uint64(0x0001000100010001)
_SPREAD_WIDE = np.array([sum(1 << 16 * k for k in range(4) if four >> k & 1) for four in range(16)], np.uint64)


class Item(NamedTuple):
    key: int
    n_words: int
    shingles: dict[int, int]


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and voting weights (1 to 3, by length) of a text's words, A-Z in lower case."""
    words = [w.lower() for w in split_words(text)]
    return word_hashes(words), np.clip(np.fromiter(map(len, words), np.uint64, len(words)) // np.uint64(3), 1, 3)


class Votes:
    """Running sums of the words' votes, from which any window's fingerprint follows."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        self._hashes, self._weights = hashes, weights
        bits = hashes.view(np.uint8).reshape(-1, 8)
        self._sums = [np.concatenate([[np.uint64(0)], np.cumsum(_SPREAD[bits[:, k]] * weights)]) for k in range(8)]
        self._total = np.concatenate([[np.uint64(0)], np.cumsum(weights)])

    def fingerprints(self, width: int) -> np.ndarray:
        """One for each window of ``width`` words."""
        half = (self._total[width:] - self._total[:-width]) >> np.uint64(1)
        if width > SHORT:
            return self._wide(width, half)
        lift = (np.uint64(127) - half) * _ONES  # a majority then sets a counter's top bit
        out = np.zeros(len(lift), np.uint64)
        for k, sums in enumerate(self._sums):
            top = ((sums[width:] - sums[:-width] + lift) >> np.uint64(7)) & _ONES
            out |= ((top * _GATHER) >> np.uint64(56)) << np.uint64(8 * k)
        return out

    def _wide(self, width: int, half: np.ndarray) -> np.ndarray:
        """The same with four counters of 16 bits in a number, summed anew to save memory."""
        lift = (np.uint64(0x7FFF) - half) * _FOUR
        out = np.zeros(len(half), np.uint64)
        for k in range(16):
            votes = _SPREAD_WIDE[(self._hashes >> np.uint64(4 * k)) & np.uint64(15)] * self._weights
            sums = np.concatenate([[np.uint64(0)], np.cumsum(votes)])
            top = (sums[width:] - sums[:-width] + lift) >> np.uint64(15)
            for bit in range(4):
                out |= ((top >> np.uint64(16 * bit)) & np.uint64(1)) << np.uint64(4 * k + bit)
        return out


def window_width(n_words: int) -> int:
    """The window for an item, from few widths, so that items share them.

    It is at least four fifths of a short item.  For a long one it is no more than
    three sevenths: a changed run that leaves three quarters of the shingles
    has at most a seventh of the words, so that much is whole on one side of it.
    """
    most = n_words - 1 if n_words <= SHORT else min(n_words * 3 // 7, LONGEST)
    width = 1
    while (longer := max(width + 1, width * 6 // 5)) <= max(most, 1):
        width = longer
    return width


def anchor_places(n_words: int, width: int) -> list[int]:
    """Where the windows of an item start: at its ends, and in a long one at steps between."""
    last = n_words - width
    steps = 1 if n_words <= SHORT else -(-last * 10 // min(n_words, width * 3 // 2))
    return sorted({last * k // steps for k in range(steps + 1)})


class Index:
    """Items by window width, each with the fingerprints of some of its windows."""

    def __init__(self, items: list[tuple[int, str]], shingle: int):
        self.items, anchors = [], defaultdict(list)
        for key, text in items:
            hashes, weights = _words(text)
            if not len(hashes):
                continue
            width = window_width(len(hashes))
            found = Votes(hashes, weights).fingerprints(width)
            for at in anchor_places(len(hashes), width):
                anchors[width].append((found[at], at, len(self.items)))
            values, counts = np.unique(window_hashes(hashes, min(shingle, len(hashes))), return_counts=True)
            self.items.append(Item(key, len(hashes), dict(zip(values.tolist(), counts.tolist(), strict=True))))
        flips = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                 for bits in combinations(range(64 // BLOCKS), n)]
        self.widths = {}
        for width, own in anchors.items():
            prints = np.array([a[0] for a in own], np.uint64)
            tables = np.zeros((BLOCKS, 1 << 64 // BLOCKS), bool)
            for k in range(BLOCKS):
                block = (prints >> np.uint64(16 * k)) & np.uint64(0xFFFF)
                tables[k, (block[:, None] ^ np.array(flips, np.uint64)).ravel().astype(np.int64)] = True
            self.widths[width] = prints, tables, [a[1:] for a in own]

    def candidates(self, votes: Votes, n_words: int) -> set[tuple[int, int, int]]:
        """(start of the window, words of the item before it, number of the item) in the radius."""
        out = set()
        for width, (prints, tables, anchors) in self.widths.items():
            if n_words < width:
                continue
            own = votes.fingerprints(width)
            blocks = own.view("<u2").reshape(-1, BLOCKS)
            near = np.flatnonzero(np.logical_or.reduce([tables[k][blocks[:, k]] for k in range(BLOCKS)]))
            for mark, (offset, item) in zip(prints, anchors, strict=True):
                for at in near[np.bitwise_count(own[near] ^ mark) <= RADIUS]:
                    out.add((int(at), offset, item))
        return out


def similarity(item: Item, window: np.ndarray) -> float:
    """Generalised Jaccard similarity of an item's and a window's shingle counts."""
    values, counts = np.unique(window, return_counts=True)
    both = sum(min(n, item.shingles.get(v, 0)) for v, n in zip(values.tolist(), counts.tolist(), strict=True))
    return both / (sum(item.shingles.values()) + len(window) - both)


def leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.75) -> DataFrame:
    """Documents that contain a benchmark item, with the place where it fits best.

    One row for each doc_id and item_id whose ``shingle``-word runs in some
    window of the item's length have a similarity of ``least`` or more:
    doc_id, item_id, first_word, n_words and similarity.  Case of A-Z is
    ignored.  Texts and items without words match nothing.  Rows that repeat
    a doc_id are searched one by one and give one row.
    """
    def search(index: Index):
        def run(batches):
            for batch in chunks(batches, 256):
                each = [_words(x.as_py()) for x in batch.column(1)]
                ends = np.cumsum([len(h) for h, _ in each])
                hashes = np.concatenate([h for h, _ in each])
                found = []
                if len(hashes):
                    votes = Votes(hashes, np.concatenate([w for _, w in each]))
                    for at, before, item in index.candidates(votes, len(hashes)):
                        known = index.items[item]
                        doc = int(np.searchsorted(ends, at, "right"))
                        begin = int(ends[doc - 1]) if doc else 0
                        first = max(at - before, begin)
                        last = min(at - before + known.n_words, int(ends[doc]))
                        window = window_hashes(hashes[first:last], min(shingle, last - first, known.n_words))
                        if (near := similarity(known, window)) >= least:
                            found.append((batch.column(0)[doc].as_py(), known.key, first - begin, last - first, near))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*found, strict=True) if found else [[]] * 5, kinds, strict=True)],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"])
        return run

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))

    def matches(k: int) -> DataFrame:
        """What pass ``k`` finds, stored so that its index is not needed any more."""
        index = Index([tuple(r) for r in items.filter(part == k).collect()], shingle)
        return stored(docs.select("doc_id", "text").mapInArrow(
            search(index), "doc_id long, item_id long, first_word long, n_words long, similarity double"), "matches")

    found = reduce(DataFrame.unionByName, map(matches, range(passes)))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"),
                    F.col("best.n_words").alias("n_words"), F.col("best.similarity").alias("similarity")))
