"""Probabilities of words under a unigram subword model, over all segmentations."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd

START = "▁"
#: Array cells that one step works on.
CELLS = 1 << 15


def vocabulary(name: str, folder: str | None = None) -> tuple[list[str], np.ndarray]:
    """Pieces without capital letters of a ``sentencepiece`` file, and their scores.

    ``folder`` defaults to ``$TOKENIZER_DIR``.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    kept = {}
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)
                or START in piece[1:] or any("A" <= c <= "Z" for c in piece)):
            kept[piece] = model.get_score(k)
    return list(kept), np.array(list(kept.values()))


def prior(scores: np.ndarray) -> np.ndarray:
    """Log probabilities that fall with the rank of a piece's score.

    Two more entries stand for all single bytes, used for characters without
    a piece, and for the end of a text.
    """
    rank = np.argsort(np.argsort(-scores))
    weights = np.append(1 / (rank + 10.0), [1e-3, 1e-3])
    return np.log(weights / weights.sum())


class Lattice:
    """All ways to write words with ``pieces``, weighted by the log probabilities ``weights``."""

    def __init__(self, pieces: list[str], weights: np.ndarray):
        self._weights, self._bytes = weights, len(pieces)
        self._longest = max(map(len, pieces))
        by_length = defaultdict(list)
        for k, piece in enumerate(pieces):
            by_length[len(piece)].append((self._codes([piece])[0], k))
        self._index = {}
        for n, own in by_length.items():
            keys = np.zeros(len(own), np.uint64)
            codes = np.stack([c for c, _ in own])
            for k in range(n):
                keys = self._roll(keys, codes[:, k])
            self._index[n] = pd.Index(keys), np.array([k for _, k in own])

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)

    @staticmethod
    def _roll(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = (keys + codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return keys ^ (keys >> np.uint64(32))

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word, end and length less 1: the piece there, how often, its log weight."""
        n, size = codes.shape
        depth = min(self._longest, size)
        piece = np.full((n, size, depth), -1)
        keys = np.zeros((n, size), np.uint64)
        for k in range(depth):
            keys = self._roll(keys[:, :size - k], codes[:, k:])
            if k + 1 in self._index:
                index, number = self._index[k + 1]
                at = index.get_indexer(keys.ravel()).reshape(keys.shape)
                piece[:, k:, k] = np.where(at >= 0, number[at], -1)
        weight = np.where(piece >= 0, self._weights[piece], -np.inf)
        times = np.ones(piece.shape)
        bare = piece[:, :, 0] < 0
        n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        piece[:, :, 0][bare] = self._bytes
        times[:, :, 0][bare] = n_bytes[bare]
        weight[:, :, 0][bare] = n_bytes[bare] * (self._weights[self._bytes] - np.log(256))
        return piece, times, weight

    @staticmethod
    def _sum(x: np.ndarray) -> np.ndarray:
        top = x.max(axis=1)
        return top + np.log(np.exp(x - top[:, None]).sum(axis=1))

    def _forward(self, weight: np.ndarray) -> np.ndarray:
        """Log probability of every prefix, after ``depth`` places that nothing reaches."""
        n, size, depth = weight.shape
        out = np.full((n, depth + size), -np.inf)
        out[:, depth - 1] = 0
        for k in range(size):
            out[:, depth + k] = self._sum(out[:, k:depth + k][:, ::-1] + weight[:, k])
        return out

    def _groups(self, words: list[str]):
        """Places of words of equal length, in groups of bounded size, with their characters."""
        by_length = defaultdict(list)
        for k, word in enumerate(words):
            by_length[len(word)].append(k)
        for size, places in by_length.items():
            step = max(1, CELLS // (size + 1))
            for at in range(0, len(places), step):
                own = places[at:at + step]
                yield own, self._codes([START + words[k] for k in own])

    def scores(self, words: list[str]) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        out = np.zeros(len(words))
        for own, codes in self._groups(words):
            out[own] = self._forward(self._edges(codes)[2])[:, -1]
        return out

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` occurrences of the words, on average."""
        out = np.zeros(len(self._weights))
        for own, codes in self._groups(words):
            piece, times, weight = self._edges(codes)
            n, size, depth = weight.shape
            before = self._forward(weight)
            after = np.full((n, size + depth), -np.inf)  # of every suffix
            after[:, size] = 0
            padded = np.concatenate([weight, np.full((n, depth, depth), -np.inf)], axis=1)
            steps = np.arange(depth)
            for k in range(size - 1, -1, -1):
                after[:, k] = self._sum(after[:, k + 1:k + 1 + depth] + padded[:, k + steps, steps])
            starts = np.stack([before[:, k:depth + k][:, ::-1] for k in range(size)], axis=1)
            share = np.exp(starts + weight + after[:, 1:size + 1, None] - before[:, -1][:, None, None])
            share *= times * counts[own][:, None, None]
            used = share > 0
            out += np.bincount(piece[used], share[used], len(out))
        return out
