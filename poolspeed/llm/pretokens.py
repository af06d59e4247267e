"""Tokenizing whole texts by way of their distinct pre-tokens.

A text is cut before each space that a non-space follows.  The tokenizers
handled here never join characters across such a cut, so every distinct part
is tokenized once and its result reused for all its occurrences.  Parts of
plain letters and punctuation are cut further, into the library's own
pre-tokens.  Texts in which a cut would not be safe (runs of spaces, special
strings) are given to the tokenizer whole, so the ids are always its own.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct strings that each memory of a task holds; then it starts afresh.
REMEMBERED = 500_000

#: Letters that stay single letters in lower case (a dotted capital I does not).
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"
_PRETOKEN = re.compile(f" ?{_LETTER}+|[.,;:!?]+|\n(?={_LETTER})")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(0x100 + k) for k, b in enumerate(others)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


@lru_cache(maxsize=2)
def _library(tokenizer: str):
    """The library's tokenizer, kept between a Python worker's tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    out = Tokenizer.from_str(tokenizer)
    out.no_truncation()
    out.no_padding()
    return out


class PretokenEncoder:
    """Token ids or token counts of texts under one ``tokenizers`` file."""

    def __init__(self, tokenizer: str):
        self._tokenizer = _library(tokenizer)
        self._model = self._tokenizer.model
        # Tokenizers in lower case also drop the space before a word.
        self._lower = "Lowercase" in repr(self._tokenizer.normalizer)
        self._letters = _byte_letters()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._pretokens: dict[str, bytes] = {}
        self._parts: dict[str, bytes | None] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pretoken(self, text: str) -> bytes:
        """Ids of one pre-token of letters or punctuation, straight from the library's model."""
        if self._lower:
            text = text.lower().strip()
        letters = text.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(letters)]).tobytes() if letters else b""

    def _plain(self, text: str) -> bytes | None:
        """Ids of a text of letters and punctuation; None for any other."""
        found, known = _PRETOKEN.findall(text), self._pretokens
        if sum(map(len, found)) < len(text):
            return None
        for x in found:
            if x not in known:
                known[x] = self._pretoken(x)
        return known[found[0]] if len(found) == 1 else b"".join([known[x] for x in found])

    def _mixed(self, texts: list[str], ids: list[bytes | None]) -> list[bytes]:
        """``ids`` with those that are None filled in by the library."""
        rest = iter(self._whole([t for t, x in zip(texts, ids, strict=True) if x is None]))
        return [next(rest) if x is None else x for x in ids]

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of each part after a space; None: not to be cut off."""
        if len(self._parts) > REMEMBERED:
            self._parts.clear()
        if len(self._pretokens) > REMEMBERED:
            self._pretokens.clear()
        new = [x for x in parts if x not in self._parts]
        self._parts.update(dict.fromkeys(new))
        safe = [x for x in new if x and not x[0].isspace()]
        spaced = [" " + x for x in safe]
        self._parts.update(zip(safe, self._mixed(spaced, list(map(self._plain, spaced))), strict=True))

    def _encoded(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct parts; for each part in order, which one it is; where texts
        begin among the parts; which texts must be encoded whole."""
        split = pc.split_pattern(texts, " ")
        first = split.offsets.to_numpy()[:-1]
        parts = split.flatten().dictionary_encode()
        names, which = parts.dictionary.to_pylist(), parts.indices.to_numpy().copy()
        self._learn(names)
        ids = [self._parts[x] for x in names]
        heads = [names[k] for k in which[first]]
        which[first] = len(names) + np.arange(len(first))
        odd = np.array([x is None for x in ids] + [False] * len(heads))
        special = np.logical_or.reduce([pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
                                        for s in self._special])
        return ([x or b"" for x in ids] + self._mixed(heads, list(map(self._plain, heads))), which, first,
                np.logical_or.reduceat(odd[which], first) | special)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Each text's number of tokens: its parts' frequencies times their pieces."""
        ids, which, first, odd = self._encoded(texts)
        pieces = np.array([len(x) // 4 for x in ids])
        out = np.add.reduceat(pieces[which], first)
        for k in np.flatnonzero(odd):
            out[k] = len(self._whole([texts[k].as_py()])[0]) // 4
        return out

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's token ids."""
        ids, which, first, odd = self._encoded(texts)
        ends = np.cumsum([0, *map(len, ids)]) // 4
        pieces = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), "<u4"))
        taken = pieces.take(pa.array(which))
        starts = taken.offsets.to_numpy()[first[1:]]
        out = np.split(taken.flatten().to_numpy(), starts)
        for k in np.flatnonzero(odd):
            out[k] = np.frombuffer(self._whole([texts[k].as_py()])[0], "<u4")
        return out
