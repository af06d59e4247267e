"""Token counts, token files and packing against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from poolspeed.llm.packing import best_two_fit, pack
from poolspeed.llm.pretokens import PretokenEncoder, tokenizer_file
from poolspeed.llm.token_counts import token_counts
from poolspeed.llm.token_files import read_token_files, token_checksums, write_token_files


def library_ids(name, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    parts = list("abXZ 't19.,!\n\t  éß漢😀́\x1c\x85\xa0Σİ") + ["<|endoftext|>", "  ", " the", "n't", ".\nThe"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4000)]
    known = PretokenEncoder(tokenizer_file(name))
    assert [x.tolist() for x in known.ids(pa.array(texts))] == library_ids(name, texts)


def test_counts(docs, texts, empty):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    got = {r["doc_id"]: r for r in token_counts(docs, tokenizer, limit=50).collect()}
    for (key, text), ids in zip(texts.items(), library_ids("byte_bpe_50k.json", texts.values()), strict=True):
        assert tuple(got[key]) == (key, len((text or "").encode()), len(ids), len(ids) > 50)
    assert token_counts(empty, tokenizer, limit=50).count() == 0


def test_files_hold_the_corpus_in_order(spark, docs, texts, empty, tmp_path):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    write_token_files(docs, str(tmp_path / "a"), tokenizer, end_id=0)
    got = sorted(token_checksums(read_token_files(spark, str(tmp_path / "a"))).collect())
    start = 0
    for row, key, ids in zip(got, texts, library_ids("byte_bpe_50k.json", texts.values()), strict=True):
        ids = np.array([*ids, 0], "<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(empty, str(tmp_path / "b"), tokenizer, end_id=0)
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_packing_places_every_piece_once(docs, texts, empty):
    tokenizer, size = tokenizer_file("word_bpe_49k.json"), 512
    rows = pack(docs.union(docs.where("doc_id = 21")), tokenizer, end_id=1, size=size).collect()
    want = {k: np.array([*ids, 1], "<u4") for k, ids in zip(
        texts, library_ids("word_bpe_49k.json", texts.values()), strict=True)}
    sequences, tokens = defaultdict(list), defaultdict(int)
    for r in rows:
        piece = want[r["doc_id"]][r["start"]:r["start"] + size]
        assert r["start"] == r["piece"] * size
        assert (r["length"], r["ids_crc32"]) == (len(piece), zlib.crc32(piece.tobytes()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        tokens[r["doc_id"]] += r["length"]
    assert tokens == {k: len(v) * (2 if k == 21 else 1) for k, v in want.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= -(-sum(tokens.values()) // size) + 1
    assert pack(empty, tokenizer, end_id=1, size=size).count() == 0


def test_two_pieces_replace_the_shortest_for_a_tighter_fit():
    # Greedy filling takes 6 + 3 and leaves a gap of 1; 6 + 2 + 2 leaves none.
    first = [f for f in best_two_fit({6: 1, 3: 1, 2: 2}, 10) if f.first_sequence == 0]
    assert {(f.length, f.copies) for f in first} == {(6, 1), (2, 2)}
