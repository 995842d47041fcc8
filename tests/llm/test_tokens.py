"""Tokenizing, packing and the coded id files: exact round trips."""

import random

import numpy as np
import pytest

from starloom.llm import id_coder
from starloom.llm.id_files import read_ids, write_ids
from starloom.llm.packing import LevelPacker, pack
from starloom.llm.tokens import TextEncoder


def _reference(tokenizer_json, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_cached_words_give_the_tokenizers_ids(tokenizer_json, odd_texts, monkeypatch):
    monkeypatch.setattr("starloom.llm.tokens.CACHED_WORDS", 50)
    rng = random.Random(1)
    parts = ["a", "the", "'s", " ", " ", "  ", "\n", "\t", "é", "中文", "12", "!", "<|endoftext|>", "\r\n", "　", "_"]
    texts = [*odd_texts, *("".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(2000))]
    got = [ids.tolist() for ids in TextEncoder(tokenizer_json, 0).encode(texts)]
    assert got == _reference(tokenizer_json, texts)


def test_encoder_remembers_as_many_words_as_asked(tokenizer_json, monkeypatch):
    monkeypatch.setattr("starloom.llm.tokens.STEP_CHARS", 200)
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(100)]  # 2,000 made-up words
    encoder = TextEncoder(tokenizer_json, 0, cached_words=100)
    assert [ids.tolist() for ids in encoder.encode(texts)] == _reference(tokenizer_json, texts)
    assert 100 <= len(encoder._cache | encoder._older) <= 400


def test_packing_places_every_token_once(odd_docs, odd_texts, tokenizer_json, no_docs):
    rows = pack(odd_docs.repartition(2), tokenizer_json, size=64).collect()
    want = dict(enumerate(_reference(tokenizer_json, odd_texts)))
    placed, sequences = {i: [] for i in want}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(placed[r.doc_id]) and r.doc_tokens == len(want[r.doc_id])
        placed[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert placed == want
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 2  # one per task
    assert pack(no_docs, tokenizer_json).count() == 0


def test_pieces_go_where_squares_grow_least():
    packer = LevelPacker(10)
    for n in (6, 6, 3):
        assert not list(packer.add(1, np.zeros(n, np.uint32)))
    # Two windows at 6; moving one to 9 leaves 1 + 1 instead of 4 + 1.
    assert packer.counts[6] == 1 and packer.counts[9] == 1


@pytest.mark.parametrize("n", [0, 1, 5, id_coder.BLOCK_IDS, id_coder.BLOCK_IDS + 1, 3 * id_coder.BLOCK_IDS - 7])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 50256).astype("<u4")
    coded = id_coder.encode(ids, 16)
    assert np.array_equal(id_coder.decode(coded, n, 16), ids)
    assert n < 5000 or sum(map(len, coded)) < 1.9 * n


def test_coder_learns_repeated_contexts_and_finds_damage():
    ids = np.tile(np.random.default_rng(0).integers(0, 50000, 50), 100).astype("<u4")
    coded = id_coder.encode(ids, 16)
    assert sum(map(len, coded)) < 0.5 * len(ids)
    damaged = coded[0][:20] + bytes([coded[0][20] ^ 1]) + coded[0][21:]
    with pytest.raises(ValueError):
        id_coder.decode([damaged], len(ids), 16)


def test_id_files_round_trip(spark, tmp_root, odd_docs, odd_texts, tokenizer_json, no_docs, monkeypatch):
    monkeypatch.setattr("starloom.llm.id_files.SEGMENT_IDS", 500)
    write_ids(odd_docs, f"{tmp_root}/ids", tokenizer_json)
    start = 0
    rows = {r.doc_id: r for r in read_ids(spark, f"{tmp_root}/ids").collect()}
    for i, ids in enumerate(_reference(tokenizer_json, odd_texts)):
        assert rows[i].start == start and np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        start += len(ids)
    write_ids(no_docs, f"{tmp_root}/none", tokenizer_json)
    assert read_ids(spark, f"{tmp_root}/none").count() == 0
