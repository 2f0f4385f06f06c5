"""Token ids against the public tokenizer libraries, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import unicodedata
import zlib

import numpy as np
import pytest
import tiktoken

from snapline.llm import bpe, rans, segments, token_files
from tests.llm.rows import documents, odd_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["it's", "'S", "we'll", "'", "''s", " ", "  ", "\n", "\t", " ", " ", "İx", "é", "ﬁ", "한국", "１２", "²", "½", "!!", "<|endoftext|>",
         "ΟΔΟΣ", "word", "Word,", "-", "\x1c", "क़", "😀", "a_b", "999"]


def texts():
    rng = random.Random(8)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 14))) for _ in range(1500)] + odd_texts()


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    ranks = bpe.read_ranks()
    own = bpe.ByteBpe(ranks)
    theirs = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=dict(zip(own.tokens, own.ids)), special_tokens={})
    for t in texts():
        assert "".join(segments.pieces(t or "")) == (t or "")
        ids = own.encode(t)
        assert ids.tolist() == theirs.encode_ordinary(t or ""), t
        assert own.decode(ids) == (t or "").encode()
    got = bpe.round_trip_report(spark, documents(spark, odd_texts()), ranks).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(own.encode(t)) for i, t in enumerate(odd_texts())}


def test_every_character_is_split_as_tiktoken_splits_it():
    own = bpe.ByteBpe(bpe.read_ranks())
    theirs = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=dict(zip(own.tokens, own.ids)), special_tokens={})
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) != "Co"]
    for i in range(0, len(characters), 4000):
        text = "".join(f"a{c}1{c} " for c in characters[i : i + 4000])
        assert own.encode(text).tolist() == theirs.encode_ordinary(text), hex(ord(text[1]))


def test_digests_cover_ids_and_bytes(spark):
    ranks = bpe.read_ranks()
    own = bpe.ByteBpe(ranks)
    for r in bpe.round_trip_report(spark, documents(spark, odd_texts()), ranks).collect():
        text = odd_texts()[r.doc_id] or ""
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, own.encode(text).tolist())).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_are_encoded_as_whole_texts():
    own = token_files.WordTokenizer(token_files.read_spec())
    given = texts() + [f"{w}{c}{w} {c.upper()}" for c in map(chr, range(0x21, 0x260)) for w in ("", "over", "Straßenbahnhaltestelle")]
    for t, ids in zip(given, own.encode(given), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == own.tokenizer.encode(t or "", add_special_tokens=False).ids, repr(t)


def test_recurring_words_stay_known_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "GROUP_CHARS", 100)
    monkeypatch.setattr(token_files, "MEMO_WORDS", 30)
    own, encoded = token_files.WordTokenizer(token_files.read_spec()), []
    merge = own.merges.encode
    monkeypatch.setattr(own.merges, "encode", lambda words: encoded.extend(words) or merge(words))
    letters = "abcdefghijklmnopqrst"
    given = [" ".join(["harbour", *(f"{a}{b}{c}x" for c in letters), "harbour,\tend"]) for a in letters for b in letters]
    for t, ids in zip(given, own.encode(given), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == own.tokenizer.encode(t, add_special_tokens=False).ids, t
    assert encoded.count(b"harbour") == 1
    assert len(own.memo) + len(own.older) < 200


def test_merged_words_equal_the_library():
    own = token_files.WordTokenizer(token_files.read_spec())
    rng = random.Random(4)
    letters = "eeeaaainnrstthhlouüßéñçx"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 20))) for _ in range(20_000)] + ["a", "aa" * 10, "é" * 20]
    for w, ids in zip(words, own.merges.encode([w.encode() for w in words]), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == own.tokenizer.encode(w, add_special_tokens=False).ids, w


@pytest.mark.parametrize("n", [0, 1, 255, 1000, 700_000])
def test_coder_round_trip_and_checkpoints(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), 4000).astype(np.int32)
    table = rans.Frequencies(np.bincount(ids, minlength=4001))
    block = rans.encode_block(ids, table)
    assert (rans.decode_block(block, table) == ids).all()
    for c in range(len(block.states)):
        assert (rans.decode_block(block, table, c) == ids[c * rans.CHECKPOINT_STEPS * block.lanes:]).all()
    if n:
        block.crc32 ^= 1
        with pytest.raises(ValueError):
            rans.decode_block(block, table)


def test_token_files_hold_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 300)
    given, spec = odd_texts() * 3, token_files.read_spec()
    own, start = token_files.WordTokenizer(spec), 0
    rows = token_files.token_file_report(spark, documents(spark, given), spec).orderBy("doc_id").collect()
    assert len(rows) == len(given)
    for r in rows:
        ids = [*own.tokenizer.encode(given[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += r.n_tokens
    assert token_files.token_file_report(spark, documents(spark, []), spec).count() == 0
