"""Byte-pair encoding in merge rounds against the public library, and parts that share a hash."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabscore.llm import byte_pairs
from tabscore.llm.parts import PartEncoder
from tabscore.llm.token_store import bpe_encoder
from tests.llm.texts import corpus, frame
from tests.llm.test_tokenizing import ODD_TEXTS

BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MORE_TEXTS = ["aaaaaaaaaaa aaaa aaa", "<|endoftext|>", "a<|endoftext|><|endoftext|> b <|endoftext", "don't 'LL 'll", "՘࢏ x", "1234567 890",
              "x y  z", "한국어 텍스트입니다 日本語", "!!!???...", "\r\n\r\n a \t b\n "]


def same_hash_words() -> tuple[str, str]:
    """Two different words with equal polynomial hashes modulo 2**64: a sequence without cubes and its complement."""
    bits = [i.bit_count() & 1 for i in range(2048)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_ids_and_texts_equal_the_library(spark):
    rng = random.Random(5)
    mixed = ["".join(rng.choice("abe 'st1é日\n\t!🎉<|>") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    rows = corpus(9, 40) + list(enumerate(ODD_TEXTS + MORE_TEXTS + mixed + list(same_hash_words()), 5000)) + [(None, "no key"), (5003, "again")]
    library = Tokenizer.from_file(BPE_FILE)
    encode, decode = byte_pairs.encoder(spark, BPE_FILE), byte_pairs.decoder(spark, BPE_FILE)
    digests = byte_pairs.round_trip_digests(spark, BPE_FILE)
    table = frame(spark, rows, extra=True).select("text", encode("text").alias("ids"), digests("text").alias("d"))
    out = table.select("text", "ids", decode("ids").alias("back"), "d.*").collect()
    assert len(out) == len(rows)
    for row in out:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.back, row.n_tokens) == (ids, back, len(ids))
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
    assert frame(spark, []).select(encode("text"), digests("text")).collect() == []


def test_ids_that_are_no_text():
    merges, library = byte_pairs.read_merges(BPE_FILE), Tokenizer.from_file(BPE_FILE)
    rng = np.random.default_rng(2)
    ids = rng.integers(0, 50_257, 600)
    texts = byte_pairs.decode_ids(merges, ids, np.full(60, 10)).to_pylist()
    assert texts == [library.decode(ids[i:i + 10].tolist(), skip_special_tokens=False) for i in range(0, 600, 10)]


def test_special_strings_as_text():
    merges, library = byte_pairs.read_merges(BPE_FILE), Tokenizer.from_file(BPE_FILE)
    library.encode_special_tokens = True
    text = "a<|endoftext|> b"
    assert byte_pairs.encode_parts(merges, [text], special=False)[0].tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("head", ["", " "])
def test_parts_with_equal_hashes_keep_their_own_values(head):
    one, other = same_hash_words()
    spell = lambda parts: (np.array([ord(c) for p in parts for c in p], np.int32), np.array([len(p) for p in parts]))
    encode = PartEncoder(spell, blanks=b" ", head=head)
    texts = [one, f"{one} {other}", f"x {other} {one}", other, None, ""]
    for rows in (texts, texts[::-1], texts):
        values, counts = encode(pa.array(rows, pa.string()))
        assert "".join(map(chr, values)) == "".join(head + t for t in rows if t)
        assert counts.tolist() == [len(head + t) if t else 0 for t in rows]


def test_stored_ids_of_words_with_equal_hashes():
    words = list(same_hash_words())
    with open(BPE_FILE, encoding="utf-8") as file:
        definition = file.read()
    values, counts = bpe_encoder(definition)(pa.array(words))
    library = Tokenizer.from_str(definition)
    assert np.split(values, np.cumsum(counts)[:-1])[0].tolist() == library.encode(words[0]).ids
    assert np.split(values, np.cumsum(counts)[:-1])[1].tolist() == library.encode(words[1]).ids
