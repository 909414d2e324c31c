"""Unigram pieces, token counts and the token store, against the public tokenizer libraries."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabscore.llm import unigram
from tabscore.llm.token_counts import terminal_counts, token_counter
from tabscore.llm.token_store import read_shards, write_shards
from tabscore.llm.wavelet import WaveletMatrix
from tests.llm.texts import corpus, frame

PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "  two  spaces ", "日本語のテキスト 🎉 emoji", "tab\tand\nlines\n\n  end", "ñandú x", "a" * 700,
             "it's 3 o'clock, isn't it?!", "\x00\x1c!\x1d b", "x <|endoftext|> y", "  　 wide"]


def varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def field(number: int, value) -> bytes:
    """One protocol-buffer field: a number, a float or nested bytes."""
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """A unigram model file with the public pieces and the log scores that the library gives them."""
    pieces, model = unigram.read_pieces(PIECE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    data = b""
    for i in range(model.get_piece_size()):
        kind = 2 if model.is_unknown(i) else 3 if model.is_control(i) else 6 if model.is_byte(i) else 1
        name, score = model.id_to_piece(i), float(pieces.score[i])
        if score <= unigram.UNUSED:
            name, score = f"<unused{i}>", -30.0
        data += field(1, field(1, name.encode()) + field(2, score) + field(3, kind))
    data += field(2, field(3, 1) + field(35, 1))
    data += field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(data)
    return str(path)


def ids_of(pieces, text):
    return unigram.segment(pieces, [unigram.MARKER + text.replace(" ", unigram.MARKER)])[0].tolist() if text else []


def test_viterbi_scores_equal_the_library(unigram_file):
    library, pieces = SentencePieceProcessor(model_file=unigram_file), unigram.read_pieces(unigram_file)
    texts = [t for _, t in corpus(4, 40) if t and len(t) < 3000] + ODD_TEXTS + ["The quick brown fox jumps over the lazy dog."]
    same = 0
    for text in texts:
        mine, theirs = ids_of(pieces, text), library.encode(text)
        total = lambda ids: sum(float(pieces.score[i]) for i in ids)
        assert total(mine) == pytest.approx(total(theirs), abs=0.01)
        same += mine == theirs
    assert same >= 0.95 * len(texts)


def test_decoding_gives_the_text_back(spark):
    rows = corpus(6, 30) + list(enumerate(ODD_TEXTS, 5000))
    encode, decode = unigram.encoder(spark, PIECE_FILE), unigram.decoder(spark, PIECE_FILE)
    out = frame(spark, rows, extra=True).select("doc_id", "text", encode("text").alias("ids"))
    out = out.select("doc_id", "text", "ids", decode("ids").alias("back")).collect()
    assert len(out) == len(rows) and all(r.back == (r.text or "") for r in out)
    pieces = unigram.read_pieces(PIECE_FILE)
    assert all(r.ids == ids_of(pieces, r.text or "") for r in out if len(r.text or "") < 3000)
    counts = frame(spark, rows).select("doc_id", token_counter(spark, PIECE_FILE)("text").alias("n")).collect()
    assert {r.doc_id: r.n for r in counts} == {r.doc_id: len(r.ids) for r in out}
    assert frame(spark, []).select(encode("text"), token_counter(spark, PIECE_FILE)("text")).collect() == []


def test_counts_follow_shared_prefixes():
    pieces = unigram.read_pieces(PIECE_FILE)
    rng = random.Random(3)
    parts = [unigram.MARKER + "".join(rng.choice("theraion🎉ñ") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    assert terminal_counts(pieces, parts)[0].tolist() == unigram.segment(pieces, parts)[1].tolist()


def test_wavelet_matrix_queries():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 300, 5000), rng.zipf(1.5, 3000) % 50_257, np.zeros(7, np.int64), np.zeros(0, np.int64), np.array([5])):
        ids = ids.astype(np.uint32)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
        assert matrix.ids().tolist() == ids.tolist()
        for at in range(0, len(ids), 97):
            token = int(ids[at])
            assert matrix.access(at) == token and matrix.rank(token, at) == int((ids[:at] == token).sum())
            assert matrix.rank(token) == int((ids == token).sum()) and matrix.select(token, matrix.rank(token, at)) == at
        assert matrix.rank(99_999_999) == 0


def test_stored_ids_equal_the_library(spark):
    rows = corpus(8, 40) + list(enumerate(ODD_TEXTS, 5000)) + [(None, "no key"), (5003, ODD_TEXTS[3])]
    library, start, expected = Tokenizer.from_file(BPE_FILE), 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((str(key), start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    shards = write_shards(frame(spark, rows, extra=True), BPE_FILE, shard_tokens=3000)
    assert shards.count() > 4
    assert sorted((str(r.doc_id), r.start, r.n_tokens, r.ids_crc32) for r in read_shards(shards).collect()) == sorted(expected)
    assert read_shards(write_shards(frame(spark, []), BPE_FILE)).collect() == []
