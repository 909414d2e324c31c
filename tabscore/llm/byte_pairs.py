"""Byte-pair encoding and decoding in batched numpy merge rounds.

Texts are cut into words by the tokenizer's own split rule. The symbols of many distinct words
lie in one flat array. In every round, all neighbouring pairs are looked up at once by binary
search over the sorted pair keys, and each word merges the pair with its lowest rank wherever
it stands. Words without a known pair leave the array, so rounds get cheaper as they go on.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tabscore.llm.arrow import binary_slices
from tabscore.llm.parts import PartEncoder
from tabscore.llm.words import text_buffer
from tabscore.sources.tables import read_table

ROWS = 1000
NO_RANK = np.iinfo(np.int32).max
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"


class Merges(NamedTuple):
    """A byte-level vocabulary: pair keys in ascending order with the rank and the id of each merge.

    ``letter`` maps the code points that stand for bytes to ids, ``data`` holds the bytes of
    each id and ``special`` the strings that are one token wherever they stand.
    """

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    letter: np.ndarray
    data: list[bytes]
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_merges(tokenizer_file: str) -> Merges:
    """Load a byte-level BPE tokenizer without prefix, suffix or normalisation from its JSON file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        whole = json.load(file)
    model, split, added = whole["model"], whole["pre_tokenizer"], whole["added_tokens"]
    if (model["type"], split["type"], split["add_prefix_space"], split["use_regex"], whole["normalizer"]) != ("BPE", "ByteLevel", False, True, None):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or any(c.isspace() for c in t["content"]) for t in added):
        raise ValueError("special tokens with white space in or around them are not supported")
    vocab, letters = model["vocab"], byte_letters()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, merged = (np.array([vocab[p] for p in part], dtype=np.int64) for part in (
        [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
    made = {int(m): rank for rank, m in reversed(list(enumerate(merged)))}
    if any(max(made.get(int(a), -1), made.get(int(b), -1)) >= rank for rank, (a, b) in enumerate(zip(left, right))):
        raise ValueError("a merge comes before one that it builds on")
    keys, order = np.unique(left << 32 | right, return_index=True)
    letter = np.zeros(max(map(ord, letters)) + 1, dtype=np.int64)
    for character in letters:
        letter[ord(character)] = vocab[character]
    data = [b""] * (1 + max(*vocab.values(), *(t["id"] for t in added)))
    for token, i in vocab.items():
        data[i] = bytes(map(letters.__getitem__, token)) if all(c in letters for c in token) else token.encode()
    for token in added:
        data[token["id"]] = token["content"].encode()
    return Merges(keys, order.astype(np.int32), merged[order], letter, data, {t["content"]: t["id"] for t in added})


def merge_words(merges: Merges, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words spelled in byte letters: all in order, and their number in each word."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    symbols = merges.letter[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
    word = np.repeat(np.arange(len(words)), length)
    done = [(word[:0], symbols[:0])]
    while len(symbols):
        inside = np.append(word[1:] == word[:-1], False)
        pair = symbols << 32
        pair[:-1] |= symbols[1:]
        place = np.minimum(np.searchsorted(merges.keys, pair), len(merges.keys) - 1)
        rank = np.where(inside & (merges.keys[place] == pair), merges.ranks[place], NO_RANK)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
        over = lowest == NO_RANK
        done.append((word[over], symbols[over]))
        hits = np.flatnonzero((rank == lowest) & ~over)
        # Of hits that overlap, as in a run of one letter, every second one counts, from the left.
        runs = np.flatnonzero(np.append(True, np.diff(hits) > 1)[:len(hits)])
        hits = hits[(np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))) % 2 == 0]
        symbols[hits] = merges.merged[place[hits]]
        keep = ~over
        keep[hits + 1] = False
        word, symbols = word[keep], symbols[keep]
    word, symbols = (np.concatenate(part) for part in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbols[order].astype(np.int32), np.bincount(word, minlength=len(words))


def encode_parts(merges: Merges, parts: list[str], special: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts: all in order, and their number in each. Each distinct word is merged once.

    Strings of special tokens are ordinary text unless ``special``.
    """
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    place: dict[str, int] = {}
    which: list[int] = []
    count = np.zeros(len(parts), dtype=np.int64)
    names = list(merges.special) if special else []
    for i, part in enumerate(parts):
        before = len(which)
        for text in _without_special(part, names):
            if text in merges.special and special:
                which.append(-1 - merges.special[text])
            elif text:
                which += [place.setdefault(word, len(place)) for word, _ in split(text)]
        count[i] = len(which) - before
    ids, size = merge_words(merges, list(place))
    ids, size = np.append(ids, np.zeros(1, np.int32)), np.append(size, 1)
    start = np.cumsum(size) - size
    chosen = np.array(which, dtype=np.int64)
    fixed = chosen < 0
    at = np.where(fixed, len(size) - 1, chosen)
    long = size[at]
    stop = np.append(0, np.cumsum(long))
    out = ids[np.repeat(start[at] - stop[:-1], long) + np.arange(stop[-1])]
    out[stop[:-1][fixed]] = -1 - chosen[fixed]
    return out, np.diff(stop[np.append(0, np.cumsum(count))])


def _without_special(text: str, names: list[str]) -> list[str]:
    """The text cut at each special string, which is kept as a piece of its own; the first and longest match wins."""
    found = [(at, -len(name), name) for name in names if (at := text.find(name)) >= 0]
    if not found:
        return [text]
    at, _, name = min(found)
    return [text[:at], name, *_without_special(text[at + len(name):], names)]


def decode_ids(merges: Merges, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of sequences of ids, ``counts`` of them each; bytes that are not UTF-8 become replacement characters."""
    length = np.fromiter(map(len, merges.data), np.int64, len(merges.data))
    start, pool = np.cumsum(length) - length, np.frombuffer(b"".join(merges.data), dtype=np.uint8)
    stop = np.append(0, np.cumsum(length[ids]))
    out = pool[np.repeat(start[ids] - stop[:-1], length[ids]) + np.arange(stop[-1])]
    texts = binary_slices(out, stop[np.append(0, np.cumsum(counts))])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


_ENCODERS: dict[tuple, PartEncoder] = {}


def part_encoder(shared: Broadcast) -> PartEncoder:
    """This worker's encoder for one broadcast vocabulary, with what it has learnt so far."""
    name = (shared.value.keys.tobytes(), tuple(shared.value.special.items()))
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = PartEncoder(lambda parts: encode_parts(shared.value, parts), blanks=BLANKS)
    return _ENCODERS[name]


def encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A function from a text column to its token ids; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(read_merges(tokenizer_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, counts = part_encoder(shared)(batch)
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))

    return F.arrow_udf(encode, "array<int>")


def decoder(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A function from a column of token ids to the text; null for null."""
    shared = spark.sparkContext.broadcast(read_merges(tokenizer_file))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = []
            for low in range(0, max(1, len(batch)), ROWS):
                rows = batch.slice(low, ROWS)
                counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
                texts = decode_ids(shared.value, rows.flatten().to_numpy(zero_copy_only=False), counts)
                done.append(pc.if_else(rows.is_valid(), texts, pa.scalar(None, pa.string())))
            yield pa.concat_arrays(done)

    return F.arrow_udf(decode, "string")


def round_trip_digests(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A function from a text column to ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Encodes and decodes like ``encoder`` and ``decoder``, but keeps ids and texts in the worker.
    Ids are hashed as little-endian unsigned 32-bit integers.
    """
    shared = spark.sparkContext.broadcast(read_merges(tokenizer_file))

    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, hashes = [np.zeros(0, np.int64)], ([], [])
            for low in range(0, len(batch), ROWS):
                ids, count = part_encoder(shared)(batch.slice(low, ROWS))
                text, cuts = text_buffer(decode_ids(shared.value, ids, count))
                counts.append(count)
                for data, stops, out in ((ids.astype("<u4"), np.append(0, np.cumsum(count)), hashes[0]), (text, cuts, hashes[1])):
                    stops = stops.tolist()
                    out += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(stops[:-1], stops[1:])]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), *(pa.array(h, pa.string()) for h in hashes)],
                                             names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_document_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and checksum of every document's byte-pair ids, and the checksum of the text decoded from them.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, if none is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    digests = round_trip_digests(spark, tokenizer_file)
    return read_table(spark, folder, "documents").select("doc_id", digests("text").alias("x")).select("doc_id", "x.*")
