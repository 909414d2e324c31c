"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces.

A text is cut before each run of white-space markers, since no piece goes on past one, and
a worker remembers the distinct parts it has segmented. Parts are segmented together: at every
character, numpy moves all the pieces that are still open one step down the trie and keeps
the best-scoring way to end there. Characters without a piece fall back to their bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabscore.llm.arrow import binary_slices
from tabscore.llm.parts import PartEncoder
from tabscore.sources.tables import read_table

MARKER = "▁"
UNUSED = -1e8
UNKNOWN_PENALTY = 10.0
CELLS = 1 << 18
ROWS = 1000


class Pieces(NamedTuple):
    """A piece vocabulary: the trie as ``base``, ``check`` and ``piece`` (id or -1) by state.

    State 0 is dead and state 1 the root. ``code`` maps code points to trie symbols, 0 for
    those in no piece. ``data`` holds the bytes that each id stands for.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    code: np.ndarray
    score: np.ndarray
    data: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    unknown_score: float
    longest: int


def read_pieces(model_file: str) -> Pieces:
    """Load the pieces and log scores of a SentencePiece model.

    A BPE model has merge ranks in place of log probabilities; they are turned into these by
    Zipf's law. Longer pieces with a score of -1e8 or less are never chosen; single characters
    with such a score count as the least likely piece.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids], dtype=np.float32)
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    single = [i for i in normal if scores[i] <= UNUSED and len(model.id_to_piece(i)) == 1]
    normal = [i for i in normal if scores[i] > UNUSED]
    if all(float(scores[i]).is_integer() for i in normal) and len({float(scores[i]) for i in normal}) == len(normal):
        scores[normal] = -np.log(2.7 - scores[normal])
    scores[single] = scores[normal].min()
    normal += single
    names = {i: model.id_to_piece(i) for i in ids}
    data = [b"" if model.is_control(i) or model.is_unknown(i) else names[i].encode() for i in ids]
    byte_ids = [0] * 256
    for i in ids:
        if model.is_byte(i):
            byte_ids[int(names[i][3:-1], 16)] = i
            data[i] = bytes([int(names[i][3:-1], 16)])
    return build_pieces({names[i]: i for i in normal}, scores, data, byte_ids if any(byte_ids) else [], model.unk_id())


def build_pieces(usable: dict[str, int], scores: np.ndarray, data: list[bytes], byte_ids: list[int], unknown_id: int) -> Pieces:
    """Lay the usable pieces out as a double-array trie: the child of ``s`` by ``c`` is ``base[s] + c``."""
    if any(MARKER in p.lstrip(MARKER) for p in usable):
        raise ValueError("pieces that go on past a white-space marker are not supported")
    code = np.zeros(0x110000, dtype=np.int32)
    letters = sorted({c for p in usable for c in p})
    code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for name, i in usable.items():
        node = 0
        for c in name:
            node = children[node].setdefault(int(code[ord(c)]), len(children))
            if node == len(children):
                children.append({})
                ends.append(-1)
        ends[node] = i
    room = 4 * len(children) + 4 * len(letters) + 16
    base, check, piece = (np.full(room, v, dtype=np.int32) for v in (0, -1, -1))
    taken = bytearray(room)
    taken[0] = taken[1] = 1
    free, todo = 2, [(0, 1)]
    while todo:
        node, state = todo.pop()
        piece[state] = ends[node]
        symbols = sorted(children[node])
        if not symbols:
            continue
        while taken[free]:
            free += 1
        first = max(free, symbols[0] + 1)
        while True:
            first = taken.find(0, first)
            at = first - symbols[0]
            if not any(taken[at + s] for s in symbols):
                break
            first += 1
        base[state] = at
        for s in symbols:
            taken[at + s] = 1
            check[at + s] = state
            todo.append((children[node][s], at + s))
    lowest = min((float(scores[i]) for i in usable.values()), default=0.0)
    return Pieces(base, check, piece, code, scores, data, byte_ids, unknown_id, lowest - UNKNOWN_PENALTY,
                  max(map(len, usable), default=1))


def advance(pieces: Pieces, states: np.ndarray, behind: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Read one more character in every row.

    ``states[:, j]`` is the trie state of the piece opened ``j + 1`` characters ago and
    ``behind[:, j]`` the best score up to ``j`` characters ago. Both have a column for each
    character read so far, up to the length of the longest piece. Returns the new states,
    the best score of a segmentation that ends here, the length of its last piece and that
    piece, -1 if it is an unknown character. The longest piece wins ties.
    """
    opened = np.ones((len(states), behind.shape[1]), dtype=np.int32)
    opened[:, 1:] = states[:, :behind.shape[1] - 1]
    to = pieces.base[opened] + codes[:, None]
    opened = np.where(pieces.check[to] == opened, to, 0)
    ended = pieces.piece[opened]
    total = np.where(ended >= 0, behind + pieces.score[ended], -np.inf)
    unknown = ended[:, 0] < 0
    total[unknown, 0] = behind[unknown, 0] + pieces.unknown_score
    last = total.shape[1] - 1 - np.argmax(total[:, ::-1], axis=1)
    rows = np.arange(len(total))
    return opened, total[rows, last], last + 1, ended[rows, last]


def segment(pieces: Pieces, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Best-scoring segmentation of parts whose spaces are markers already: all ids in order, and their number in each."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    order = np.argsort(-lengths, kind="stable")
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    a, filled = 0, int((lengths > 0).sum())
    while a < filled:
        b = min(filled, a + max(1, CELLS // (int(lengths[order[a]]) * pieces.longest)))
        found, count = _segment(pieces, [parts[i] for i in order[a:b].tolist()], lengths[order[a:b]])
        ids.append(found)
        counts.append(count)
        a = b
    count, start = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    count[order[:filled]] = np.concatenate(counts)
    start[order] = np.cumsum(count[order]) - count[order]
    return np.concatenate(ids)[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())], count


def _segment(pieces: Pieces, parts: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment parts that come longest first."""
    n, width = len(parts), int(lengths[0])
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    start = np.cumsum(lengths) - lengths
    states, behind = np.zeros((n, 0), dtype=np.int32), np.zeros((n, 1))
    size, piece = np.zeros((width, n), np.int32), np.zeros((width, n), np.int32)
    live = n
    for d in range(width):
        live = int(np.searchsorted(-lengths[:live], -d, "left"))
        states, best, size[d, :live], piece[d, :live] = advance(
            pieces, states[:live], behind[:live], pieces.code[points[start[:live] + d]])
        behind = np.concatenate([best[:, None], behind[:live, :pieces.longest - 1]], axis=1)
    steps = []
    at, rows = lengths.copy(), np.arange(n)
    while len(rows):
        steps.append((rows, piece[at[rows] - 1, rows], at[rows] - 1))
        at[rows] -= size[at[rows] - 1, rows]
        rows = rows[at[rows] > 0]
    row, ids, last = (np.concatenate([s[k] for s in steps[::-1]]) for k in range(3))
    in_order = np.argsort(row, kind="stable")
    row, ids, last = row[in_order], ids[in_order], last[in_order]
    ids, count = spell(pieces, ids, points[start[row] + last])
    return ids, np.bincount(row, weights=count, minlength=n).astype(np.int64)


def spell(pieces: Pieces, ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of its bytes for each character without a piece, or the unknown id if the model has no bytes.

    ``points`` holds a code point for each id. Also returns how many ids each one became.
    """
    count = np.ones(len(ids), dtype=np.int64)
    missing = np.flatnonzero(ids < 0)
    if not pieces.byte_ids:
        return np.where(ids < 0, pieces.unknown_id, ids), count
    point = points[missing].astype(np.int64)
    size = 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF)
    count[missing] = size
    out, at = np.repeat(ids, count), (np.cumsum(count) - count)[missing]
    byte_ids = np.array(pieces.byte_ids)
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])
    for k in range(4):
        here = size > k
        bits = point[here] >> 6 * (size[here] - 1 - k)
        out[at[here] + k] = byte_ids[bits | lead[size[here]] if k == 0 else bits & 0x3F | 0x80]
    return out, count


def decode(pieces: Pieces, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of sequences of ids, ``counts`` of them each: pieces and bytes joined, without the space put first.

    A marker character in the original text comes back as a space. Bytes that are not UTF-8
    become replacement characters.
    """
    spelled = [d.replace(MARKER.encode(), b" ") for d in pieces.data]
    length = np.array([len(d) for d in spelled])
    start, pool = np.cumsum(length) - length, np.frombuffer(b"".join(spelled), dtype=np.uint8)
    stop = np.cumsum(length[ids])
    out = pool[np.repeat(start[ids] - stop + length[ids], length[ids]) + np.arange(stop[-1] if len(stop) else 0)]
    offsets = np.append(0, stop)[np.append(0, np.cumsum(counts))]
    first = offsets[:-1][np.diff(offsets) > 0]
    keep = np.ones(len(out), dtype=bool)
    keep[first[out[first] == 0x20]] = False
    offsets = np.append(0, np.cumsum(keep))[offsets]
    texts = binary_slices(out[keep], offsets)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


_ENCODERS: dict[tuple, PartEncoder] = {}


def part_encoder(kind: str, shared: Broadcast, encode: Callable[[Pieces, list[str]], tuple[np.ndarray, np.ndarray]]) -> PartEncoder:
    """This worker's encoder for one broadcast vocabulary, with what it has learnt so far."""
    name = (kind, shared.value.score.tobytes())
    if name not in _ENCODERS:
        _ENCODERS.clear()
        marked = lambda parts: encode(shared.value, [p.replace(" ", MARKER) for p in parts])
        _ENCODERS[name] = PartEncoder(marked, blanks=b" ", head=" ")
    return _ENCODERS[name]


def encoder(spark: SparkSession, model_file: str) -> Callable[[Column], Column]:
    """A function from a text column to its token ids; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(read_pieces(model_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, counts = part_encoder("ids", shared, segment)(batch)
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))

    return F.arrow_udf(encode, "array<int>")


def decoder(spark: SparkSession, model_file: str) -> Callable[[Column], Column]:
    """A function from a column of token ids to the text; null for null."""
    shared = spark.sparkContext.broadcast(read_pieces(model_file))

    def decode_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = []
            for low in range(0, max(1, len(batch)), ROWS):
                rows = batch.slice(low, ROWS)
                counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
                texts = decode(shared.value, rows.flatten().to_numpy(zero_copy_only=False), counts)
                done.append(pc.if_else(rows.is_valid(), texts, pa.scalar(None, pa.string())))
            yield pa.concat_arrays(done)

    return F.arrow_udf(decode_column, "string")


def checked_encoder(spark: SparkSession, model_file: str) -> Callable[[Column], Column]:
    """Like ``encoder``, but gives ``ids`` and ``round_trip``: whether decoding them gives the text back."""
    shared = spark.sparkContext.broadcast(read_pieces(model_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, counts = part_encoder("ids", shared, segment)(batch)
            offsets, same = np.append(0, np.cumsum(counts)), []
            for low in range(0, max(1, len(batch)), ROWS):
                rows = counts[low:low + ROWS]
                texts = decode(shared.value, ids[offsets[low]:offsets[low + len(rows)]], rows)
                same.append(pc.equal(texts, batch.slice(low, ROWS).fill_null("").cast(pa.string())))
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.concat_arrays(same)], names=["ids", "round_trip"])

    return F.arrow_udf(encode, "ids array<int>, round_trip boolean")


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names, if none is given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_table(spark, folder, "documents").select("doc_id", checked_encoder(spark, model_file)("text").alias("x"))
    return encoded.select("doc_id", F.size("x.ids").alias("n_tokens"), "x.round_trip", "x.ids")
