"""Tokenize texts and store the ids as wavelet matrices, one per shard of neighbouring keys.

Texts are sorted by key over all partitions. Each task encodes its texts in order and writes
shards of bounded size; a shard row holds one compressed file and the keys and lengths of
its texts. The store is a Parquet table, so it can lie in any store that Spark reaches.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabscore.llm.parts import PartEncoder
from tabscore.llm.storage import stored
from tabscore.llm.wavelet import WaveletMatrix
from tabscore.sources.tables import read_table

END_ID = 0
SHARD_TOKENS = 4 << 20


_ENCODERS: dict[int, Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]] = {}


def bpe_encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """This worker's function from a text column to all ids in order and their number in each text.

    A byte-level BPE tokenizer never joins a character with white space after it, so texts
    are cut in front of white space and each distinct part is encoded once. Texts with the
    string of a special token are cut the same way, since that has no white space in it.
    """
    name = zlib.crc32(definition.encode())
    if name not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(definition)
        if any(re.search(r"\s", t.content) or t.lstrip or t.rstrip for t in model.get_added_tokens_decoder().values()):
            raise ValueError("special tokens with white space in or around them are not supported")

        def encode(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [e.ids for e in model.encode_batch_fast(parts, add_special_tokens=False)]
            count = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.int32, count.sum()), count

        _ENCODERS[name] = PartEncoder(encode, blanks=b"\x20\x09\x0a\x0b\x0c\x0d")
    return _ENCODERS[name]


def write_shards(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text, end it with ``END_ID`` and store all ids in ascending key order.

    Returns the stored table ``part, shard, keys, lengths, n_tokens, data``: shards follow
    one another by part and shard, and ``data`` is a ``WaveletMatrix`` file. Null and empty
    texts are only an end id. Null keys come first; rows with equal keys are ordered by text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return stored(rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(
        partial(_shards, definition=definition, shard_tokens=shard_tokens),
        f"part int, shard int, keys array<{kind}>, lengths array<bigint>, n_tokens bigint, data binary"), "token-shards")


def _shards(batches: Iterable[pa.RecordBatch], definition: Broadcast, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    encode, part, shard = bpe_encoder(definition.value), TaskContext.get().partitionId(), 0
    keys: list = []
    held: list[np.ndarray] = []
    size, kind = 0, None

    def packed() -> pa.RecordBatch:
        ids = np.concatenate(held)
        ids = ids.astype(np.uint16 if ids.max() < 1 << 16 else np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([keys], pa.list_(kind)),
             pa.array([[len(h) for h in held]], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
             pa.array([WaveletMatrix.build(ids).to_bytes()], pa.binary())],
            names=["part", "shard", "keys", "lengths", "n_tokens", "data"])

    for batch in batches:
        kind = batch.column("key").type
        ids, counts = encode(batch.column("text"))
        stops = np.cumsum(counts)
        for key, a, b in zip(batch.column("key").to_pylist(), (stops - counts).tolist(), stops.tolist()):
            keys.append(key)
            held.append(np.append(ids[a:b], END_ID))
            size += len(held[-1])
            if size >= shard_tokens:
                yield packed()
                keys, held, size, shard = [], [], 0, shard + 1
    if held:
        yield packed()


def read_shards(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """``<key>, start, n_tokens, ids_crc32`` of every text, from the stored files.

    ``start`` counts the ids of all texts before it. Running totals are taken within each
    part and over the totals of the parts, of which there are as many as Spark partitions.
    """
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("shard_start")).join(
        parts, "part")
    kind = shards.schema["keys"].dataType.elementType.simpleString()
    texts = shards.select("part", "shard", "keys", "lengths", "data").mapInArrow(
        _texts, f"part int, shard int, key {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
    return texts.join(starts, ["part", "shard"]).select(
        F.col("key").alias(key), (F.col("part_start") + F.col("shard_start") + F.col("start")).alias("start"),
        "n_tokens", "ids_crc32")


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids = WaveletMatrix.from_bytes(batch.column("data")[i].as_py()).ids().astype("<u4")
            lengths = batch.column("lengths")[i].values.to_numpy(zero_copy_only=False)
            stops = np.cumsum(lengths)
            sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(stops.tolist(), lengths.tolist())]
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column("part").take(pa.array([i] * n)), batch.column("shard").take(pa.array([i] * n)),
                 batch.column("keys")[i].values, pa.array(stops - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                names=["part", "shard", "key", "start", "n_tokens", "ids_crc32"])


def stored_document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Store the token ids of all documents and read each document's place and checksum back.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, if none is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_shards(write_shards(read_table(spark, folder, "documents"), tokenizer_file))
