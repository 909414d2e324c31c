"""Token counts of texts by dynamic programming over a trie of their distinct words.

Texts are cut into pre-tokens in front of each run of spaces. The distinct pre-tokens of a
batch are inserted in a trie, and the unigram model's best forward score is computed once
for every shared prefix, one trie level at a time. A pre-token's token count is read at its
last node, and a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.unigram import Pieces, advance, part_encoder, read_pieces
from tabscore.sources.tables import read_table

GROUP = 20_000


def terminal_counts(pieces: Pieces, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each part, whose spaces are markers already, as one value per part."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    out = np.zeros(len(parts), dtype=np.int32)
    for low in range(0, len(parts), GROUP):
        group = order[low:low + GROUP]
        out[group] = _terminal_counts(pieces, [parts[i] for i in group])
    return out, np.ones(len(parts), dtype=np.int64)


def _terminal_counts(pieces: Pieces, parts: list[str]) -> np.ndarray:
    """Counts for sorted parts: neighbours with the same first characters share those trie nodes."""
    lengths = np.array([len(p) for p in parts])
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    start = np.cumsum(lengths) - lengths
    result = np.zeros(len(parts), dtype=np.int64)
    live = np.flatnonzero(lengths > 0)
    node = np.zeros(len(live), dtype=np.int64)
    states, behind, tokens = np.zeros((1, 0), dtype=np.int32), np.zeros((1, 1)), np.zeros((1, 1), dtype=np.int64)
    depth = 0
    while len(live):
        point = points[start[live] + depth]
        new = np.ones(len(live), dtype=bool)
        new[1:] = (node[1:] != node[:-1]) | (point[1:] != point[:-1])
        parent, letter = node[new], point[new]
        node = np.cumsum(new) - 1
        states, best, size, piece = advance(pieces, states[parent], behind[parent], pieces.code[letter])
        rows = np.arange(len(parent))
        spelled = 1 + (letter > 0x7F) + (letter > 0x7FF).astype(np.int64) + (letter > 0xFFFF) if pieces.byte_ids else 1
        count = tokens[parent, size - 1] + np.where(piece < 0, spelled, 1)
        behind = np.concatenate([best[:, None], behind[parent, :pieces.longest - 1]], axis=1)
        tokens = np.concatenate([count[:, None], tokens[parent, :pieces.longest - 1]], axis=1)
        depth += 1
        ended = lengths[live] == depth
        result[live[ended]] = count[node[ended]]
        live, node = live[~ended], node[~ended]
        used = np.unique(node)
        node = np.searchsorted(used, node)
        states, behind, tokens = states[used], behind[used], tokens[used]
    return result


def token_counter(spark: SparkSession, model_file: str) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens, 0 for null and empty texts."""
    shared = spark.sparkContext.broadcast(read_pieces(model_file))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, parts = part_encoder("counts", shared, terminal_counts)(batch)
            total = np.append(0, np.cumsum(counts, dtype=np.int64))
            yield pa.array(np.diff(total[np.append(0, np.cumsum(parts))]))

    return F.arrow_udf(count, "bigint")


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens of every document.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names, if none is given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return read_table(spark, folder, "documents").select("doc_id", token_counter(spark, model_file)("text").alias("n_tokens"))
