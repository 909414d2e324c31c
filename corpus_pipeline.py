"""Clean a document corpus and tokenize it, one stage after another.

Each stage takes what the one before kept, so a text that an early, cheap stage rejects
costs nothing later. Stages are written as Parquet and read again, which makes a long run
restartable from its last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm import decontamination, toxicity, unigram
from tabscore.llm.chosen_path import near_duplicates
from tabscore.llm.grace_dedup import mark_copies
from tabscore.llm.storage import stored
from tabscore.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id and text hash are in ``rejected(doc_id, text_hash)``; null ids match each other."""
    gone = rejected.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(F.col("gone_id")) & (F.xxhash64(docs["text"]) == F.col("gone_hash")), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the classifier, learnt from ``labels``, calls toxic."""
    models = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), toxicity.learning_rows)
    return toxicity.keep_clean(docs, models)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal text, white space aside. Repeated rows become one."""
    kept = mark_copies(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    content = F.sha2(F.translate(F.coalesce("text", F.lit("")), " \t\n\u000b\f\r", ""), 256)
    named = docs.withColumn("content_hash", content)
    same = named["doc_id"].eqNullSafe(kept["kept_id"]) & (named["content_hash"] == kept["text_sha256"])
    return named.join(kept, same, "left_semi").dropDuplicates(["doc_id", "content_hash"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return _without(docs, near_duplicates(docs).where("not stays"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold an item of ``benchmark``."""
    return _without(docs, decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left: their columns but the text, and its token ids."""
    encode = unigram.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", "n_chars", encode("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_join", drop_near_copies),
    ("decontamination", drop_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
