"""Find benchmark items in training texts by SimHash, with SQL functions only.

A window of a text is as long as the item it may hold. Windows are only taken where a text
shares a run of five words with some item of that length, because the similarity is zero
elsewhere. Windows and items get 240-bit SimHash fingerprints of their words, cut into 20
blocks of 12 bits. Each block of a window is looked up among all values that differ from an
item's block in at most two bits. Fingerprints up to 59 bits apart have such a block, since
three bits in each of 20 blocks make 60. Unrelated texts differ in about 120 bits. The pairs
found are compared exactly, by how often each run of words occurs in both.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.licenses import word_list
from tabscore.llm.storage import stored
from tabscore.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
BLOCKS = 20
BLOCK_BITS = 12
FLIPS = 2
FAR = BLOCKS * (FLIPS + 1) - 1
# Items, their words and their bytes up to which they are sent to every executor.
BROADCAST_ITEMS = 10_000
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 10_000_000


def runs(words: Column, size: Column | int) -> Column:
    """Every run of ``size`` words, joined by a space."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.concat_ws(" ", F.slice(words, i, size)))).otherwise(
        F.array().cast("array<string>"))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def run_hashes(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, put together from the hashes of shorter runs."""
    hashes, covered = F.transform(words, lambda w: F.xxhash64(w)), 1
    while covered < size:
        step = min(covered, size - covered)
        hashes = named(hashes, lambda h: F.zip_with(
            h, F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b)))
        covered += step
    return F.slice(hashes, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))


def fingerprint(words: str) -> Column:
    """Four numbers of 60 bits from the word column ``words``; a bit is set if it is in most words' hashes.

    Bits k and k + 30 are counted together, in the halves of one number.
    """
    return F.expr(f"""
        transform(array(transform({words}, w -> array(xxhash64(w), xxhash64(w, 1), xxhash64(w, 2), xxhash64(w, 3)))), hashes ->
          transform(sequence(0, 3), part ->
            aggregate(sequence(0, 29), 0L, (bits, k) -> bits + transform(
              array(aggregate(hashes, 0L, (n, h) -> n + (shiftrightunsigned(h[part], k) & {1 + 2**30}L))), n ->
                if(2 * (n & {2**30 - 1}L) > size(hashes), shiftleft(1L, k), 0L)
                + if(2 * shiftrightunsigned(n, 30) > size(hashes), shiftleft(1L, k + 30), 0L))[0])))[0]""")


def blocks_of(prints: str) -> Column:
    """The blocks of a fingerprint, or of the bits in which two of them differ."""
    per_number = 60 // BLOCK_BITS
    return F.expr(f"transform(sequence(0, {BLOCKS - 1}), b -> cast(shiftrightunsigned({prints}[b div {per_number}], "
                  f"cast(b % {per_number} * {BLOCK_BITS} as int)) & {2**BLOCK_BITS - 1} as int))")


def near_blocks(items: DataFrame) -> DataFrame:
    """``block, bits, numbers``: the items with a block of at most ``FLIPS`` other bits, for every such value."""
    flips = F.expr(f"filter(sequence(0, {2**BLOCK_BITS - 1}), m -> bit_count(m) <= {FLIPS})")
    return (items.select("number", F.posexplode(blocks_of("item_print")).alias("block", "own"))
            .select("number", "block", "own", F.explode(flips).alias("flip"))
            .groupBy("block", F.col("own").bitwiseXOR(F.col("flip")).alias("bits")).agg(F.collect_list("number").alias("numbers")))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists, each value weighted by how often it occurs."""
    times = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    both = F.aggregate(F.array_distinct(F.array_intersect(a, b)), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Items that a text holds with at least ``threshold`` similarity.

    Returns ``<key>, text_hash, <item_key>, start, n_words, similarity``: the best place per
    text and item, in words from 0; ``text_hash`` tells apart texts that share a key. Items
    shorter than five words are compared as one run. Null, empty and wordless texts and
    items match nothing. Null keys, repeated rows and other columns do no harm.
    """
    items = (items.select(F.col(item_key).alias("item"), word_list(F.col(item_text)).alias("item_words")).where(F.size("item_words") > 0)
             .withColumn("length", F.size("item_words")).withColumn("size", F.least("length", F.lit(SHINGLE)))
             .withColumn("item_runs", runs(F.col("item_words"), F.col("size"))))
    places = items.select("length", "size", F.posexplode(reduce(
        lambda rest, k: F.when(F.col("size") == k, run_hashes(F.col("item_words"), k)).otherwise(rest),
        range(1, SHINGLE), run_hashes(F.col("item_words"), SHINGLE))).alias("place", "hash")).distinct()
    sizes, rows = places.agg(F.collect_set("size"), F.count("*")).first()
    n_items, length = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(F.concat_ws(" ", "item_words"))), F.lit(0))).first()
    few = n_items <= BROADCAST_ITEMS and rows <= BROADCAST_ROWS and length <= BROADCAST_BYTES
    sent = F.broadcast if few else lambda table: table
    places = sent(places)
    docs = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    words = docs.select("id", "text_hash", word_list(F.col("text")).alias("w"))
    windows = None
    for size in sorted(sizes) or [SHINGLE]:
        hits = words.select("id", "text_hash", F.size("w").alias("total"), F.posexplode(run_hashes(F.col("w"), size)).alias("at", "hash")).join(
            places.where(F.col("size") == size), "hash")
        found = hits.select("id", "text_hash", "length", F.greatest(F.lit(0), F.least(
            F.col("at") - F.col("place"), F.col("total") - F.col("length"))).alias("start"))
        windows = found if windows is None else windows.unionByName(found)
    windows = windows.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "length")).alias("windows"))
    held = (docs.withColumnRenamed("id", "doc").withColumnRenamed("text_hash", "hash").join(
        windows, F.col("doc").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")))
        .dropDuplicates(["id", "text_hash"])
        .select("id", "text_hash", word_list(F.col("text")).alias("w"), "windows")
        .select("id", "text_hash", F.explode(F.transform("windows", lambda x: F.struct(
            x["start"].alias("start"), x["length"].alias("n_words"), F.slice("w", x["start"] + 1, x["length"]).alias("words")))).alias("x"))
        .select("id", "text_hash", "x.*"))
    # Stored, so that the joins below read each fingerprint and don't work it out again.
    marked = stored(held.select("*", fingerprint("words").alias("print")), "windows")
    known = stored(items.select(F.monotonically_increasing_id().alias("number"), "item", "item_runs", "size",
                                fingerprint("item_words").alias("item_print")), "items")
    differing = [F.col("print")[i].bitwiseXOR(F.col("item_print")[i]) for i in range(4)]
    first_block = F.array_position(F.transform(blocks_of("apart"), lambda b: F.bit_count(b) <= FLIPS), True) - 1
    pairs = (marked.select("*", F.posexplode(blocks_of("print")).alias("block", "bits"))
             .join(sent(near_blocks(known)), ["block", "bits"])
             .withColumn("number", F.explode("numbers")).drop("numbers", "bits")
             .join(sent(known.select("number", "item_print")), "number")
             .where(reduce(lambda a, b: a + b, map(F.bit_count, differing)) <= FAR)
             .withColumn("apart", F.array(*differing)).where(first_block == F.col("block"))
             .join(sent(known.drop("item_print")), "number"))
    compared = pairs.select("id", "text_hash", "item", "start", "n_words",
                            named(runs(F.col("words"), F.col("size")), lambda found: weighted_similarity(found, F.col("item_runs"))).alias("similarity"))
    best = compared.where(F.col("similarity") >= threshold).groupBy("id", "text_hash", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best"))
    return best.select(F.col("id").alias(key), "text_hash", F.col("item").alias(item_key), (-F.col("best.before")).alias("start"),
                       "best.n_words", "best.similarity")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, with their place and similarity."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_hash")
