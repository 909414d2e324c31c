"""Find license notices and whole license texts by diagonal voting, with SQL functions only.

Every run of words of a text is looked up among the runs of the templates: runs of two words
for names and one-line notices, of five for whole license texts. A hit votes for its diagonal:
the word at which the template would start. A template that stands in the text unchanged
collects all its votes on one diagonal. Inserted or missing words split the votes over
neighbouring diagonals, which are merged. The span found is accepted if it holds enough
different runs of the template, and all of those that tell a license from its other versions
and variants.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.license_texts import LICENSE_TEXTS
from tabscore.sources.tables import read_table

# Short names of licenses: label and phrase.
PHRASES = [
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("gpl", "gnu general public license"),
    ("mit", "mit license"),
]

# Usual wordings of notices: label and text.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("mit-notice", "released under the mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
]

# Words that say nothing about a license; a pair of two such words is not looked up.
COMMON = {"a", "and", "are", "in", "of", "or", "the", "to", "under", "use", "with", "without", "0", "2", "3", "4"}

# Words that tell licenses of one family apart. A notice must hold every pair of two such words, and every pair with a number.
VARIANTS = {"apache", "attribution", "by", "cc", "general", "gnu", "lesser", "mit", "mozilla", "nc", "sa"}

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
END = "\n"

# Words of a run, share of the runs that must be found, and words by which neighbouring diagonals may differ.
NOTICE_RUN, NOTICE_SHARE, NOTICE_SHIFT = 2, 0.8, 2
TEXT_RUN, TEXT_SHARE, TEXT_SHIFT = 5, 0.5, 20


def word_list(text: Column, lower: Callable[[Column], Column] = F.lower) -> Column:
    """Lower-case words of letters, digits and characters outside ASCII; none for null."""
    return F.array_remove(F.split(lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def template_runs(phrases: list[tuple[str, str]], notices: list[tuple[str, str]], texts: dict[str, str]) -> tuple[list[tuple], list[tuple]]:
    """The templates, and the runs of words by which they are found.

    A template is ``template, label, base, exact, length, run, shift, share, voting, fixed``. The
    last two are places in it: of the runs that count towards the share found, and of those that
    must not be missing. A run is ``template, place, pair, rest``: its first two words and all others.
    """
    rows, runs = [(-1, None, False, True, 0, 1, 0, 1.0, [0], [])], [(-1, 0, END, "")]
    for number, (label, text) in enumerate([*phrases, *notices]):
        words, base = text.split(), number < len(phrases)
        pairs = list(enumerate(zip(words, words[1:])))
        voting = [i for i, pair in pairs if not set(pair) <= COMMON]
        fixed = [i for i, pair in pairs if not base and (set(pair) <= VARIANTS or any(w.isdigit() for w in pair))]
        rows.append((number, label, base, base, len(words), NOTICE_RUN, NOTICE_SHIFT, NOTICE_SHARE, voting, fixed))
        runs += [(number, i, " ".join(pair), "") for i, pair in pairs if i in voting or i in fixed]
    for number, (label, text) in enumerate(texts.items(), len(rows)):
        words = re.sub(SEPARATORS, " ", text.lower()).split()
        places = list(range(len(words) - TEXT_RUN + 1))
        rows.append((number, label, False, False, len(words), TEXT_RUN, TEXT_SHIFT, TEXT_SHARE, places, []))
        runs += [(number, i, " ".join(words[i:i + 2]), " ".join(words[i + 2:i + TEXT_RUN])) for i in places]
    return rows, runs


def find_notices(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: list[tuple[str, str]] | None = None,
                 notices: list[tuple[str, str]] | None = None, texts: dict[str, str] | None = None) -> DataFrame:
    """License phrases, notices and whole license texts of every row.

    Returns ``<key>, n_words, spans``; a span is ``label, base, start, stop, covered``, in
    words from 0, where ``covered`` is the share of the template found. Phrases must stand
    unchanged; notices may differ in a few words, but not in version numbers or in the words
    that name a variant; of a whole text, half the runs of five words must be found. A null or
    empty text has no words and no spans. Repeated rows and null keys give a row each; other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows, runs = template_runs(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices,
                               LICENSE_TEXTS if texts is None else texts)
    templates = F.broadcast(spark.createDataFrame(
        rows, "template int, label string, base boolean, exact boolean, length int, run int, shift int, share double, "
              "voting array<int>, fixed array<int>"))
    wanted = F.broadcast(spark.createDataFrame(runs, "template int, place int, wanted string, rest string")
                         .withColumn("hash", F.xxhash64("wanted")).join(templates.select("template", "shift", "exact"), "template"))
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), word_list(F.col(text), ascii_lower).alias("w"))
    # The pair of the last word is null; the mark behind it keeps every text and its length among the hits.
    pairs = F.concat(F.zip_with("w", F.slice("w", 2, F.size("w")), lambda a, b: F.concat(a, F.lit(" "), b)), F.array(F.lit(END)))
    further = F.concat_ws(" ", F.slice("w", F.col("at") + 3, TEXT_RUN - 2))
    hits = (words.select("row", "id", "w", F.posexplode(pairs).alias("at", "pair")).withColumn("hash", F.xxhash64("pair"))
            .join(wanted, "hash").where((F.col("pair") == F.col("wanted")) & ((F.col("rest") == "") | (F.col("rest") == further)))
            .select("row", "id", "at", "template", "place", "shift", "exact"))
    # All further steps work within a text, so this is the only shuffle.
    diagonals = hits.repartition("row").groupBy("row", "template", "shift", "exact", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.first("id").alias("id"), F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    before = F.lag("diagonal").over(along)
    bands = (diagonals.withColumn("apart", (F.col("exact") | before.isNull() | (F.col("diagonal") - before > F.col("shift"))).cast("int"))
             .withColumn("band", F.sum("apart").over(along))
             .groupBy("row", "template", "band")
             .agg(F.first("id").alias("id"), F.min("first").alias("start"), F.max("last").alias("last"),
                  F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
             .join(templates, "template"))
    # A run that the text repeats counts once.
    covered = F.size(F.array_intersect("places", "voting")) / F.size("voting")
    same_license = F.size(F.array_except("fixed", "places")) == 0
    found = bands.withColumn("covered", covered).where(
        F.when(F.col("exact"), F.col("covered") == 1).otherwise((F.col("covered") >= F.col("share")) & same_license))
    span = F.struct("label", "base", "start", (F.col("last") + F.col("run")).alias("stop"), "covered")
    return found.groupBy("row").agg(
        F.first("id").alias(key), F.max(F.when(F.col("template") < 0, F.col("start"))).cast("bigint").alias("n_words"),
        F.collect_list(F.when(F.col("template") >= 0, span)).alias("spans")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with the number and place of the plain license names."""
    found = find_notices(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    joined = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["start"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["start"])).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))
