"""Connected components of a large undirected graph, as repeated Spark aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.llm.storage import stored

# Parts into which a group's rows are dealt where they are joined with a value of the group.
PARTS = 64


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it is connected to.

    Returns ``node, root``. Each round hangs every node's larger neighbours, and then its
    smaller ones, on the smallest of them. Edges never increase in number, a star per
    component is left at the end, and the rounds grow with the logarithm of a component's
    diameter. Minima are aggregated before the shuffle, so a node with very many
    neighbours is not gathered in one task. Edges with a null end and loops are ignored.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "edges")
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = (large.join(small, "a")
                .select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                .select("e.a", "e.b").where("a <> b").distinct())
        now = stored(hung, "edges")
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def with_group_values(rows: DataFrame, group: str, member: str, **values: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """Add to every row values of its whole group, each a (function, column) such as ``(F.sum, F.col("size"))``.

    The function must allow totals of totals, as sum, min and max do. A group's rows are dealt
    into parts by ``member``, and each part meets its own copy of the values, so a group that
    holds much of the table doesn't gather in one task. Rows without a group are dropped.
    """
    dealt = rows.where(F.col(group).isNotNull()).withColumn("part", F.pmod(F.xxhash64(member), F.lit(PARTS)))
    totals = (dealt.groupBy(group, "part").agg(*[use(column).alias(name) for name, (use, column) in values.items()])
              .groupBy(group).agg(F.collect_list("part").alias("parts"), *[use(F.col(name)).alias(name) for name, (use, _) in values.items()])
              .withColumn("part", F.explode("parts")).drop("parts"))
    return dealt.join(totals, [group, "part"]).drop("part")
