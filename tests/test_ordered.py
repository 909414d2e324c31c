"""Running totals and row numbers against a plain loop over sorted rows."""

from __future__ import annotations

import random

import pytest

from tabscore.operators.ordered import number_rows_desc, quantile_cuts, running_totals_desc


def _rows(n: int) -> list[tuple]:
    draw = random.Random(3)
    values = draw.sample(range(-n, n), n)
    return [(draw.choice(["a", "a", "b", None]), v / 7, draw.randrange(5)) for v in values]


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 40, 10_000])
def test_totals_and_next_values(spark, rows_per_bucket):
    rows = _rows(400) + [("b", None, 3)]
    df = spark.createDataFrame(rows, "g string, v double, x int")
    found = running_totals_desc(df, ["g"], "v", ["x"], rows_per_bucket, lead_cols=["x"]).collect()
    expected = []
    for group in ("a", "b", None):
        total, mine = 0, sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is None, -(r[1] or 0)))
        for row, after in zip(mine, [*mine[1:], (None, None, None)]):
            total += row[2]
            expected.append((*row, total, after[2]))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("rows_per_bucket", [5, 10_000])
def test_row_numbers_with_ties(spark, rows_per_bucket):
    df = spark.createDataFrame([(i % 3, i) for i in range(60)], "v int, k int")
    numbered = number_rows_desc(df, [], "v", "n", rows_per_bucket, tiebreak=["k"]).orderBy("n").collect()
    assert [(r["v"], r["k"], r["n"]) for r in numbered] == [
        (v, k, n) for n, (v, k) in enumerate(sorted(((i % 3, i) for i in range(60)), reverse=True), 1)]


def test_buckets_follow_the_rows(spark):
    df = spark.range(100_000).withColumnRenamed("id", "v")
    assert [len(quantile_cuts(df, "v", size)) for size in (200_000, 10_000, 100)] == [0, 9, 999]
