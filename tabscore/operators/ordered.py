"""Running totals in a global order without a single-partition window.

A window ordered over a whole table runs in one task. Instead, rows are cut into
order-preserving buckets at approximate quantiles of the ordering value, each bucket is
totalled (a table of ``groups x buckets`` rows), bucket offsets are taken over that small
table, and the running sum is finished inside each bucket in parallel. Because the cut
points are quantiles, every bucket holds about the same number of rows whatever the value
distribution. Their number follows the number of rows, so a sort task stays the same size as
tables grow, and a small table needs a single window and no join.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts, about.
ROWS_PER_BUCKET = 250_000
# Cut points are held by the driver and every task. Above this many buckets, their rows grow instead.
MAX_BUCKETS = 10_000


def quantile_cuts(df: DataFrame, value: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> list[float]:
    """Ascending approximate quantiles of ``value``, about ``rows_per_bucket`` rows apart; none for a small table.

    NaN is no cut: it is above all numbers, so it belongs with the largest.
    """
    n_buckets = min(math.ceil(df.count() / rows_per_bucket), MAX_BUCKETS)
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(F.col(value), probs, 10 * max(n_buckets, 1_000)).alias("q")).collect()[0]
    return sorted({float(q) for q in row["q"] or [] if not math.isnan(q)})


def descending_bucket(value: Column, cuts: list[float]) -> Column:
    """Bucket index that grows as ``value`` falls: 0 holds the largest values, the last one the smallest and NULL.

    Cuts are searched in two steps, first among the ends of blocks of cuts and then in one block.
    """
    width = math.isqrt(len(cuts)) + 1
    ends, every = F.lit(np.array(cuts[width - 1::width], dtype=float)), F.lit(np.array(cuts, dtype=float))
    skipped = F.size(F.filter(ends, lambda c: c <= value)) * width
    return F.lit(len(cuts)) - skipped - F.size(F.filter(F.slice(every, skipped + 1, width), lambda c: c <= value))


def running_totals_desc(df: DataFrame, groups: list[str], order: str, sums: list[str],
                        rows_per_bucket: int = ROWS_PER_BUCKET, prefix: str = "cum_",
                        lead_cols: list[str] | None = None,
                        tiebreak: list[str] | None = None,
                        cuts: list[float] | None = None) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same group with ``order`` >= this row's.

    ``order`` must be distinct within a group, or made distinct by the ``tiebreak`` columns
    (taken in descending order after it; equal ``order`` values share a bucket). Also adds ``next_<c>`` for ``lead_cols``: the
    value on the following row in descending order (NULL on the last row of a group),
    looked up across bucket edges. Without ``cuts`` the buckets are cut at quantiles of ``df``, which reads it twice.
    """
    lead_cols = lead_cols or []
    cuts = quantile_cuts(df, order, rows_per_bucket) if cuts is None else cuts
    in_order = [F.col(order).desc(), *[F.col(c).desc() for c in tiebreak or []]]
    if not cuts:
        w = Window.partitionBy(*groups).orderBy(*in_order)
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[F.sum(c).over(run).alias(f"{prefix}{c}") for c in sums],
                         *[F.lead(c).over(w).alias(f"next_{c}") for c in lead_cols])
    b = df.withColumn("_bucket", descending_bucket(F.col(order), cuts))
    first = [F.max_by(F.col(c), F.struct(order)).alias(f"_first_{c}") for c in lead_cols]
    totals = b.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums], *first)
    wb = Window.partitionBy(*groups).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    keys = [*groups, "_bucket"]
    totals = totals.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.lead(f"_first_{c}").over(wb).alias(f"_nextb_{c}") for c in lead_cols])
    # Rows of a NULL group are a group too.
    joined = b.join(totals, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    w = Window.partitionBy(*keys).orderBy(*in_order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(run)).alias(f"{prefix}{c}") for c in sums],
        *[F.coalesce(F.lead(c).over(w), F.col(f"_nextb_{c}")).alias(f"next_{c}") for c in lead_cols])


def number_rows_desc(df: DataFrame, groups: list[str], order: str, name: str,
                     rows_per_bucket: int = ROWS_PER_BUCKET, start: int = 1,
                     tiebreak: list[str] | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in descending ``order`` within each group, in parallel."""
    ones = df.withColumn("_one", F.lit(1))
    counted = running_totals_desc(ones, groups, order, ["_one"], rows_per_bucket, prefix="_cum", tiebreak=tiebreak)
    return counted.select(*[F.col(c) for c in df.columns],
                          (F.col("_cum_one") - 1 + F.lit(start)).cast("bigint").alias(name))
