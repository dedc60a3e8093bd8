"""Distributed ranking: row numbers, group sizes, running sums, tiles and percentiles.

A window function ordered over a whole table (or over one huge group) runs in a
single task. ``rank_rows`` gives the same answer without that bottleneck:

1. The input is cached, so it is computed once, and counted. Small inputs are ranked with
   a plain window per group.
2. Otherwise Spark repartitions the rows by range of the full sort key (group keys, order
   keys, tie-break id), and each row keeps its partition's number. Because the key is a
   total order, a group that holds a third of all rows, or a value shared by half the
   rows, is still cut into many partitions.
3. Counts and sums per group and partition form a small table; their running totals give
   every partition's offset.
4. A window per group and partition ranks the rows there; adding the offset gives the
   exact global rank.

End the order with a unique id so ties have a fixed order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.session import store

# Rows one window task may sort comfortably; above this the input is split by range.
ROWS_PER_BUCKET = 2_000_000

OrderSpec = Sequence[tuple[str, str]]


def _sort_columns(order: OrderSpec) -> list[Column]:
    out = []
    for name, direction in order:
        out.append(F.col(name).desc() if direction == "desc" else F.col(name).asc())
    return out


def rank_rows(df: DataFrame, order: OrderSpec, group: Sequence[str] = (),
              rank_col: str = "_rank", size_col: str | None = "_n",
              running: Sequence[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Add the 1-based row number of each row within its group under ``order``.

    ``order`` is a list of (column, 'asc' | 'desc') and must end with a unique key.
    ``size_col`` receives the group's row count. For each column in ``running`` a
    column ``<name>_cum`` receives the running sum up to and including the row.
    """
    group = list(group)
    sort_cols = _sort_columns(order)
    # several rankings often share an input, which is then computed once
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n_buckets = max(1, math.ceil(df.count() / (rows_per_bucket or ROWS_PER_BUCKET)))

    if n_buckets == 1:
        w = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
        w_order = w.orderBy(*sort_cols)
        out = df.withColumn(rank_col, F.row_number().over(w_order))
        if size_col:
            out = out.withColumn(size_col, F.count(F.lit(1)).over(w))
        for c in running:
            out = out.withColumn(f"{c}_cum", F.sum(c).over(
                w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return out

    bucketed = store(df.repartitionByRange(n_buckets, *group, *sort_cols).withColumn("_bucket", F.spark_partition_id()), "ranges")
    per_bucket = bucketed.groupBy(*group, "_bucket").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{c}") for c in running])
    wg = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    wb = wg.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group, "_bucket",
        F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"),
        *([F.sum("_bn").over(wg).alias("_gn")] if size_col else []),
        *[F.coalesce(F.sum(f"_bs_{c}").over(wb), F.lit(0)).alias(f"_boff_{c}") for c in running])
    # null groups are groups like any other
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in [*group, "_bucket"]})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*group, "_bucket"]]
    joined = bucketed.join(offsets, reduce(and_, same), how="inner").drop(*[f"_of_{c}" for c in [*group, "_bucket"]])
    w_in = Window.partitionBy(*group, "_bucket").orderBy(*sort_cols)
    out = joined.withColumn(rank_col, F.row_number().over(w_in) + F.col("_off"))
    if size_col:
        out = out.withColumn(size_col, F.col("_gn"))
    for c in running:
        out = out.withColumn(f"{c}_cum", F.sum(c).over(
            w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col(f"_boff_{c}"))
    return out.drop("_bucket", "_off", "_gn", *[f"_boff_{c}" for c in running])


def ntile_from_rank(rank: str | Column, n: str | Column, q: int) -> Column:
    """NTILE(q) from a 1-based rank and the group size: the first n mod q tiles get one extra row."""
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    base = F.floor(n / q)
    extra = n - base * q
    big = extra * (base + 1)
    return F.when(r <= big, F.ceil(r / (base + 1))).otherwise(
        extra + F.ceil(F.try_divide(r - big, base))).cast("int")


def ntile(df: DataFrame, value: str, id_col: str, q: int, out: str,
          group: Sequence[str] = ()) -> DataFrame:
    """NTILE(q) ordered by (value, id) ascending, computed without a one-task window."""
    ranked = rank_rows(df, [(value, "asc"), (id_col, "asc")], group, rank_col="_nt_r",
                       size_col="_nt_n")
    return ranked.withColumn(out, ntile_from_rank("_nt_r", "_nt_n", q)).drop("_nt_r", "_nt_n")


def rank_bucket(rank: str | Column, n: str | Column, q: int) -> Column:
    """1-based quantile bucket of a rank: max(0, ceil((r - 1) q / (n - 1)) - 1) + 1; 1 when n = 1."""
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    b = F.greatest(F.lit(0), F.ceil(F.try_divide((r - 1) * q, n - 1)) - 1) + 1
    return F.when(n <= 1, F.lit(1)).otherwise(b).cast("int")


def percentiles(df: DataFrame, value: str, probs: Sequence[float], group: Sequence[str] = (),
                id_col: str | None = None, prefix: str = "p") -> DataFrame:
    """Exact interpolated percentiles per group, one column per probability.

    Position h = p (n - 1) in ascending order; the value is linear between the order
    statistics floor(h) and ceil(h). Nulls are ignored. Only the neighbouring order
    statistics are kept, so no group is ever collected into one task.
    """
    group = list(group)
    base = df.filter(F.col(value).isNotNull())
    if id_col is None:
        # a content hash: deterministic on recomputation, and equal rows share a bucket
        base = base.withColumn("_tb", F.xxhash64(*[F.col(c) for c in base.columns]))
        id_col = "_tb"
    ranked = rank_rows(base.select(*group, value, id_col), [(value, "asc"), (id_col, "asc")],
                       group, rank_col="_r", size_col="_nn")
    wanted = []
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("_nn") - 1)
        wanted.append((i, F.floor(h) + 1, F.ceil(h) + 1, h - F.floor(h)))
    cond = None
    for _, lo, hi, _ in wanted:
        c = (F.col("_r") == lo) | (F.col("_r") == hi)
        cond = c if cond is None else cond | c
    picked = ranked.filter(cond)
    aggs = []
    for i, lo, hi, frac in wanted:
        v_lo = F.max(F.when(F.col("_r") == lo, F.col(value).cast("double")))
        v_hi = F.max(F.when(F.col("_r") == hi, F.col(value).cast("double")))
        fr = F.max(frac)
        aggs.append((v_lo + (v_hi - v_lo) * fr).alias(f"{prefix}{i}"))
    return picked.groupBy(*group).agg(*aggs)


def average_ranks(df: DataFrame, value: str, id_col: str, group: Sequence[str] = (),
                  out: str = "_avg_rank") -> DataFrame:
    """Tie-averaged 1-based ranks of ``value`` ascending: tied rows share the mean of their positions."""
    group = list(group)
    ranked = rank_rows(df, [(value, "asc"), (id_col, "asc")], group, rank_col="_r", size_col=None)
    ties = ranked.groupBy(*group, value).agg(((F.min("_r") + F.max("_r")) / 2.0).alias(out),
                                             F.count(F.lit(1)).alias("_tie_n"))
    return ranked.drop("_r").join(ties, on=[*group, value], how="inner")
