"""Order-dependent per-entity operators that stay balanced under skew.

Gaps between consecutive events are usually computed with ``lag`` over a window
partitioned by customer, which sends each customer's events to one task. Here each
event gets its rank within the entity (distributed ranking), and the event at rank
k is joined to the one at rank k + 1. The join key includes the rank, so an entity
holding a third of all events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.ranking import rank_rows


def consecutive_pairs(events: DataFrame, group: Sequence[str], time_col: str, tie_col: str,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Pairs of consecutive events per group: (group, prev_<time>, next_<time>, ...).

    Events are ordered by (time, tie); ``carry`` columns come along from both sides
    with ``prev_`` and ``next_`` prefixes.
    """
    group = list(group)
    ranked = rank_rows(events.select(*group, time_col, tie_col, *carry),
                       [(time_col, "asc"), (tie_col, "asc")], group, rank_col="_k",
                       size_col=None)
    prev = ranked.select(*group, "_k", *[F.col(c).alias(f"prev_{c}") for c in [time_col, *carry]])
    nxt = ranked.select(*group, (F.col("_k") - 1).alias("_k"),
                        *[F.col(c).alias(f"next_{c}") for c in [time_col, *carry]])
    return prev.join(nxt, [*group, "_k"], "inner").drop("_k")


def month_series(values: DataFrame, group: Sequence[str], index_col: str, length: str | F.Column,
                 value_cols: dict[str, str]) -> DataFrame:
    """Dense zero-filled arrays per group from sparse (group, index, values) rows.

    ``index_col`` is a 0-based period index; ``length`` the number of periods (a
    column or name, so it can differ by window); ``value_cols`` maps each value column
    to its element type. Each group has at most one entry per
    period, so the collected map is bounded by the series length.
    """
    group = list(group)
    packed = values.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct(
        F.col(index_col), F.struct(*[F.col(c) for c in value_cols])))).alias("_m"))
    length = F.col(length) if isinstance(length, str) else length
    idx = F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(
        F.array().cast("array<int>"))
    return packed.select(*group, *[F.transform(idx, _pick(c, t)).alias(c)
                                   for c, t in value_cols.items()])


def _pick(name: str, dtype: str):
    return lambda i: F.coalesce(F.col("_m")[i][name], F.lit(0)).cast(dtype)
