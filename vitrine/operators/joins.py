"""Joins of a large fact-like table to a dimension-like table.

The smaller side is broadcast only when its size is known to be small:
either a row count the caller has checked, or the optimizer's size estimate
(from file sizes, without running a job) under a byte limit. Otherwise the
join is a shuffle join. A single key may hold a large share of the fact, so
before a shuffle join the keys holding at least ``vitrine.join.hotShare`` of
the fact's rows are found by one aggregate (at most 1 / share keys can pass,
a proven bound): fact rows with those keys join the matching dimension rows
by broadcast, and only the other rows are shuffled. Adaptive query execution
still splits any partition that turns out skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def _conf(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def max_broadcast_rows(df: DataFrame) -> int:
    return _conf(df, "vitrine.broadcast.maxRows", DEFAULT_MAX_BROADCAST_ROWS)


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes (no job is run), or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def is_small(df: DataFrame, rows: int | None = None) -> bool:
    """Whether ``df`` is known to be small enough to broadcast."""
    if rows is not None:
        return rows <= max_broadcast_rows(df)
    size = estimated_bytes(df)
    return size is not None and size <= _conf(df, "vitrine.broadcast.maxBytes", DEFAULT_MAX_BROADCAST_BYTES)


DEFAULT_HOT_SHARE = 0.01


def hot_keys(fact: DataFrame, key: str, share: float) -> list:
    """Non-null keys holding at least ``share`` of the fact's rows (at most 1 / share of them)."""
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    n = counts.agg(F.sum("_n")).first()[0] or 0
    top = counts.where(F.col(key).isNotNull() & (F.col("_n") >= F.lit(share * n)))
    return [r[key] for r in top.limit(int(1 / share) + 1).collect()] if n else []


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "inner", dim_rows: int | None = None) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when its size is known to be small.

    For a shuffle join on one key column, rows of hot keys are joined by
    broadcasting only the dimension rows of those keys; ``dim`` is expected to
    hold one row per key, so that part is bounded by the number of hot keys.
    """
    if is_small(dim, dim_rows):
        return fact.join(F.broadcast(dim), on, how)
    share = float(fact.sparkSession.conf.get("vitrine.join.hotShare", str(DEFAULT_HOT_SHARE)))
    if not isinstance(on, str) or share <= 0 or how not in ("inner", "left", "left_semi", "left_anti"):
        return fact.join(dim, on, how)
    hot = hot_keys(fact, on, share)
    if not hot:
        return fact.join(dim, on, how)
    is_hot = F.col(on).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), on, how)
    cold_part = fact.where(~is_hot | F.col(on).isNull()).join(dim.where(~is_hot), on, how)
    return hot_part.unionByName(cold_part)
