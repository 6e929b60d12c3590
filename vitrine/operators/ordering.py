"""Gap-free numbering and running totals in a global order, without a single-task window.

A global ``row_number()`` or running ``sum()`` over the whole table puts every
row into one task. Here the table is sorted once by ranges of its order columns
and stored, and every stored row keeps its partition and its place in it. The
counts and sums of the partitions, one small row each, then give the offsets
that turn places into positions. There is no bound on the number of partitions,
the input is read once after sorting, and since the places are stored, a lost
executor can't change a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import scratch_path

#: Columns added by ``store_sorted``: the partition of the global order and the row's place in it, from 0.
PART, PLACE = "_part", "_place"


def _sort_keys(order: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(f"`{c}`").asc() if ascending else F.col(f"`{c}`").desc() for c, ascending in order]


def store_sorted(df: DataFrame, order: list[tuple[str, bool]], partitions: int | None = None) -> DataFrame:
    """Sort ``df`` globally, store it and read it back with the columns ``PART`` and ``PLACE``.

    ``order`` is a list of (column, ascending) pairs; nulls come first in
    ascending columns. Equal order values stay together in one partition, so add
    a tie-breaker where a value may hold a large share of the rows. Without
    ``partitions`` the session's shuffle settings decide their number.
    """
    keys = _sort_keys(order)
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    # The upper bits of the generated id number the partition, the lower 33 bits the rows in it.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    path = scratch_path(df.sparkSession, "sorted")
    ranged.sortWithinPartitions(*keys).withColumns({PART: F.spark_partition_id(), PLACE: place}).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def rank_within(stored: DataFrame, group: str, to: str, size: str | None = None) -> DataFrame:
    """Add the rank from 0 of each row within its ``group``, for a table stored in an order led by ``group``.

    A group may span any number of partitions; nulls are a group of their own.
    ``size`` names a column for the number of rows of the group.
    """
    spans = stored.groupBy(F.col(PART).alias("_at"), F.col(group).alias("_of")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first"))
    earlier = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        "_at", "_of", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        *([F.sum("_n").over(Window.partitionBy("_of")).alias(size)] if size else []))
    joined = stored.join(offsets, (F.col(PART) == F.col("_at")) & F.col(group).eqNullSafe(F.col("_of")))
    return joined.withColumn(to, F.col(PLACE) + F.col("_shift")).drop("_at", "_of", "_shift")


def ordered_numbering(
    df: DataFrame,
    order: list[tuple[str, bool]],
    position: str | None = "position",
    start: int = 1,
    value: str | None = None,
    running: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a gap-free ``position`` (from ``start``) and optionally a running sum of ``value``.

    ``order`` is a list of (column, ascending) pairs; it should be a total order
    (add a unique tie-breaker) for the numbering to be reproducible.
    """
    stored = store_sorted(df, order, partitions)
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough for one task and for a broadcast.
    totals = stored.groupBy(F.col(PART).alias("_of")).agg(
        F.count(F.lit(1)).alias("_n"), *([F.sum(value).alias("_w")] if value else []))
    offsets = totals.select(
        F.col("_of").alias(PART), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *([F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_off_w")] if value else []))
    out = stored.join(F.broadcast(offsets), PART)
    if value and running:
        inside = Window.partitionBy(PART).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(running, F.col("_off_w") + F.sum(value).over(inside))
    if position:
        out = out.withColumn(position, (F.col("_off_n") + F.col(PLACE) + F.lit(start)).cast("long"))
    return out.drop(PART, PLACE, "_off_n", "_off_w")


def surrogate_keys(df: DataFrame, order: list[tuple[str, bool]] | str, key: str, start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Number rows gap-free from ``start`` in the given order, at any size and partitioning."""
    if isinstance(order, str):
        order = [(order, True)]
    return ordered_numbering(df, order, position=key, start=start, partitions=partitions)
