"""Shards of equal length that all hold the mixture of sources.

Rows are shuffled within each source by a seeded hash and ranked. A row's
fractional rank, its rank over the size of its source, spreads every source
evenly between 0 and 1, so that cutting the rows sorted by fractional rank gives
shards with the same mixture. Both rankings work on slices of bounded size
whose counts are added up, never on a whole source or table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows ranked together in one task.
SLICE_ROWS = 50_000


def _ranked(df: DataFrame, group: list[str], slice_col: str, order: list[str], to: str) -> DataFrame:
    """Add the rank from 0 within each group; ``slice_col`` rises with ``order`` within a group."""
    counts = df.groupBy(*group, slice_col).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*[F.col(c) for c in group] or [F.lit(0)]).orderBy(slice_col).rowsBetween(
        Window.unboundedPreceding, -1)
    keys = [*group, slice_col]
    offsets = counts.select(*[F.col(c).alias(f"_{c}_key") for c in keys],
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    matches = [F.col(c).eqNullSafe(F.col(f"_{c}_key")) for c in keys]
    joined = own.join(offsets, matches).withColumn(to, F.col("_rank") + F.col("_before"))
    return joined.drop("_rank", "_before", *[f"_{c}_key" for c in keys])


def assign_shards(rows: DataFrame, n_shards: int, source_col: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    Shard sizes differ by at most one row. The result depends only on the rows'
    values, the seed and the number of shards; equal rows are interchangeable.
    Rows without source are a source of their own. Existing columns with the
    two names are replaced.
    """
    rows = rows.drop("shard", "slot")
    names = [f"`{c}`" for c in rows.columns]
    mixed = rows.select(F.struct(*names).alias("_row"), F.col(source_col).alias("_source"),
                        F.pmod(F.xxhash64(F.lit(seed), *names), F.lit(1 << 52)).alias("_shuffled"))
    sizes = rows.groupBy(F.col(source_col).alias("_of")).agg(F.count(F.lit(1)).alias("_size"))
    total = rows.agg(F.count(F.lit(1))).first()[0]
    sliced = mixed.join(sizes, F.col("_source").eqNullSafe(F.col("_of"))).withColumn(
        "_slice", F.floor(F.col("_shuffled") / (1 << 52) * F.ceil(F.col("_size") / SLICE_ROWS)))
    ranked = _ranked(sliced, ["_source"], "_slice", ["_shuffled"], "_place")
    # Sources of equal size would meet at the same fractions; each starts at a point of its own.
    begin = (F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(997)) + 0.5) / 997
    spread = ranked.withColumn("_fraction", (F.col("_place") + begin) / F.col("_size")).withColumn(
        "_slice", F.floor(F.col("_fraction") * -(-total // SLICE_ROWS)))
    placed = _ranked(spread, [], "_slice", ["_fraction", "_shuffled"], "_position")
    shard = F.expr(f"(_position * {n_shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {n_shards - 1}L) div {n_shards}L")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_position") - first).select(
        "_row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order. ``path`` must not exist."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
