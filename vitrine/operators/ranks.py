"""Exact order statistics (medians) without gathering a column into one task.

Values are first counted per distinct value (a distributed aggregate that
also collapses hot values), then numbered by ``ordered_numbering`` with a
running count; the one or two rows whose rank range covers the middle rank
are the only rows that reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import ordered_numbering
from vitrine.session import checkpoint_root

#: Distinct values up to which one task ranks a whole column.
MAX_RANKED_TOGETHER = 2_000_000


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median of the non-null values (mean of the two middle values for an even count)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    return exact_median_of_counts(counts)


def exact_medians(long: DataFrame, ranked_together: int = MAX_RANKED_TOGETHER) -> dict:
    """Exact median per ``coluna`` of a long (coluna, v) table, nulls left out.

    The per-value counts of all columns are computed by one aggregate and
    written once as a checkpoint. Columns with at most ``ranked_together``
    distinct values (a checked bound) are ranked together by one window per
    column; larger ones go through ``ordered_numbering``.
    """
    spark = long.sparkSession
    checkpoint_root(spark)
    counts = (long.where(F.col("v").isNotNull()).groupBy("coluna", "v").agg(F.count(F.lit(1)).alias("_c"))
              .checkpoint())
    sizes = {r["coluna"]: (r["n"], r["d"]) for r in
             counts.groupBy("coluna").agg(F.sum("_c").alias("n"), F.count(F.lit(1)).alias("d")).collect()}
    small = {c: n for c, (n, d) in sizes.items() if d <= ranked_together}
    out = {}
    if small:
        ranks = spark.createDataFrame([(c, (n + 1) // 2, n // 2 + 1) for c, n in small.items()],
                                      "coluna string, lo long, hi long")
        w = Window.partitionBy("coluna").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counts.join(F.broadcast(ranks), "coluna").withColumn("_cum", F.sum("_c").over(w))
        start = F.col("_cum") - F.col("_c")
        hits = ranked.where(((start < F.col("lo")) & (F.col("_cum") >= F.col("lo")))
                            | ((start < F.col("hi")) & (F.col("_cum") >= F.col("hi"))))
        found: dict = {}
        for r in hits.collect():
            for rank in (r["lo"], r["hi"]):
                if r["_cum"] - r["_c"] < rank <= r["_cum"]:
                    found.setdefault(r["coluna"], {})[rank] = float(r["v"])
        for c, n in small.items():
            lo, hi = (n + 1) // 2, n // 2 + 1
            out[c] = (found[c][lo] + found[c][hi]) / 2.0
    for c in sizes:
        if c not in small:
            out[c] = exact_median_of_counts(counts.where(F.col("coluna") == c).select(F.col("v").alias("_v"), "_c"))
    return out


def exact_median_of_counts(counts: DataFrame) -> float | None:
    """Median from (value ``_v``, count ``_c``) rows with distinct values."""
    n = counts.agg(F.sum("_c")).first()[0]
    if not n:
        return None
    lo_rank, hi_rank = (n + 1) // 2, n // 2 + 1
    ranked = ordered_numbering(counts, [("_v", True)], position=None, value="_c", running="_cum")
    hits = ranked.where(
        ((F.col("_cum") - F.col("_c") < lo_rank) & (F.col("_cum") >= lo_rank))
        | ((F.col("_cum") - F.col("_c") < hi_rank) & (F.col("_cum") >= hi_rank))
    ).select("_v", "_cum", "_c").collect()

    def at(rank: int) -> float:
        for r in hits:
            if r["_cum"] - r["_c"] < rank <= r["_cum"]:
                return float(r["_v"])
        raise ValueError("rank not found")

    return (at(lo_rank) + at(hi_rank)) / 2.0
