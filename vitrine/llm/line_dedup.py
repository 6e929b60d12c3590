"""Removal of boilerplate lines that spread over many sites.

The number of distinct sites of every line comes from HyperLogLog sketches,
which merge while they are aggregated and stay small however often a line
occurs. Only lines whose estimate doesn't lie clearly above the threshold are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import staged

#: log2 of the sketch's buckets, and the largest relative error to allow for (three standard errors).
SKETCH_BITS = 9
ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: Characters from which on a line hardly recurs by chance, and the sites that make such a line boilerplate.
LONG_LINE, LONG_LINE_SITES = 30, 5
#: Parts into which the rows of one text, or the places of one line, are split for joins.
SPLITS = 16


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _without(lines: Column, cut: Column) -> Column:
    """The lines that are not at the sorted positions ``cut``, put together from the stretches between these."""
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda at: at + 1))
    ends = F.concat(cut, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def split_join(rows: DataFrame, small: DataFrame, key: str, part: Column, how: str = "inner") -> DataFrame:
    """Join where one key may hold much of ``rows``: each part of it meets its own copy of ``small``.

    The join is always a shuffled one, as ``small`` grows with the data.
    """
    copies = small.withColumn("_part", F.explode(F.array(*[F.lit(k).cast("long") for k in range(SPLITS)])))
    return rows.withColumn("_part", F.pmod(part, F.lit(SPLITS))).join(copies.hint("merge"), [key, "_part"], how).drop("_part")


def shared_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", min_sites: int = 10) -> DataFrame:
    """(line, boilerplate): hashes of the lines that several sites share, and whether they are boilerplate.

    A line is boilerplate from ``min_sites`` distinct sites on, a long one from
    LONG_LINE_SITES on if that is less. Lines are compared without spaces at
    their ends; blank lines and rows without a site or text don't count.
    """
    least = min(min_sites, LONG_LINE_SITES)
    line = F.trim("line")
    lines = (docs.where(F.col(site_col).isNotNull())
             .select(F.col(site_col).alias("site"), F.explode(_lines(F.col(text_col))).alias("line"))
             .where(line != "").select("site", _key(F.col("line")).alias("line"), F.when(
                 F.length(line) >= LONG_LINE, least).otherwise(min_sites).alias("needed")))
    sites = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), F.lit(SKETCH_BITS)))
    spread = staged(lines.groupBy("line").agg(sites.alias("sites"), F.max("needed").alias("needed"))
                    .where(F.col("sites") >= least * (1 - ERROR)), "line-sites")
    sure = F.col("sites") > min_sites * (1 + ERROR)
    near = spread.where(~sure).select("line", "needed")
    counted = (lines.select("site", "line").join(near, "line").distinct().groupBy("line", "needed")
               .agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= least))
    return spread.where(sure).select("line", F.lit(True).alias("boilerplate")).unionByName(
        counted.select("line", (F.col("sites") >= F.col("needed")).alias("boilerplate")))


def drop_boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", min_sites: int = 10,
                           removed_col: str | None = None) -> DataFrame:
    """Remove boilerplate lines from every text; all rows, other columns and their order stay.

    Only a text of which several sites share every line is left as it is: it is
    a copy of a whole document, which near-duplicate removal handles. Null and
    empty texts stay as they are. With ``removed_col``, a column of that name
    holds the number of lines removed.
    """
    found = staged(shared_lines(docs, site_col, text_col, min_sites), "shared-lines")
    places = docs.select(F.xxhash64(text_col).alias("text_key"), F.posexplode(_lines(F.col(text_col))).alias("at", "line"))
    places = places.select("text_key", "at", _key(F.col("line")).alias("line"))
    marked = (split_join(places, found, "line", F.col("text_key")).distinct().groupBy("text_key").agg(
        F.count(F.lit(1)).alias("shared"), F.sort_array(F.collect_list(F.when(F.col("boilerplate"), F.col("at")))).alias("cut"))
        .where(F.size("cut") > 0))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(text_col).alias("text_key"))
    joined = split_join(rows, staged(marked, "marked"), "text_key", F.monotonically_increasing_id(), "left")
    text = F.col("row")[text_col]
    own = F.size(F.filter(_lines(text), lambda line: F.trim(line) != "")) > F.col("shared")
    # The lambda splits the text once for all stretches.
    kept = F.transform(F.array(_lines(text)), lambda lines: F.array_join(_without(lines, F.col("cut")), "\n"))[0]
    cut = F.coalesce(own, F.lit(False))
    columns = [F.when(cut, kept).otherwise(text).alias(c) if c == text_col else F.col("row")[c].alias(c)
               for c in docs.columns if c != removed_col]
    if removed_col:
        columns.append(F.when(cut, F.size("cut")).otherwise(0).alias(removed_col))
    return joined.select(*columns)
