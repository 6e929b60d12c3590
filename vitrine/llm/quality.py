"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs fit one kind of text. Here each measure's quartiles are taken
per language and source from mergeable quantile sketches, and a document is
rejected when it lies far outside its own group. A group's quartiles are drawn
towards those of its language, and these towards those of all documents, the
more so the fewer documents there are. The sketches count values in buckets of
fixed relative width, so merging them adds counts, and equal input always
gives equal thresholds.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.staging import free_name, staged
from vitrine.llm.tokens import Chunk, chunks, mixed, runs

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Measure: whether low values are rejected too, and the least spread that counts as one quartile range.
MEASURES = {"word_length": (True, 0.4), "symbols": (False, 0.05), "repeated_lines": (False, 0.1),
            "repeated_words": (False, 0.15)}
#: Quartile ranges beyond the quartiles at which a value is rejected.
REACH = 3.0
#: Documents that the quartiles of the wider group count as when they are mixed with a group's own.
WIDER_WEIGHT = 20
#: Ratio of a bucket's upper to its lower bound: quantiles are right to one per cent.
BUCKET_RATIO = 1.02

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _counts(chunk: Chunk) -> list[np.ndarray]:
    size = chunk.last - chunk.first
    starts, ends, bounds = chunk.words()
    n_words = np.diff(bounds)
    text_of = np.repeat(np.arange(size), n_words)
    chars = _per_text(chunk.characters(starts, ends), bounds)
    symbols = _per_text(_SYMBOL[chunk.data], chunk.offsets)

    line_starts, line_ends, line_bounds = chunk.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(size), np.diff(line_bounds))[filled]
    lines = chunk.hashes(line_starts[filled], line_ends[filled])
    n_lines = np.bincount(line_text, minlength=size)
    _, firsts = np.unique(mixed(lines + mixed(line_text.astype(np.uint64))), return_index=True)
    distinct = np.bincount(line_text[firsts], minlength=size)

    repeated = np.zeros(len(starts) + 2, bool)
    windows = runs(chunk.hashes(starts, ends), 3)
    if len(windows):
        whole = np.flatnonzero(text_of[:-2] == text_of[2:])
        keys = mixed(windows[whole] + mixed(text_of[whole].astype(np.uint64)))
        _, kinds, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = whole[times[kinds] > 1]
        for k in range(3):
            repeated[again + k] = True
    return [n_words, chars, symbols, n_lines, n_lines - distinct, _per_text(repeated[: len(starts)], bounds)]


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add COUNTS of every whole text, in place of columns with these names; the text itself is dropped.

    Words are separated by white space; ``word_chars`` counts their code
    points, ``n_dup_lines`` the lines with a word that equal an earlier line,
    and ``n_repeat_words`` the words in three-word windows found twice or more
    in the text. A null or empty text has zeros.
    """
    kept = docs.drop(text_col, *COUNTS)
    rows = docs.select(*[F.col(f"`{c}`") for c in kept.columns], F.col(text_col).alias("_text"))
    schema = T.StructType([*kept.schema.fields, *[T.StructField(c, T.LongType()) for c in COUNTS]])

    def compute(batches):
        for batch in batches:
            for chunk in chunks(batch.column(batch.num_columns - 1)):
                part = batch.slice(chunk.first, chunk.last - chunk.first)
                counts = [pa.array(x.astype(np.int64)) for x in _counts(chunk)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *counts], names=schema.names)

    return rows.mapInArrow(compute, schema)


def _bucket(value: Column) -> Column:
    """Number of the bucket that holds a value; null for 0, which sorts first."""
    return F.when(value > 0, F.ceil(F.log(value) / math.log(BUCKET_RATIO)).cast("int"))


def _quartiles(sketches: DataFrame, keys: list[str], tag: str) -> DataFrame:
    """Merge the sketches of each key: its documents, lower and upper quartile of every measure.

    A sketch has at most a few thousand buckets, whatever the number of documents.
    """
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*keys, "measure")
    below = F.sum("n").over(whole.orderBy(F.asc_nulls_first("bucket")))
    value = F.coalesce(F.pow(F.lit(BUCKET_RATIO), F.col("bucket") - 0.5), F.lit(0.0))
    ranked = merged.select(*keys, "measure", "n", value.alias("value"), (below / F.sum("n").over(whole)).alias("share"))
    at = lambda q: F.min(F.when(F.col("share") >= q, F.col("value")))
    return ranked.groupBy(*[F.col(k).alias(f"{tag}_{k}") for k in keys], F.col("measure").alias(f"{tag}_measure")).agg(
        F.sum("n").alias(f"{tag}_n"), at(0.25).alias(f"{tag}_low"), at(0.75).alias(f"{tag}_high"))


def group_thresholds(measured: DataFrame) -> DataFrame:
    """Least and largest accepted value of every measure for each pair of ``outer`` and ``inner``, nulls included."""
    sketches = staged(measured.select("outer", "inner", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), _bucket(F.col(m)).alias("bucket")) for m in MEASURES])).alias("at"))
        .groupBy("outer", "inner", "at.measure", "at.bucket").agg(F.count(F.lit(1)).alias("n")), "sketches")
    found = (_quartiles(sketches, ["outer", "inner"], "own")
             .join(_quartiles(sketches, ["outer"], "wide"), F.col("own_outer").eqNullSafe(F.col("wide_outer"))
                   & (F.col("own_measure") == F.col("wide_measure")))
             .join(_quartiles(sketches, [], "all"), F.col("own_measure") == F.col("all_measure")))

    def mixed_in(n: str, own: Column, wider: Column) -> Column:
        return (F.col(n) * own + WIDER_WEIGHT * wider) / (F.col(n) + WIDER_WEIGHT)

    low, high = (mixed_in("own_n", F.col(f"own_{q}"), mixed_in("wide_n", F.col(f"wide_{q}"), F.col(f"all_{q}")))
                 for q in ("low", "high"))
    limits = []
    for name, (both, floor) in MEASURES.items():
        spread = F.greatest(high - low, F.lit(floor)) * REACH
        own = F.col("own_measure") == name
        limits += [F.max(F.when(own, low - spread if both else F.lit(float("-inf")))).alias(f"{name}_min"),
                   F.max(F.when(own, high + spread)).alias(f"{name}_max")]
    return found.groupBy(F.col("own_outer").alias("of_outer"), F.col("own_inner").alias("of_inner")).agg(*limits)


def judge(docs: DataFrame, groups: tuple[str, str] = ("lang", "source"), text_col: str = "text",
          min_words: int = 50) -> DataFrame:
    """Every document's columns but the text, with its COUNTS, ``base_failed`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or over half of them in
    repeated three-word windows. Others are kept if every measure lies within
    the thresholds of their group; rows without language or source are groups of
    their own. Null and empty texts have no words and fail. Columns that have
    the name of an added one are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, *COUNTS, "base_failed", "kept")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(groups[0]).alias("outer"),
                       F.col(groups[1]).alias("inner"), F.col(text_col).alias("text"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measured = staged(text_counts(rows).withColumns({
        "word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words,
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    }), "measured")
    limits = group_thresholds(measured.where("not base_failed"))
    joined = measured.join(limits, F.col("outer").eqNullSafe(F.col("of_outer"))
                           & F.col("inner").eqNullSafe(F.col("of_inner")), "left")
    within = reduce(lambda a, b: a & b, [F.col(m).between(F.col(f"{m}_min"), F.col(f"{m}_max")) for m in MEASURES])
    return joined.select("row.*", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def keep_good(docs: DataFrame, groups: tuple[str, str] = ("lang", "source"), text_col: str = "text") -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    name = free_name(docs, "row_key")
    key = F.xxhash64(*[F.col(f"`{c}`") for c in (*groups, text_col)])
    good = judge(docs.select(*groups, text_col, key.alias(name)), groups, text_col).where("kept").select(name).distinct()
    return docs.withColumn(name, key).join(good, name, "left_semi").drop(name)
