"""Benchmark passages in training text, found with spaced seeds.

A spaced seed hashes only some positions of a window of words. A passage in
which single words were replaced still agrees with the benchmark in some
window at all of a seed's positions, where a hash of whole windows would fail.
Seeds of the benchmark items and of the documents are joined; around each hit
the aligned words are compared, and enough equal words confirm the passage.

A bitmap of fixed size, filled from the benchmark's seeds, travels with the
scan of the documents, so only windows that may match are joined at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.staging import free_name, staged
from vitrine.llm.tokens import PUNCTUATION, chunks, constants, mixed, runs

#: Positions of a window that count (1) and that may differ (0). Each seed has six of eleven. Wherever the words
#: lie that may be replaced in a passage (see LEAST_EQUAL), one of these seeds misses them all.
MASKS = ("11001010011", "10110001011", "10100110110", "01111011000", "01101100101", "10011101100", "00010111101")
SPAN = len(MASKS[0])
#: Words compared around a hit, and the share of them that must be equal.
WINDOW, LEAST_EQUAL = 20, 0.8
#: Items shorter than a mask match as a whole, word for word. With fewer words than this they are everyday phrases and
#: match only a text that consists of nothing else.
LEAST_PHRASE = 5
#: The bitmap has 2 ** BITMAP_BITS bits: 2 MB whatever the size of the benchmark.
BITMAP_BITS = 24


def _seeds(hashes: np.ndarray) -> np.ndarray:
    """Seed hashes by mask and start position, over the words of a whole chunk."""
    n = max(0, len(hashes) - SPAN + 1)
    out = np.zeros((len(MASKS), n), np.uint64)
    for row, mask in enumerate(MASKS):
        for k, factor in enumerate(constants(SPAN, 20 + row)):
            if mask[k] == "1":
                out[row] += hashes[k: k + n] * factor
    return mixed(out)


def _phrases(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, for items shorter than a mask."""
    return runs(hashes, size, seed=40 + size)


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the bitmap that a seed sets."""
    low = np.uint64((1 << BITMAP_BITS) - 1)
    return (seeds & low).astype(np.int64), (seeds >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _item_seeds(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, position, seed, words): every seed of every item, with all word hashes of the item.

    An item shorter than a mask has one seed, the hash of all its words.
    """
    rows = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["item"], T.StructField("words", T.ArrayType(T.LongType())),
                           T.StructField("seeds", T.ArrayType(T.LongType()))])

    def compute(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                starts, ends, bounds = chunk.words(PUNCTUATION)
                hashes = chunk.hashes(starts, ends, lower=True)
                own = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(own)), pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64())),
                     pa.array([(_seeds(x).T.reshape(-1) if len(x) >= SPAN else _phrases(x, len(x)) if len(x) else x).view(np.int64)
                               for x in own], pa.list_(pa.int64()))],
                    names=schema.names)

    found = rows.mapInArrow(compute, schema)
    return found.select("item", "words", F.posexplode("seeds").alias("k", "seed")).select(
        "item", "words", F.floor(F.col("k") / len(MASKS)).cast("int").alias("position"), "seed")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Bits of all seeds. At most 2 ** (BITMAP_BITS - 6) rows of 64 bits reach the driver."""
    low = (1 << BITMAP_BITS) - 1
    slots = seeds.select(F.explode(F.array(
        F.col("seed").bitwiseAND(F.lit(low)), F.shiftrightunsigned("seed", 64 - BITMAP_BITS))).alias("slot"))
    rows = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    found = rows.toArrow()
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def _document_hits(docs: DataFrame, bitmap: np.ndarray, short: list[int], id_col: str, text_col: str) -> DataFrame:
    """Stretches of documents around windows that may match: id, key, start, words and hits (position, seed).

    ``short`` has the lengths of the items that are shorter than a mask.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    hit = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("seed", T.LongType())])
    schema = T.StructType([rows.schema["id"], T.StructField("key", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("words", T.ArrayType(T.LongType())), T.StructField("hits", T.ArrayType(hit))])
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    def compute(batches):
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                starts, ends, bounds = chunk.words(PUNCTUATION)
                hashes = chunk.hashes(starts, ends, lower=True)
                found = []
                for size, seeds in [*[(SPAN, row) for row in _seeds(hashes)], *[(k, _phrases(hashes, k)) for k in short]]:
                    one, other = _slots(seeds)
                    at = np.flatnonzero(known[one] & known[other])
                    text = np.searchsorted(bounds, at, "right") - 1
                    whole = at + size <= bounds[text + 1]
                    if size < LEAST_PHRASE:
                        whole = (at == bounds[text]) & (at + size == bounds[text + 1])
                    found.append((at[whole], text[whole], seeds[at[whole]]))
                at, text, seeds = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(at, kind="stable")
                at, text, seeds = at[order], text[order], seeds[order].view(np.int64)
                if not len(at):
                    continue
                cuts = np.flatnonzero((np.diff(at) > 2 * WINDOW) | (np.diff(text) > 0)) + 1
                out = []
                for group in np.split(np.arange(len(at)), cuts):
                    t = text[group[0]]
                    first = max(bounds[t], at[group[0]] - WINDOW)
                    last = min(bounds[t + 1], at[group[-1]] + SPAN + WINDOW)
                    out.append({"row": chunk.first + t, "start": first - bounds[t], "words": hashes[first:last].view(np.int64),
                                "hits": [{"at": int(at[g] - first), "seed": int(seeds[g])} for g in group]})
                part = batch.take(pa.array([x["row"] for x in out]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([x["start"] for x in out], pa.int64()),
                     pa.array([x["words"] for x in out], pa.list_(pa.int64())),
                     pa.array([x["hits"] for x in out], pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())])))],
                    names=schema.names)

    return rows.mapInArrow(compute, schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item: id, text_key, the item's id and equal_words.

    Words are runs of letters and digits, A-Z as a-z. On the alignment of a
    hit, a window of 20 words (or the whole item if it is shorter) must agree
    in at least 80 % of its words; ``equal_words`` is the largest number of equal
    words in such a window. Items of fewer than eleven words
    must occur word for word, and those of fewer than five must be the whole
    text of the document. Null and empty texts match nothing. Each pair of document
    and item appears once.
    """
    seeds = staged(_item_seeds(benchmark, item_col, item_text_col), "item-seeds")
    short = [r[0] for r in seeds.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect()]
    hits = staged(_document_hits(docs, _bitmap(seeds), short, id_col, text_col)
                  .withColumn("place", F.monotonically_increasing_id()), "hits")
    places = hits.select("place", F.explode("hits").alias("hit"))
    aligned = (places.select("place", "hit.at", "hit.seed").join(seeds.select("item", "position", "seed"), "seed")
               .select("place", "item", (F.col("at") - F.col("position")).alias("shift")).distinct())
    items = seeds.groupBy("item", "words").agg(F.lit(1)).select("item", F.col("words").alias("wanted"))
    both = hits.select("place", "id", "key", "words").join(aligned, "place").join(items, "item")
    size = F.least(F.lit(WINDOW), F.size("wanted"))
    equal = F.transform("wanted", lambda w, k: F.when(
        (k + F.col("shift") >= 0) & (F.get("words", k + F.col("shift")) == w), 1).otherwise(0))
    sums = F.aggregate("equal", F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.size("wanted") - size),
                                   lambda k: F.get("sums", k + size) - F.get("sums", k)))
    scored = both.withColumn("equal", equal).withColumn("sums", sums).withColumn("best", best)
    return (scored.where(F.col("best") >= LEAST_EQUAL * size).groupBy("id", "key", "item")
            .agg(F.max("best").alias("equal_words"))
            .select(F.col("id").alias(id_col), F.col("key").alias("text_key"), F.col("item").alias(item_col), "equal_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    found = find_passages(docs, benchmark, id_col, text_col, item_col, item_text_col)
    key = free_name(docs, "gone")
    gone = staged(found.select(F.col("text_key").alias(key)).distinct(), "contaminated")
    return docs.join(gone, F.xxhash64(docs[text_col]) == F.col(key), "left_anti")
