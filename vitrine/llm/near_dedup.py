"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Each set gets MinHash
minima; groups of minima form bands, and documents that share a band are
compared. Only a few bits of each scrambled minimum are kept, packed into longs:
the share of equal positions, counted with bit operations and corrected for
chance collisions, estimates the similarity and drops weak candidates. What
remains is confirmed on the full shingle sets.

Groups of copies never turn into all their pairs. Equal sets count as one
node. Within a band every node is first compared with one centre only; then
the members of bands that still hold several groups are compared with other
centres. What is still apart is compared with each other only if an exact bound
from the differences to the centre leaves a link possible.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.components import connected_components
from vitrine.llm.staging import free_name, staged
from vitrine.llm.tokens import chunks, constants, mixed, shingles

#: Rows per band and bands: two sets of similarity 0.8 share no band with probability 3e-6.
BAND_ROWS, BANDS = 4, 24
#: Minima, and bits kept of each.
ROUGH = (BAND_ROWS * BANDS, 2)
#: Times that the bands which still hold several components get new centres.
CENTRE_TURNS = 2
#: Standard deviations by which the estimate may fall short of the true similarity.
MARGIN = 4.0


def _functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of n hash functions."""
    return (constants(n, 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1), constants(n, 12).astype(np.uint32)


def _minima(values: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Minima of every hash function over one set, in blocks of bounded size."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 1 << 12):
        block = (values[k: k + (1 << 12)] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (np.multiply.outer(factors, block) + shifts[:, None]).min(axis=1), out=low)
    return low


def _packed(minima: np.ndarray, bits: int) -> np.ndarray:
    """A few bits of each row's minima, packed into longs.

    The low bits of a minimum are those of its shingle, the same for all hash
    functions, so each minimum is first scrambled in a way of its function's own.
    """
    per_long = 64 // bits
    minima = mixed(minima + constants(minima.shape[1], 14))
    padded = np.zeros((len(minima), -(-minima.shape[1] // per_long) * per_long), np.uint64)
    padded[:, : minima.shape[1]] = minima & np.uint64((1 << bits) - 1)
    shifted = padded.reshape(len(minima), -1, per_long) << (np.arange(per_long, dtype=np.uint64) * np.uint64(bits))
    return np.bitwise_or.reduce(shifted, axis=2)


def _longs(values: np.ndarray) -> pa.ListArray:
    flat = np.ascontiguousarray(values).view(np.int64).reshape(-1)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)


def signatures(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, text_key, n_shingles, set_id, bands and the packed signature.

    A-Z count as a-z; words are separated by white space. ``set_id`` is equal
    for equal shingle sets. A text without words has 0 shingles.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("text_key", T.LongType()),
                           T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()),
                           T.StructField("bands", T.ArrayType(T.LongType())),
                           T.StructField("signature", T.ArrayType(T.LongType()))])
    n = BAND_ROWS * BANDS

    def compute(batches):
        factors, shifts = _functions(n)
        mixers = constants(n, 13).reshape(BANDS, BAND_ROWS)
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                starts, ends, bounds = chunk.words()
                hashes = chunk.hashes(starts, ends, lower=True)
                size = chunk.last - chunk.first
                counts, sets = np.zeros(size, np.int64), np.zeros((size, 2), np.uint64)
                minima = np.zeros((size, n), np.uint32)
                for k in range(size):
                    own = shingles(hashes[bounds[k]: bounds[k + 1]], words)
                    counts[k] = len(own)
                    if len(own):
                        sets[k] = own.sum(), mixed(own).sum()
                        minima[k] = _minima(own, factors, shifts)
                bands = mixed((minima.reshape(size, BANDS, BAND_ROWS) * mixers).sum(axis=2, dtype=np.uint64)
                              + np.arange(BANDS, dtype=np.uint64))
                part = batch.slice(chunk.first, size)
                raw = sets.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts),
                     pa.array([raw[16 * k: 16 * k + 16] for k in range(size)], pa.binary()),
                     _longs(bands), _longs(_packed(minima, ROUGH[1]))], names=schema.names)

    return rows.mapInArrow(compute, schema)


def estimated_similarity(a: Column, b: Column, kind: tuple[int, int] = ROUGH) -> Column:
    """Similarity estimated from two packed signatures, corrected for chance collisions of the kept bits."""
    n, bits = kind
    low_bits = sum(1 << k for k in range(0, 64, bits))
    low_bits -= (1 << 64) if low_bits >= 1 << 63 else 0
    unequal = F.lit(0)
    for k in range(-(-n * bits // 64)):
        x = a[k].bitwiseXOR(b[k])
        any_bit = x
        for s in range(1, bits):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, s))
        unequal = unequal + F.bit_count(any_bit.bitwiseAND(F.lit(low_bits)))
    chance = 2.0 ** -bits
    return (1 - unequal / n - chance) / (1 - chance)


def _likely(threshold: float, kind: tuple[int, int] = ROUGH) -> float:
    """Least estimate at which two sets may still reach the threshold."""
    chance = 2.0 ** -kind[1]
    match = threshold + (1 - threshold) * chance
    return threshold - MARGIN * (match * (1 - match) / kind[0]) ** 0.5 / (1 - chance)


def _shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """(node, text) to (node, members): the full shingle set of each text."""
    def compute(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                starts, ends, bounds = chunk.words()
                hashes = chunk.hashes(starts, ends, lower=True)
                sets = [shingles(hashes[a:b], words) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                members = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.last - chunk.first), members], names=["node", "members"])

    return texts.mapInArrow(compute, "node long, members array<long>")


def _with_own_share(sets: DataFrame) -> DataFrame:
    """Add ``size`` and ``own``, the number of shingles that no other of these sets has."""
    sets = staged(sets, "shingle-sets")
    single = sets.select("node", F.explode("members").alias("shingle")).groupBy("shingle").agg(
        F.min("node").alias("node"), F.count(F.lit(1)).alias("n")).where("n = 1")
    own = single.groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    return sets.join(own, "node", "left").select("node", "members", F.size("members").cast("long").alias("size"),
                                                 F.coalesce("own", F.lit(0)).alias("own"))


def _common(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the shingles that a adds to b, the sizes x and y of both sets and the size of their common part."""
    def side(name: str, to: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("members").alias(to))

    both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").withColumn("adds", F.array_except("x", "y"))
    return both.select("a", "b", "adds", F.size("x").cast("long").alias("x"), F.size("y").cast("long").alias("y")).withColumn(
        "common", F.col("x") - F.size("adds"))


def _possible_pairs(left: DataFrame, placed: DataFrame, met: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of a band that may be links although their labels differ.

    A set is described by its difference from the band's centre c: r shingles of c
    that it lacks and a that it adds. Two sets x and y have at most
    |c| - r_x - r_y shingles in common plus those that both differences hold. To
    reach the similarity of p percent, the differences must share at least
    w_x + w_y - |c| (100 - p) / (100 + p) shingles, with w = (100 r + p a) / (100 + p).
    But they can't share what no other set that meets the centre adds. So copies that differ from a
    text in ways of their own are ruled out by a few numbers each, without being
    compared with one another. The bound is exact: no link is lost.
    """
    single = met.select("a", "b", F.explode("adds").alias("shingle")).groupBy("b", "shingle").agg(
        F.min("a").alias("a"), F.count(F.lit(1)).alias("n")).where("n = 1")
    own = single.groupBy("a", "b").agg(F.collect_list("shingle").alias("own"))
    lacks = F.col("y") - F.col("common")
    weight = 100 * lacks + percent * F.size("adds")
    shared = F.array_except("adds", F.coalesce("own", F.array().cast("array<long>")))
    known = met.join(own, ["a", "b"], "left").select(
        F.col("a").alias("node"), F.col("b").alias("c"), lacks.alias("lacks"), shared.alias("shared"), weight.alias("weight"),
        ((100 + percent) * (lacks + F.size(shared)) - weight).alias("room"), (weight - (100 - percent) * F.col("y")).alias("need"))
    rows = left.join(placed.select("band", "node", "c"), ["band", "node"]).join(known, ["node", "c"]).drop("c")
    # First drop members for which no partner in the band has room, then bands that are left with one group.
    most = rows.groupBy("band").agg(F.max("room").alias("most"))
    rows = rows.join(most, "band").where("need <= most").drop("most")
    several = rows.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    rows = staged(rows.join(several.select("band"), "band").join(bands, "node"), "open-members")
    pairs = rows.alias("one").join(rows.alias("other"), (
        F.col("one.band") == F.col("other.band")) & (F.col("one.label") < F.col("other.label"))
        & (F.col("one.need") <= F.col("other.room")) & (F.col("other.need") <= F.col("one.room"))
        & (F.col("one.need") + F.col("other.weight") <= (100 + percent) * (
            F.least("one.lacks", "other.lacks") + F.size(F.array_intersect("one.shared", "other.shared"))))
        & (F.get(F.array_intersect("one.bands", "other.bands"), F.lit(0)) == F.col("one.band")))
    return pairs.select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b"))


def _reaches(common: Column, x: Column, y: Column, percent: int) -> Column:
    """Whether sets of x and y shingles with so many in common reach the similarity."""
    return 100 * common >= percent * (x + y - common)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    pairs = staged(pairs.distinct(), "pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = staged(_shingle_sets(texts.join(used, "node", "left_semi").select("node", "text"), words), "sets")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("y")), "b"))
    return staged(both.where(_reaches(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"), percent))
                  .select("a", "b"), "links")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: id, text_key (hash of the text), n_shingles
    and component_id, the smallest id of the group. Links carry over: a and c
    share a group when both are similar to b. Null and empty texts have 0
    shingles and are alone. Rows with equal texts share a group; a group
    whose ids are all null has a null component_id. Other columns are ignored.
    """
    signed = staged(signatures(docs, words, id_col, text_col), "signatures")
    nodes = staged(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("least_id"), F.first("text_key").alias("text_key"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    members = nodes.select(F.explode("bands").alias("band"), "node")
    signature = nodes.select("node", "signature")

    def likely(pairs: DataFrame) -> DataFrame:
        return (pairs.join(signature.select(F.col("node").alias("a"), F.col("signature").alias("x")), "a")
                .join(signature.select(F.col("node").alias("b"), F.col("signature").alias("y")), "b")
                .where(estimated_similarity(F.col("x"), F.col("y")) >= _likely(percent / 100)).select("a", "b"))

    # Bands with one node are most of them; the rest of the work reads only shared ones.
    centres = staged(members.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last"))
                     .where("a < last").select("band", "a"), "bands")
    shared = staged(members.join(centres, "band").select("band", "a", F.col("node").alias("b")), "members")
    candidates = staged(likely(shared.where("a < b").select("a", "b").distinct()), "candidates")
    # Later pairs only join nodes of shared bands, so their texts are read once here.
    keys = shared.select(F.col("b").alias("node")).distinct().join(nodes.select("node", "text_key"), "node")
    wanted = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    texts = staged(wanted.join(keys, "text_key").groupBy("node").agg(F.first("text").alias("text")), "texts")
    links = _confirmed(candidates, texts, words, percent)
    labels = connected_components(links)

    members = staged(shared.select("band", F.col("b").alias("node")), "band-members")

    def unsettled() -> DataFrame:
        """(band, node, label): members of bands that still hold several components."""
        placed = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        mixed_bands = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        return staged(placed.join(mixed_bands.select("band"), "band"), "unsettled")

    def relabelled(more: DataFrame) -> None:
        nonlocal links, labels
        if not more.isEmpty():
            links = links.unionByName(more)
            labels = connected_components(links)

    left = unsettled()
    sets = staged(_with_own_share(_shingle_sets(texts.join(left.select("node").distinct(), "node", "left_semi").select(
        "node", "text"), words)), "sets")
    for turn in range(CENTRE_TURNS):
        # Any centre gives right results. Earlier turns take any member, so that a band with several groups gets
        # several centres; the last one takes a copy that has little to itself, as it lies close to all others.
        rank = F.struct(F.col("own") / F.col("size") if turn == CENTRE_TURNS - 1 else F.lit(0), F.xxhash64("node", F.lit(turn)))
        centres = left.join(sets.select("node", "own", "size"), "node").groupBy("band").agg(F.min_by("node", rank).alias("c"))
        placed = left.drop("label").join(centres, "band")
        met = staged(_common(placed.select(F.col("node").alias("a"), F.col("c").alias("b")).distinct(), sets), "met")
        relabelled(met.where(F.col("a") != F.col("b")).where(_reaches(F.col("common"), F.col("x"), F.col("y"), percent))
                   .select("a", "b"))
        left = unsettled()
    pairs = likely(_possible_pairs(left, placed, met, nodes.select("node", "bands"), percent))
    relabelled(_confirmed(pairs, texts, words, percent))

    grouped = nodes.select("set_id", "node", "least_id").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    least = grouped.groupBy("label").agg(F.min("least_id").alias("component_id"))
    groups = grouped.join(least, "label").select("set_id", "component_id")
    return signed.join(groups, "set_id", "left").select(
        F.col("id").alias(id_col), "text_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows that repeat an id and text are one document and stay or go together.
    Rows without id stay. Documents without words are kept.
    """
    groups = near_duplicate_groups(docs, words, percent, id_col, text_col)
    gone_id, gone_key = free_name(docs, "gone_id"), free_name(docs, "gone_key")
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(
        F.col(id_col).alias(gone_id), F.col("text_key").alias(gone_key)).distinct()
    return docs.join(gone, (docs[id_col] == F.col(gone_id)) & (F.xxhash64(docs[text_col]) == F.col(gone_key)), "left_anti")
