"""A Merkle manifest of a dataset: one digest that pins every record, and a short proof for each.

Records are hashed, ordered within their group and combined run by run until
one digest of the group is left; the digests of the groups are combined alike.
Whoever holds the root can check any single record against it with the digests
that stand beside its way up.

Nodes are taken in aligned blocks of ``ARITY ** LEVELS``. A block keeps each of
its levels as one string of digests of fixed width: parents are hashes of
substrings, and a node's siblings are the substrings next to it. The blocks'
roots are the nodes of the next turn, so a group of any size is spread over
tasks, and the number of turns grows with the logarithm of its size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import staged
from vitrine.operators.ordering import ordered_numbering, rank_within, store_sorted

#: Nodes that are hashed into one parent, and levels held by a block.
ARITY, LEVELS = 3, 5
BLOCK = ARITY ** LEVELS
#: Characters of a SHA-256 digest in hexadecimal.
DIGEST = 64


def record_digest(*columns: Column) -> Column:
    """Hash of a record; each value is written as its length in bytes, a colon and its text, null as ``-``."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def siblings_text(path: Column) -> Column:
    """All digests beside the way from a record to the root, from the lowest level up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a record's digest leads to by its siblings; equal to the true one only for the true record."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """(part, at, size, digest, row) to one row per block with its members in order and the string of each level."""
    member = F.struct("at", "digest", "row")
    blocks = nodes.groupBy("part", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.max("size").alias("size"), F.collect_list(member).alias("members"))
    blocks = blocks.withColumn("members", F.array_sort("members", lambda a, b: (a["at"] - b["at"]).cast("int")))
    blocks = blocks.withColumn("level_0", F.array_join("members.digest", ""))
    for k in range(LEVELS):
        low = F.col(f"level_{k}")
        # A part of several blocks climbs on even from a lone node; a part of one block ends at its root.
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(_ended(low), low).otherwise(_parents(low)))
    return staged(blocks, "merkle-blocks")


def _parents(level: Column) -> Column:
    """The level above: the hashes of its runs of ``ARITY`` digests."""
    width = ARITY * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substr(level, run * width + 1, F.lit(width)), 256)), "")


def _ended(level: Column) -> Column:
    return (F.col("size") <= BLOCK) & (F.length(level) == DIGEST)


def _paths(blocks: DataFrame) -> DataFrame:
    """Every member of the blocks: part, block, at, row and the siblings within its block by level."""
    def step(i: Column, k: int) -> Column:
        level = F.col(f"level_{k}")
        node = F.floor(i / ARITY ** k)
        inside = node % ARITY
        before = F.substr(level, (node - inside) * DIGEST + 1, inside * DIGEST)
        after = F.substr(level, (node + 1) * DIGEST + 1, (ARITY - 1 - inside) * DIGEST)
        return F.when(~_ended(level), F.struct(before.alias("before"), after.alias("after")))

    each = F.transform("members", lambda m, i: F.struct(
        m["at"].alias("at"), m["row"].alias("row"),
        F.filter(F.array(*[step(i, k) for k in range(LEVELS)]), lambda s: s.isNotNull()).alias("path")))
    return blocks.select("part", "block", F.explode(each).alias("m")).select("part", "block", "m.*")


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(part, at, size, digest, row) to (row, top, root, path).

    ``finish`` takes (part, top, turn), the last digest of each part, and adds
    what lies above it: root and path.
    """
    turns = []
    while True:
        turns.append(_blocks(nodes))
        roots = turns[-1].where(F.col("size") > BLOCK)
        if roots.isEmpty():
            break
        nodes = roots.select("part", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
                             F.col(f"level_{LEVELS}").alias("digest"), F.lit(0).alias("row"))
    ended = [b.where(F.col("size") <= BLOCK).select("part", F.col(f"level_{LEVELS}").alias("top"), F.lit(k).alias("turn"))
             for k, b in enumerate(turns)]
    finished = staged(finish(reduce(DataFrame.unionByName, ended)), "merkle-tops")
    above = None
    for k in reversed(range(len(turns))):
        own = finished.where(F.col("turn") == k).select(
            F.col("part").alias("_part"), F.lit(0).cast("long").alias("_block"), "top", "root", F.col("path").alias("_rest"))
        ways = own if above is None else own.unionByName(above)
        members = _paths(turns[k])
        joined = members.join(ways, members.part.eqNullSafe(ways._part) & (members.block == ways._block)).select(
            "part", "at", "row", "top", "root", F.concat("path", "_rest").alias("path"))
        above = joined.select(F.col("part").alias("_part"), F.col("at").alias("_block"), "top", "root",
                              F.col("path").alias("_rest"))
    return joined.select("row", "top", "root", "path")


def _join_parts(tops: DataFrame) -> DataFrame:
    """The digests of all parts, ordered by part, combined into the root of the dataset."""
    numbered = ordered_numbering(tops, [("part", True)], "at", start=0)
    nodes = numbered.select(F.lit(0).alias("part"), "at", F.lit(tops.count()).alias("size"), F.col("top").alias("digest"),
                            F.struct("part", "top", "turn").alias("row"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    above = _climb(nodes, lambda last: last.select("*", F.col("top").alias("root"), nothing.alias("path")))
    return above.select("row.*", "root", "path")


def merkle_manifest(rows: DataFrame, leaf_col: str, part_col: str, key_col: str) -> DataFrame:
    """Add ``subroot`` (of the row's part), ``root`` (of the dataset) and ``path`` to rows that carry their digest.

    Within a part, rows are ordered by ``key_col``, rows that share a key by
    their digest; parts are ordered by their value, null first. Equal rows are
    interchangeable. ``path`` holds, level by level, the digests ``before`` and
    ``after`` the node on the way up. Other columns stay, apart from ones named
    like the three new ones, which are replaced. An empty table gives an empty
    result. The leaf column must not be null.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "path")]
    # The number tells copies of a row apart, so that any number of them can be spread over tasks.
    flat = staged(rows.select(F.struct(*kept).alias("row"), F.col(part_col).alias("part"), F.col(key_col).alias("key"),
                              F.col(leaf_col).alias("digest")).withColumn("copy", F.monotonically_increasing_id()), "leaves")
    ordered = store_sorted(flat, [("part", True), ("key", True), ("digest", True), ("copy", True)])
    nodes = rank_within(ordered, "part", "at", "size").select("part", "at", "size", "digest", "row")
    return _climb(nodes, _join_parts).select("row.*", F.col("top").alias("subroot"), "root", "path")
