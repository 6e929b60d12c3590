"""Sampled subword segmentations over a SentencePiece vocabulary, and their decoding.

All ways to cut a text into pieces form a lattice, in which a segmentation has
the product of its pieces' weights as probability. ``sample_segmentations``
draws k distinct ones: adding Gumbel noise to every log-probability and taking
the k largest is sampling without replacement. The lattice is never listed.
An A* search keeps sets of segmentations that share their first cuts, each with
the largest perturbed value within it, and opens the best set next, which yields
the next segmentation and smaller sets. The best value left over gives each
sample's inclusion probability.

No piece reaches over the start of a word and many other places, so lattices
are built once per distinct word of a batch, and all words are cut at once.
Random numbers come from a hash of the row's key and the place in its text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tokens import Chunk, chunks, constants, mixed

#: Bytes of text that share one set of lattices, and words that are searched at once.
LATTICE_BYTES, SEARCH_WORDS = 3 << 19, 60_000

_SPACE = "▁"
_ORDER = constants(4, 40)


@dataclass
class Vocabulary:
    """Pieces as bytes with plain spaces, their log-weights, and the first of the 256 byte pieces."""

    pieces: list[bytes]
    weights: np.ndarray
    first_byte: int

    def __post_init__(self) -> None:
        known = [k for k, p in enumerate(self.pieces) if p and not self.first_byte <= k < self.first_byte + 256]
        table = pa.array([self.pieces[k] for k in known], pa.binary()).cast(pa.string())
        self.lengths = np.unique([len(self.pieces[k]) for k in known])
        inner = np.concatenate([np.frombuffer(self.pieces[k] + b"\0", np.uint8) for k in known]).astype(np.int64)
        self.joined = np.zeros(1 << 16, bool)
        self.joined[inner[:-1] * 256 + inner[1:]] = True
        found = np.concatenate([c.hashes(c.offsets[:-1], c.offsets[1:]) for c in chunks(table)])
        order = np.argsort(found)
        self.hashes, self.ids = found[order], np.array(known)[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[(self.hashes >> np.uint64(42)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are pieces, and the pieces' ids."""
        likely = np.flatnonzero(self.filter[(hashes >> np.uint64(42)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[likely]
        return likely[same], self.ids[at[same]]


def load_vocabulary(path: str | None = None, exponent: float = 1.0) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback.

    ``path`` is the model file, by default ``piece_bpe_32k.model`` in the folder
    named by TOKENIZER_DIR; only the driver reads it. Such a model ranks its
    pieces by frequency instead of weighting them, so piece r gets a weight in
    proportion to 1 / (r + 1) ** exponent, and a byte that of the last rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    pieces = [b"" if model.is_control(k) or model.is_unknown(k) else model.id_to_piece(k).replace(_SPACE, " ").encode()
              for k in ids]
    first_byte = model.piece_to_id("<0x00>")
    for k in range(256):
        pieces[first_byte + k] = bytes([k])
    ranks = np.minimum([-model.get_score(k) for k in ids], len(pieces)) + 1.0
    ranks[first_byte: first_byte + 256] = len(pieces)
    return Vocabulary(pieces, -exponent * np.log(ranks), first_byte)


#: Equal parts of (0, 1) for which the first edge that can apply is known.
_PARTS = 8


@dataclass
class Lattice:
    """Edges of all distinct words, grouped by the node where they end.

    ``begin`` has where each edge starts, ``piece`` its id, ``chance`` the log of
    its share among the segmentations up to its end, and ``steps`` the summed
    shares. ``group`` numbers the nodes; edges of group g are ``first[g]`` to
    ``first[g + 1]``, and ``guide[g]`` has the first edge that can apply for each
    part of (0, 1).
    """

    begin: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    steps: np.ndarray
    group: np.ndarray
    first: np.ndarray
    guide: np.ndarray

    def pick(self, node: np.ndarray, u: np.ndarray) -> np.ndarray:
        """The edge into each node that the number u in (0, 1) falls on."""
        group = self.group[node]
        edge = self.first[group] + self.guide[group, (u * _PARTS).astype(np.int64)]
        late = np.flatnonzero(u >= self.steps[edge])
        while len(late):
            edge[late] += 1
            late = late[u[late] >= self.steps[edge[late]]]
        return edge


def _lattice(words: Chunk, vocabulary: Vocabulary) -> Lattice:
    """Lattice of the texts of ``words``; node p of word w is byte offset p + w, so that words don't touch."""
    data, offsets = words.data, words.offsets
    word_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    lead = np.append((data & 0xC0) != 0x80, True)
    at = np.flatnonzero(lead[:-1])
    room = offsets[word_of[at] + 1] - at
    sums_from, sums_to, ids = [], [], []
    single = np.zeros(len(data), bool)
    next_lead = np.append(at[1:], len(data))
    for size in vocabulary.lengths:
        at, next_lead = at[room >= size], next_lead[room >= size]
        room = room[room >= size]
        if not len(at):
            break
        whole = lead[at + size]
        place, found = vocabulary.find(words.hashes(at[whole], at[whole] + size))
        start = at[whole][place]
        single[start[next_lead[whole][place] == start + size]] = True
        sums_from.append(start)
        sums_to.append(start + size)
        ids.append(found)
    letter = np.maximum.accumulate(np.where(lead[:-1], np.arange(len(data)), 0))
    alone = np.flatnonzero(~single[letter])
    start = np.concatenate([*sums_from, alone])
    piece = np.concatenate([*ids, vocabulary.first_byte + data[alone].astype(np.int64)]).astype(np.int64)
    end = np.concatenate([*sums_to, alone + 1])
    shift = word_of[start]
    depth = end - offsets[shift]
    start, end, depth = (x.astype(np.int32) for x in (start + shift, end + shift, depth))
    piece = piece.astype(np.int32)
    del sums_from, sums_to, ids, shift, letter, single
    order = np.argsort(depth.astype(np.int64) * (len(data) + len(offsets)) + end, kind="stable")
    start, end, piece, depth = start[order], end[order], piece[order], depth[order]
    del order
    weight = vocabulary.weights[piece]
    mass = np.zeros(len(data) + len(offsets))
    joint = np.empty(len(start))
    groups = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
    levels = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
    group_levels = np.searchsorted(groups, levels)
    sizes = np.diff(np.append(groups, len(end)))
    for a, b, g, h in zip(levels[:-1], levels[1:], group_levels[:-1], group_levels[1:], strict=True):
        if a == b:
            continue
        joint[a:b] = mass[start[a:b]] + weight[a:b]
        top = np.maximum.reduceat(joint[a:b], groups[g:h] - a)
        total = np.add.reduceat(np.exp(joint[a:b] - np.repeat(top, sizes[g:h])), groups[g:h] - a)
        mass[end[groups[g:h]]] = top + np.log(total)
    chance = joint - mass[end]
    del joint, weight
    share = np.exp(chance)
    sums = np.cumsum(share)
    steps = np.minimum(sums - np.repeat(sums[groups] - share[groups], sizes), 1.0)
    steps[groups + sizes - 1] = 1.0
    group = np.zeros(len(mass), np.int64)
    group[end[groups]] = np.arange(len(groups))
    # Part j starts at the first edge whose summed share exceeds j / _PARTS.
    upto = np.ceil(steps * _PARTS).astype(np.int64)
    before = np.concatenate([[0], upto[:-1]])
    before[groups] = 0
    guide = np.repeat(np.arange(len(end)) - np.repeat(groups, sizes), upto - before).astype(np.uint8)
    return Lattice(start, piece, chance, steps, group, np.append(groups, len(end)), guide.reshape(-1, _PARTS))


def _uniform(*parts: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend only on the given 64-bit values."""
    total = sum(np.atleast_1d(part).astype(np.uint64) * factor for part, factor in zip(parts, _ORDER, strict=False))
    total = mixed(total)
    return ((total >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


@dataclass
class _Paths:
    """One segmentation of each of some texts, as the edges taken word by word, each word from its end."""

    text: np.ndarray    # of each step
    word: np.ndarray
    step: np.ndarray
    edge: np.ndarray
    bounds: np.ndarray  # of the texts' steps
    best: np.ndarray    # largest perturbed value of the set that leaves the path at each step


def _walk(lattice: Lattice, word: np.ndarray, node: np.ndarray, root: np.ndarray, step: np.ndarray,
          seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample the rest of each word from a node back to its root: (word, step, edge) of every step."""
    out = [(word[:0], step[:0], step[:0])]
    going = np.flatnonzero(node > root)
    word, node, root, step, seed = (x[going] for x in (word, node, root, step, seed))
    while len(word):
        edge = lattice.pick(node, _uniform(seed, step))
        out.append((word, step, edge))
        node = lattice.begin[edge]
        on = node > root
        word, node, root, step, seed = word[on], node[on], root[on], step[on] + 1, seed[on]
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _gumbel_below(mass: np.ndarray, limit: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel values around ``mass``, given that they are below ``limit``."""
    with np.errstate(divide="ignore", over="ignore"):
        noise = mass - np.log(-np.log(u))
        return np.where(np.isneginf(mass), -np.inf, -np.logaddexp(-limit, -noise))


class _Search:
    """The A* search over all texts of a chunk at once."""

    def __init__(self, lattice: Lattice, ends: np.ndarray, roots: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        self.lattice, self.ends, self.roots, self.bounds, self.seeds = lattice, ends, roots, bounds, seeds
        self.text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.paths: list[_Paths] = []
        self.results: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # texts, log-probability, perturbed value

    def _add(self, texts: np.ndarray, steps: tuple, value: np.ndarray, turn: np.ndarray, used: np.ndarray) -> None:
        """Store paths; ``turn``: (word, step) from which on they were drawn anew, ``used``: chance taken there before."""
        word, step, edge = steps
        n_steps = np.bincount(word, minlength=len(self.ends))
        place = np.concatenate([[0], np.cumsum(n_steps)])[word] + step
        sorted_word, sorted_step, sorted_edge = (np.empty_like(x) for x in (word, step, edge))
        sorted_word[place], sorted_step[place], sorted_edge[place] = word, step, edge
        text = self.text_of[sorted_word]
        row = np.searchsorted(texts, text)
        bounds = np.searchsorted(text, np.append(texts, len(self.bounds)))
        chance = self.lattice.chance[sorted_edge]
        sums = np.concatenate([[0.0], np.cumsum(chance)])
        before = sums[:-1] - sums[bounds[row]]
        at_turn = (sorted_word == turn[row, 0]) & (sorted_step == turn[row, 1])
        earlier = (sorted_word < turn[row, 0]) | ((sorted_word == turn[row, 0]) & (sorted_step < turn[row, 1]))
        taken = np.exp(chance) + np.where(at_turn, used[row], 0.0)
        with np.errstate(divide="ignore"):
            rest = np.where(earlier | (taken > 1 - 1e-12), -np.inf, before + np.log(np.maximum(1 - taken, 1e-300)))
        u = _uniform(self.seeds[text], sorted_word - self.bounds[text], sorted_step, np.uint64(1000 + len(self.paths)))
        best = _gumbel_below(rest, value[row], u)
        self.paths.append(_Paths(text, sorted_word, sorted_step, sorted_edge, bounds, best))
        self.results.append((texts, sums[bounds[1:]] - sums[bounds[:-1]], value))

    def start(self) -> None:
        """The likeliest perturbed segmentation of every text with words."""
        texts = np.flatnonzero(np.diff(self.bounds))
        words = np.arange(len(self.ends))
        zero = np.zeros(len(words), np.int64)
        steps = self._drawn(words, self.ends, zero)
        value = -np.log(-np.log(_uniform(self.seeds[texts], np.uint64(7))))
        self._add(texts, steps, value, np.full((len(texts), 2), -1), np.zeros(len(texts)))

    def _drawn(self, word: np.ndarray, node: np.ndarray, step: np.ndarray) -> tuple:
        text = self.text_of[word]
        local = word - self.bounds[text]
        seed = mixed(self.seeds[text] + local.astype(np.uint64) * _ORDER[2] + _ORDER[3:] * np.uint64(len(self.paths)))
        return _walk(self.lattice, word, node, self.roots[word], step, seed)

    def leaders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the best open set: its value, the path it leaves and the step."""
        n = len(self.bounds) - 1
        value, path, step = np.full(n, -np.inf), np.full(n, -1), np.zeros(n, np.int64)
        for k, p in enumerate(self.paths):
            texts = self.results[k][0]
            if not len(texts):
                continue
            top = np.maximum.reduceat(p.best, p.bounds[:-1])
            where = np.flatnonzero(p.best == np.repeat(top, np.diff(p.bounds)))
            _, firsts = np.unique(p.text[where], return_index=True)
            better = top > value[texts]
            value[texts[better]], path[texts[better]], step[texts[better]] = top[better], k, where[firsts][better]
        return value, path, step

    def advance(self) -> None:
        """Open the best set of every text and draw its likeliest perturbed segmentation."""
        value, path, step = self.leaders()
        texts = np.flatnonzero(path >= 0)
        kept, turn, used = [], np.zeros((len(texts), 2), np.int64), np.zeros(len(texts))
        node = np.zeros(len(texts), np.int64)
        chosen = _uniform(self.seeds[texts], np.uint64(2000 + len(self.paths)))
        for k, p in enumerate(self.paths):
            mine = np.flatnonzero(path[texts] == k)
            if not len(mine):
                continue
            at = step[texts[mine]]
            limit = np.zeros(len(self.bounds) - 1, np.int64)
            limit[texts[mine]] = at
            copied = np.arange(len(p.text)) < limit[p.text]
            kept.append((p.word[copied], p.step[copied], p.edge[copied]))
            turn[mine, 0], turn[mine, 1] = p.word[at], p.step[at]
            for i, a in zip(mine, at, strict=True):
                end = self.lattice.begin[p.edge[a - 1]] if p.step[a] else self.ends[p.word[a]]
                group = self.lattice.group[end]
                first = self.lattice.first[group]
                share = np.exp(self.lattice.chance[first: self.lattice.first[group + 1]])
                for edge in self._taken(int(texts[i]), int(a), k):
                    used[i] += share[edge - first]
                    share[edge - first] = 0
                sums = share.cumsum()
                node[i] = first + sums.searchsorted(chosen[i] * sums[-1])
            p.best[at] = -np.inf
        turned = (turn[:, 0], turn[:, 1], node)
        later = np.concatenate([np.arange(w + 1, self.bounds[t + 1]) for t, w in zip(texts, turn[:, 0], strict=True)]
                               or [np.zeros(0, np.int64)])
        drawn = self._drawn(np.concatenate([turn[:, 0], later]), np.concatenate([self.lattice.begin[node], self.ends[later]]),
                            np.concatenate([turn[:, 1] + 1, np.zeros(len(later), np.int64)]))
        steps = tuple(np.concatenate(x) for x in zip(*kept, turned, drawn, strict=True))
        self._add(texts, steps, value[texts], turn, used)

    def samples(self, k: int) -> Iterator[tuple]:
        """(text, sample, piece ids, log-probability, inclusion) of up to k segmentations of every text with words."""
        self.start()
        for _ in range(k - 1):
            self.advance()
        threshold = self.leaders()[0]
        for sample, (p, (texts, chance, value)) in enumerate(zip(self.paths, self.results, strict=True)):
            counts = np.bincount(p.word, minlength=len(self.ends))
            reading = np.concatenate([[0], np.cumsum(counts)])[p.word] + counts[p.word] - 1 - p.step
            reading -= np.concatenate([[0], np.cumsum(counts)])[p.word[0]] if len(p.word) else 0
            ids = np.empty(len(p.edge), np.int32)
            ids[reading] = self.lattice.piece[p.edge]
            with np.errstate(over="ignore"):
                inclusion = -np.expm1(-np.exp(chance - threshold[texts]))
            for t, a, b, c, i in zip(texts, p.bounds[:-1], p.bounds[1:], chance, inclusion, strict=True):
                yield t, sample, ids[a:b], c, i

    def _taken(self, text: int, at: int, path: int) -> set[int]:
        """Edges that earlier segmentations with the same first cuts took at a step."""
        mine = self.paths[path]
        first = mine.bounds[np.searchsorted(self.results[path][0], text)]
        head = mine.edge[first:at]
        taken = set()
        for k, p in enumerate(self.paths):
            row = np.searchsorted(self.results[k][0], text)
            if row < len(self.results[k][0]) and self.results[k][0][row] == text:
                a = p.bounds[row]
                b = a + at - first
                if b < p.bounds[row + 1] and np.array_equal(p.edge[a:b], head):
                    taken.add(int(p.edge[b]))
        return taken


def _units(chunk: Chunk, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches that no piece reaches over: they end where no piece holds the two bytes that meet there."""
    data = chunk.data
    cut = np.zeros(len(data), bool)
    cut[1:] = ~vocabulary.joined[data[:-1].astype(np.int64) * 256 + data[1:]] & ((data[1:] & 0xC0) != 0x80)
    cut[chunk.offsets[chunk.offsets < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, chunk.offsets)


def _segmented(chunk: Chunk, seeds: np.ndarray, vocabulary: Vocabulary, k: int) -> Iterator[list[tuple]]:
    """Lists of (text, sample, piece ids, log-probability, inclusion): every sample of a chunk, part by part."""
    starts, ends, bounds = _units(chunk, vocabulary)
    if len(starts):
        _, firsts, kinds = np.unique(chunk.hashes(starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[firsts]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = chunk.data[np.arange(offsets[-1]) + np.repeat(starts[firsts] - offsets[:-1], sizes)]
        lattice = _lattice(Chunk(0, len(sizes), data, offsets), vocabulary)
        roots = (offsets[:-1] + np.arange(len(sizes)))[kinds]
        tips = roots + sizes[kinds]
    first = 0
    while first < len(seeds):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SEARCH_WORDS, "right")) - 1)
        out = [(t, 0, np.zeros(0, np.int32), 0.0, 1.0) for t in range(first, last) if bounds[t] == bounds[t + 1]]
        own = slice(bounds[first], bounds[last])
        if own.start < own.stop:
            search = _Search(lattice, tips[own], roots[own], bounds[first: last + 1] - bounds[first], seeds[first:last])
            out += [(t + first, *rest) for t, *rest in search.samples(k)]
        yield sorted(out, key=lambda x: x[:2])
        first = last


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, k: int = 2, seed: int = 0, key_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Draw up to ``k`` distinct segmentations of every whole text, without replacement.

    One row per sample, with all columns of ``docs`` but the text, and:
    ``sample`` (from 0, by falling perturbed value), ``pieces`` (ids),
    ``log_probability`` and ``inclusion``, the probability of being among the k
    given the best value left out. Rows with equal keys and texts get equal
    samples. A null or empty text has one segmentation, without pieces, and a
    text with fewer than k segmentations gives all it has.
    """
    added = [T.StructField("sample", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.IntegerType())),
             T.StructField("log_probability", T.DoubleType()), T.StructField("inclusion", T.DoubleType())]
    kept = docs.drop(text_col, *[f.name for f in added])
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*[F.col(f"`{c}`") for c in kept.columns], F.xxhash64(F.lit(seed), F.col(key_col)).alias("_seed"),
                       F.when(text == "", "").otherwise(F.concat(F.lit(" "), text)).alias("_text"))
    schema = T.StructType([*kept.schema.fields, *added])
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.pieces, vocabulary.weights, vocabulary.first_byte))

    def compute(batches):
        known = Vocabulary(*shared.value)
        for batch in batches:
            seeds = batch.column(batch.num_columns - 2).to_numpy().view(np.uint64)
            for chunk in chunks(batch.column(batch.num_columns - 1), LATTICE_BYTES):
                for found in _segmented(chunk, seeds[chunk.first: chunk.last], known, k):
                    texts, samples, ids, chance, inclusion = zip(*found, strict=True)
                    part = batch.take(pa.array(np.array(texts) + chunk.first))
                    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:-2], pa.array(samples, pa.int32()),
                         pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                         pa.array(chance, pa.float64()), pa.array(inclusion, pa.float64())], names=schema.names)

    return rows.mapInArrow(compute, schema)


def decode(segmented: DataFrame, vocabulary: Vocabulary, pieces_col: str = "pieces", to: str = "text") -> DataFrame:
    """Replace piece ids by the text they spell, exactly as it was; null ids give null."""
    schema = T.StructType([*segmented.drop(pieces_col, to).schema.fields, T.StructField(to, T.StringType())])
    rows = segmented.select(*[F.col(f"`{f.name}`") for f in schema.fields[:-1]], F.col(pieces_col))
    shared = segmented.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def compute(batches):
        pieces = shared.value
        for batch in batches:
            texts = [None if ids is None else b"".join([pieces[i] for i in ids])[1:].decode()
                     for ids in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(compute, schema)
