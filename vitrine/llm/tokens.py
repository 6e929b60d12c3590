"""Words, lines and their hashes for whole Arrow batches of text, with numpy.

Texts stay in Arrow's UTF-8 buffer. A prefix sum of byte values times powers
of an odd number gives the 64-bit hash of any byte range in constant time, so
hashing every word of a batch takes a few array operations and no Python loop.
Equal byte ranges have equal hashes in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once (a longer text is handled alone).
CHUNK_BYTES = 2 << 20

_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input changes all bits of the result."""
    x = np.atleast_1d(x)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) | np.uint64(1)


_BYTE_VALUES = constants(256, 1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def _separators(extra: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 32, *extra]] = True
    return table


SPACES = _separators(b"")
#: White space and ASCII punctuation: what is left of a text is letters and digits.
PUNCTUATION = _separators(bytes(b for b in range(33, 127) if not chr(b).isalnum()))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        known = np.multiply.accumulate(table)
        if n <= CHUNK_BYTES + 1:
            _powers[int(base)] = known
    return known[:n]


@dataclass
class Chunk:
    """Consecutive texts of a batch: ``rows`` are texts first to last, ``offsets`` their byte bounds in ``data``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    _sums: dict[bool, np.ndarray] = field(default_factory=dict)

    def words(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and for each text the bounds of its words in these arrays."""
        inside = ~separators[self.data]
        before = np.empty_like(inside)
        before[:1], before[1:] = False, inside[:-1]
        edges = self.offsets[self.offsets < len(self.data)]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:], after[:-1] = False, inside[1:]
        after[edges[edges > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``words``, for the lines between line feeds, empty ones included."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], feeds]), kind="stable")
        feeds_before = np.searchsorted(feeds, self.offsets)
        return starts, ends, feeds_before + np.arange(len(self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of each byte range; with ``lower``, A-Z count as a-z."""
        n = len(self.data)
        if lower not in self._sums:
            self._sums[lower] = np.zeros(n + 1, np.uint64)
            np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[self.data] * _power_table(_POWER, n),
                      out=self._sums[lower][1:])
        sums = self._sums[lower]
        return mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts])

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Code points in each byte range."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=sums[1:])
        return sums[ends] - sums[starts]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut an Arrow array of texts into chunks of at most ``limit`` bytes or one text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, last, content[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
        first = last


def runs(hashes: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """Hash of the ``size`` values from each position on (shorter by ``size - 1`` than the input)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(constants(size, seed)):
        out += hashes[k: k + n] * factor
    return mixed(out)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct ``size``-word shingles of one text; fewer words give the whole sequence as one."""
    if not len(hashes):
        return hashes
    return np.unique(runs(hashes, min(size, len(hashes)), seed=7 + min(size, len(hashes))))
