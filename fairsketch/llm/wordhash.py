"""Words of whole batches of texts as arrays of 64-bit hashes.

The operators that compare word sequences run in ``mapInArrow``. This module cuts an Arrow
batch into pieces of bounded size and hashes all words of a piece with a few array
operations, straight from the UTF-8 bytes, so that no text becomes a Python string.

A word is a longest run of bytes other than ASCII white space (space, tab, LF, VT, FF, CR).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text worked on at once. Arrays take up to forty times that, in each of a machine's Python workers.
PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 2
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte tables to apply first. LOWER: A-Z become a-z. PLAIN: also, all other ASCII
#: characters than letters and digits separate words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in LOWER.tolist()], dtype=np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_BYTE[_SPACE] = 0
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each; only those for a usual piece are kept."""
    if len(_powers[0]) >= n:
        return _powers
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps, dtype=np.uint64))
    if n <= PIECE_BYTES:
        _powers[:] = found
    return found


@dataclass
class Words:
    """The words of the documents ``rows`` of a batch, in order."""

    rows: range
    hashes: np.ndarray
    first: np.ndarray  # for each document, and for the end: the index of its first word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The starts of all runs of k consecutive words of one document, and their documents."""
        n = np.maximum(self.counts - k + 1, 0)
        doc = np.repeat(np.arange(len(n)), n)
        before = np.concatenate(([0], np.cumsum(n)[:-1]))
        return np.arange(n.sum()) - np.repeat(before - self.first[:-1], n), doc

    def run_hashes(self, k: int, salt: int = 1) -> np.ndarray:
        """For each word, the hash of the k words from there (to be read at starts from ``runs``)."""
        h, total = self.hashes, max(len(self.hashes) - k + 1, 0)
        out = np.full(total, salt, dtype=np.uint64)
        for j in range(k):
            out *= np.uint64(_BASE)
            out += h[j : j + total]
        return mixed(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them; null is the empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def text_groups(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``PIECE_BYTES`` of text, each of whole rows."""
    if len(batch):
        _, offsets = utf8(batch[column])
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def word_pieces(column: pa.Array, table: np.ndarray | None = None) -> Iterator[Words]:
    """Hash the words of every text, in pieces of about ``PIECE_BYTES`` that hold whole documents."""
    if not len(column):
        return
    data, offsets = utf8(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1)
        edges = offsets[at : to + 1] - offsets[at]
        yield _hashed(range(at, to), data[offsets[at] : offsets[to]], edges, table)
        at = to


def _hashed(rows: range, data: np.ndarray, edges: np.ndarray, table: np.ndarray | None) -> Words:
    if table is not None:
        data = table[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = edges[:-1][np.diff(edges) > 0]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(rows, np.zeros(0, dtype=np.uint64), np.zeros(len(edges), dtype=np.int64))
    power, inverse = _powers_to(len(data))
    sums = np.add.reduceat(_BYTE[data] * power[: len(data)], starts)
    return Words(rows, mixed(sums * inverse[starts]), np.searchsorted(starts, edges))
