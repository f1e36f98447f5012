"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a run of bytes that are not separators; as separators are ASCII,
runs of bytes and runs of characters are the same in UTF-8.  Words are hashed
with A-Z folded to a-z unless the reader is told otherwise.  One pass handles about a megabyte of text at a time,
so memory does not grow with the length of a batch; a longer text is taken
on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from facetrail.worker_code import ship_by_value

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def built_once(description: dict, build: Callable[[str], object]) -> object:
    """What ``build`` makes of a broadcast description's text.

    A Python worker keeps it in its copy of the description, so that what an
    encoder learned in one task serves the worker's next tasks.
    """
    if "built" not in description:
        description["built"] = build(description["text"])
    return description["built"]


def first_half(known: dict) -> dict:
    """The entries learned first, among which are the most frequent ones."""
    return dict(islice(known.items(), len(known) // 2))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (splitmix64's finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows ``lo:hi`` of a string column with their UTF-8 bytes and row offsets; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    buffers, n = column.buffers(), len(column)
    if not n:
        return
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = min(n, max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most_bytes, "right")) - 1))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def text_runs(texts: list[str], most: int = 1 << 23) -> Iterator[tuple[int, int]]:
    """Consecutive rows of about ``most`` characters together."""
    lo = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most or i == len(texts) - 1:
            yield lo, i + 1
            lo, size = i + 1, 0


class Words:
    """Words of some rows: ``of_row[i]:of_row[i + 1]`` are those of row i; start and end are byte offsets."""

    def __init__(self, start, end, of_row, sums, inverse):
        self.start, self.end, self.of_row = start, end, of_row
        self._sums, self._inverse = sums, inverse

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes."""
        return self.hash_of(self.start, self.end if first_bytes is None else np.minimum(self.end, self.start + first_bytes))

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end."""
        raw = (self._sums[end] - self._sums[start]) * self._inverse[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class WordReader:
    """Finds words between the given separators; build one per task."""

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = True):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        base = 0x5851F42D4C957F2D
        for name, factor in (("powers", base), ("inverse", pow(base, -1, 1 << 64))):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(data)
        if len(self.powers) <= n:
            self._grow(n + (n >> 2) + 1)
        inside = np.append(self.inside[data], False)
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        firsts = offsets[:-1]
        opens[firsts] = inside[firsts]
        lasts = firsts[firsts > 0] - 1
        closes[lasts] = inside[lasts]
        start, end = np.flatnonzero(opens[:n]), np.flatnonzero(closes[:n]) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        return Words(start, end, np.searchsorted(start, offsets), sums, self.inverse)


def windows(hashes: np.ndarray, of_row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k consecutive words and the first word of each; no window crosses rows."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total += mix(hashes[i:i + n] + np.uint64(i)) * np.uint64(2 * i + 1)
    within = np.ones(n, bool)
    for i in range(1, k):
        cut = of_row[1:-1] - i
        within[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(within)
    return mix(total[at]), at


ship_by_value(__name__)
