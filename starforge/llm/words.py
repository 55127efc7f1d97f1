"""Vectorized word and word-run hashing of Arrow text columns, for use inside Spark tasks.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  A word's hash is a polynomial over its bytes taken from one prefix sum,
so hashing costs a few array passes per byte whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x5851F42D4C957F2D
_codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_folded = _codes.copy()
_folded[65:91] = _codes[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``.  Made anew each time, so that reused workers keep no tables."""
    made = np.full(size, base, np.uint64)
    made[:1] = 1
    return np.cumprod(made, out=made)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes of ``values[start:end]`` for every range, by prefix sums (Rabin-Karp)."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 2**64)
    return mix((sums[ends] - sums[starts]) * powers(inverse, len(values) + 1)[starts])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a piece holds at most ``max_bytes`` of text, or one text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Words:
    """The words of a text column: byte data, word bounds, and each text's range of words."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        solid = ~_SPACE[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        edges = offsets[(offsets > 0) & (offsets < len(solid))]
        first[edges] = solid[edges]
        last[edges - 1] = solid[edges - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``fold_case`` makes A-Z equal to a-z."""
        return range_hashes((_folded if fold_case else _codes)[self.data], self.starts, self.ends, _BASE)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def joined(self, kept: np.ndarray) -> Iterator[str]:
        """Each text's ``kept`` words, joined by one space."""
        data = self.data.tobytes()
        for low, high in zip(self.bounds[:-1], self.bounds[1:], strict=True):
            own = data[self.starts[low]:self.ends[high - 1]].split() if high > low else []
            flags = kept[low:high]
            yield b" ".join(own if flags.all() else compress(own, flags.tolist())).decode()


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of every run of ``size`` words that lies within one text."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    starts = np.flatnonzero(room >= size)
    return starts, range_hashes(words, starts, starts + size, 0x2545F4914F6CDD1D)
