"""Word and shingle hashes of many texts at once, in NumPy.

Texts are UTF-8 bytes.  A word is a run of bytes other than space and 0x09-0x0D; A-Z
are lower-cased first.  The hash of a word depends only on its bytes, so results agree
between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20  # texts are hashed together in groups of about this size
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least `size` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * GROUP_BYTES), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def grouped(texts: list, limit: int = GROUP_BYTES) -> Iterator[tuple[int, list]]:
    """Consecutive runs of `texts` of about `limit` bytes, with the index of their first."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= limit:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def slices(texts: pa.Array, limit: int = 4 * GROUP_BYTES) -> list[tuple[int, int]]:
    """First and last index of consecutive runs of `texts` of about `limit` bytes, so that
    working memory does not grow with the batch."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1).tolist(), len(texts)]
    return [(first, last) for first, last in zip(edges, edges[1:]) if first < last]


def word_hashes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words start (one more
    entry than texts).  A null text has no words."""
    joined = np.frombuffer(b"\n".join([text or b"" for text in texts]).lower() + b"\n", np.uint8)
    space = _IS_SPACE[joined]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * _power_table(_BASE, len(joined))[:len(joined)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(joined))[starts])
    text_starts = np.cumsum([0] + [len(text or b"") + 1 for text in texts])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(texts: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of `width` words in order, and where each text's runs start.
    A text of fewer words has its whole sequence as its one run; one without words, none."""
    words, at = word_hashes(texts)
    counts = np.diff(at)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(offsets[-1]) + np.repeat(at[:-1] - offsets[:-1], runs)
    last = np.repeat(at[1:], runs)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for i in range(width):
        word = np.where(first + i < last, padded[first + i], np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), offsets


def shingle_sets(texts: list, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    for _, group in grouped(texts):
        hashes, at = shingle_hashes(group, width)
        for start, end in zip(at[:-1], at[1:]):
            yield np.unique(hashes[start:end])


class MinHasher:
    """Minima of `size` pseudo-random orders of 32-bit values taken from shingle hashes."""

    def __init__(self, size: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.size = size
        self.factors = draw.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = draw.integers(0, 1 << 32, size, dtype=np.uint32)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """One row per hash, one column per order."""
        return (hashes >> np.uint64(32)).astype(np.uint32)[:, None] * self.factors + self.shifts

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """The smallest rank in each order; `hashes` must not be empty."""
        best = np.full(self.size, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(hashes), 2048):
            np.minimum(best, self.ranks(hashes[i:i + 2048]).min(axis=0), out=best)
        return best
