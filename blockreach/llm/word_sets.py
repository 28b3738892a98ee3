"""Sets of word shingles as sorted 64-bit hashes, computed for whole Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from blockreach.llm.tables import text_buffer

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# One random odd-looking number for each byte; A-Z share those of a-z.
_BYTE = np.random.Generator(np.random.PCG64(20240613)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_KEPT: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), kept for the next batch."""
    if len(_KEPT.get(base, ())) < n:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        _KEPT[base] = np.multiply.accumulate(out)
    return _KEPT[base][:n]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, and where each text's words start (n + 1 offsets).

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    A word's hash is a polynomial of its bytes, read off a running sum.
    """
    data, bounds = text_buffer(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~first[:-1]
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) & ~first[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[data] * _powers(_STEP, len(data)), dtype=np.uint64)))
    words = mixed((sums[ends] - sums[starts]) * _powers(_BACK, len(data))[starts])
    return words, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """For each text its sorted distinct shingles of ``width`` words.

    A text with fewer words has one shingle, the whole sequence; a text
    without words has none.
    """
    words, bounds = word_hashes(column)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k, m in enumerate(_powers(0xA24BAED4963EE407, width)):
        runs += words[k : k + n] * m
    runs = mixed(runs)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            out.append(np.unique(runs[start : end - width + 1]))
        else:
            short = words[start:end]
            out.append(mixed((short * _powers(0xA24BAED4963EE407, width)[: len(short)]).sum(keepdims=True) + np.uint64(len(short))) if len(short) else short)
    return out
