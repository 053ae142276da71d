"""Rabin-Karp hashes of all words and all runs of words of many texts at once.

A prefix polynomial holds, for every position, the sum of all values before it, each times a power
of the base. The hash of any run is then one subtraction and one multiplication, modulo 2**64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(max(n, 1), base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


STEPS, UNSTEPS = _powers(BASE, BLOCK), _powers(UNBASE, BLOCK)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every input bit spread over all 64 bits."""
    h = hashes ^ (hashes >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _run_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of values[start:stop] for runs that ascend and don't overlap. The polynomial is kept
    for one block of positions at a time, so a long text needs little more memory than itself."""
    edges = np.stack([starts, stops], 1).ravel()
    sums, total, scale = np.empty(len(edges), np.uint64), np.zeros(1, np.uint64), np.ones(1, np.uint64)
    jump = STEPS[-1:] * np.uint64(BASE)
    for at in range(0, len(values), BLOCK):
        part = values[at : at + BLOCK].astype(np.uint64)
        prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * STEPS[: len(part)], dtype=np.uint64)])
        a, b = np.searchsorted(edges, [at, at + len(part) + 1])
        sums[a:b] = total + scale * prefix[edges[a:b] - at]
        total, scale = total + scale * prefix[-1], scale * jump
    back = _powers(int(UNSTEPS[-1]) * UNBASE % 2**64, len(values) // BLOCK + 1)
    return (sums[1::2] - sums[::2]) * UNSTEPS[starts % BLOCK] * back[starts // BLOCK]


def word_runs(raw: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and hash of each word in bytes `raw`; `is_word` tells for each of the 256 byte
    values whether it belongs to words."""
    inside = np.concatenate([[False], is_word[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    return starts, stops, mixed(_run_hashes(raw, starts, stops))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive word hashes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)])
    n = len(words) - size + 1
    return mixed((prefix[size:] - prefix[:n]) * _powers(UNBASE, n) + np.uint64(size))
