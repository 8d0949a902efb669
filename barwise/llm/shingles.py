"""Hashes of a text's distinct word shingles, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes hashed together; a longer text is hashed on its own.
CHUNK = 1 << 20

_random = np.random.default_rng(2024)
#: A random odd number for each byte value; A-Z share theirs with a-z.
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word: a polynomial over its bytes from prefix sums."""
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    size = max(len(raw), CHUNK) + 1
    powers, back = _powers(_BASE, size), _powers(_INVERSE, size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * powers[: len(raw)])))
    return scramble((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64)), starts


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles.

    Words are runs of characters other than ASCII white space, compared without
    regard to A-Z or a-z. A text with fewer than ``width`` words has its whole
    sequence as one shingle; a text without words, or null, has none.
    """
    sets: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode()
        if group and size + len(raw) > CHUNK:
            sets += _hash_group(group, width)
            group, size = [], 0
        group.append(raw)
        size += len(raw) + 1
    return sets + (_hash_group(group, width) if group else [])


def _hash_group(group: list[bytes], width: int) -> list[np.ndarray]:
    words, starts = _word_hashes(np.frombuffer(b"\n".join(group), np.uint8))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(raw) + 1 for raw in group]))
    mixed = words.copy()
    for i in range(1, width):
        mixed[: len(words) - i] = scramble(mixed[: len(words) - i] * np.uint64(3) + words[i:])
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(mixed[a : b - width + 1]))
        else:
            whole = np.array([b - a], np.uint64)
            for word in words[a:b]:
                whole = scramble(whole * np.uint64(3) + word)
            sets.append(whole[: int(b > a)])
    return sets
