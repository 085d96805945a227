"""Vectorised hashes of token windows over many texts at once.

A sequence of 64-bit token values v gets prefix sums of v[i] * B**i modulo
2**64; the hash of any span is then one subtraction and one multiplication, so
hashing every window of a text costs the same for any window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call."""
    if len(_powers.get(base, ())) < size:
        steps = np.full(1 << max(16, size.bit_length()), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


class SpanHasher:
    """Hashes of spans [start, end) of one token-value sequence."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.sums[1:])
        self.inverse = _power(pow(BASE, -1, 2**64), len(values) + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` tokens, by its start."""
        count = len(self.sums) - size
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:count]) * self.inverse[:count])


def chunks(texts: Sequence[bytes | str], most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` in length; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def byte_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One value per byte of all texts, and where each text starts and the last ends."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return _BYTE_VALUES[joined], bounds


def word_tokens(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One value per word (split at ASCII white space) and each text's word bounds."""
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    if lower:
        joined = _LOWER[joined]
    space = _SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[1], 1 + np.cumsum([len(t) + 1 for t in texts])])
    return SpanHasher(_BYTE_VALUES[joined]).spans(starts, ends), np.searchsorted(starts, offsets)


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key of every ``width`` consecutive ones, by the first."""
    step = 1
    while step * 2 <= width:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    rest = width - step
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys
