"""Words of a text and 64-bit hashes of word runs, as numpy helpers inside tasks.

A word is a maximal run of characters other than ASCII white space (space,
tab, line feed, vertical tab, form feed, carriage return), which is what
``bytes.split`` separates on.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The UTF-8 words of ``text``; ``lower`` lower-cases A-Z only. Null gives none."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-mixing permutation of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash per run of ``n`` consecutive words; empty when there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = out * _STEP + hashes[i:i + count]
    return mix(out)
