"""Words of a text: lower-cased in A-Z and separated by ASCII white space."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text; on bytes, ``lower`` and ``split`` know ASCII letters and white space only."""
    return text.lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


def hash_runs(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values; of all of them where there are fewer."""
    length = min(length, len(values))
    if not length:
        return np.empty(0, np.uint64)
    runs = len(values) - length + 1
    out = np.full(runs, length, np.uint64)
    for i in range(length):
        out = out * _MULTIPLIER + values[i : i + runs]
    return mix(out)
