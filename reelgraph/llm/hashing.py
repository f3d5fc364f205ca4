"""64-bit hashes of words and byte strings as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

_SHIFT = np.uint64(32)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    return values ^ (values >> _SHIFT)


class WordHashes(dict):
    """Hashes of the words seen so far; forgets them all when `limit` words are held, so that memory is bounded."""

    def __init__(self, limit: int = 300_000) -> None:
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words; of the whole sequence if it is shorter."""
    width = min(width, len(words))
    if not width:
        return words
    rows = len(words) - width + 1
    out = words[:rows]
    for k in range(1, width):
        out = mix(out + np.uint64(k)) + words[k:k + rows]
    return np.unique(mix(out))
