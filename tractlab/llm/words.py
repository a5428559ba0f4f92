"""Words, word shingles and their 64-bit hashes, computed in NumPy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only A to Z are lower-cased. Both are what
``bytes.split`` and ``bytes.lower`` do to UTF-8.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class WordHashes(dict):
    """Hash of each word seen so far; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """One hash per word of ``text``, in order; empty for null."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` consecutive words, in order."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, size, np.uint64)
    for offset in range(size):
        out ^= words[offset : offset + count]
        out *= _MULTIPLIER
        out ^= out >> _SHIFT
    return out


def shingle_set(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words = word_hashes(text, known)
    return np.unique(rolling_hashes(words, min(size, len(words)))) if len(words) else words


class ShingleSets(dict):
    """Shingle set of each text seen lately; emptied at ``limit`` hashes."""

    def __init__(self, size: int, limit: int = 1_000_000):
        super().__init__()
        self.size, self.limit, self.held = size, limit, 0
        self.known = WordHashes()

    def __missing__(self, text: str) -> np.ndarray:
        found = shingle_set(text, self.size, self.known)
        if self.held + len(found) > self.limit:
            self.clear()
            self.held = 0
        self.held += len(found)
        self[text] = found
        return found
