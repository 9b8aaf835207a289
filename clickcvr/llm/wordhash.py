"""64-bit hashes of words and of runs of consecutive words, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHasher(dict):
    """Hashes of the words seen so far; emptied when it holds ``most`` words."""

    def __init__(self, most: int = 200_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def hashes(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def words_of(text: str) -> list[bytes]:
    """Maximal runs of bytes other than space and tab to carriage return."""
    return text.encode("utf-8", "surrogatepass").split()


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; empty if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, length):
        out *= MULTIPLIER
        out += words[i:i + n]
    # Mix the high bits into the low ones and back, so that any of them can deal out runs.
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out
