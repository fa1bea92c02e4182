"""Words and word shingles of texts as arrays of 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

SHINGLE_WORDS = 5
MAX_WORDS = 400_000  # hashed words that a worker keeps

# ASCII letters become lower case, other ASCII signs but digits white space; all other characters stay.
PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


class WordHashes(dict):
    """64-bit hash by word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(1)
def word_hashes() -> WordHashes:
    """One table per worker process."""
    return WordHashes()


def plain_words(text: str | None) -> list[bytes]:
    """Words without case and punctuation."""
    return (text or "").encode().translate(PLAIN).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    count = len(hashes) - length + 1
    joined = np.zeros(max(count, 0), np.uint64)
    for i in range(length if count > 0 else 0):
        joined = mix(joined * np.uint64(31) + hashes[i : i + count])
    return joined


def shingles(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's word shingles, repeated ones included.

    A text of fewer words has one shingle, all of it; so has an empty text.
    """
    hashes = word_hashes().of(plain_words(text))
    if len(hashes) < length:
        return windows(np.append(hashes, np.uint64(len(hashes))), len(hashes) + 1)
    return windows(hashes, length)
