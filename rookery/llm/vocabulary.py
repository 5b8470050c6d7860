"""Words as 64-bit hashes, and counting them in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

_MEMORY = 1 << 20


class WordHashes(dict):
    """Remembers the hash of each word it was asked for, up to a bounded number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 ``text``, cut at ASCII white space, ASCII letters in lower case."""
    return (text or b"").lower().split()


def slices(texts: list[bytes | None], most: int = 1 << 23) -> Iterator[slice]:
    """Ranges of ``texts`` of at most ``most`` bytes together, or of one longer text."""
    start, total = 0, 0
    for i, t in enumerate(texts):
        if i > start and total + len(t or b"") > most:
            yield slice(start, i)
            start, total = i, 0
        total += len(t or b"")
    if start < len(texts):
        yield slice(start, len(texts))
