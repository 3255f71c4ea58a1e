"""Word shingles of whole texts as 64-bit hashes, computed batch-wise with NumPy.

Words are what stands between ASCII white space, with A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

#: Odd factors, one per place in a shingle.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: Sequence[str | None], most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` characters, so that their words fit in memory."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if len(texts) > start:
        yield start, len(texts)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in a row, and where each text begins (and the end)."""
    words: list[bytes] = []
    starts = [0]
    for text in texts:
        if text:
            words += text.encode("utf-8", "replace").lower().split()
        starts.append(len(words))
    flat = np.empty(len(words), object)
    flat[:] = words
    return pd.util.hash_array(flat, categorize=False) if words else np.zeros(0, np.uint64), np.array(starts)


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each place (none at the last size - 1)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += mix(words[k:k + n] + np.uint64(k)) * FACTORS[k]
    return mix(total)


def shingle_sets(texts: Sequence[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, sorted; a shorter text is one shingle, an empty one none."""
    words, starts = word_hashes(texts)
    hashed = rolling(words, size)
    for a, b in zip(starts[:-1], starts[1:]):
        yield np.unique(hashed[a:b - size + 1] if b - a >= size else rolling(words[a:b], b - a) if b > a else hashed[:0])
