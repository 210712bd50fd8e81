"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# odd multipliers, one for each place in a shingle
_PLACES = np.random.default_rng(5).integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    for multiplier in _PLACES[:2]:
        h = (h ^ (h >> np.uint64(32))) * multiplier
    return h ^ (h >> np.uint64(29))


def shingle_hashes(text: str) -> np.ndarray:
    """The distinct five-word shingles of a text, as sorted hashes.

    A to Z are lower-cased and words are split at ASCII white space.  A text
    of fewer words is one shingle; one without words has none.
    """
    split = text.encode("utf-8", "replace").translate(_LOWER).split()
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    if not len(words):
        return words
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(words.tobytes())], np.uint64)
    last = len(words) - WORDS + 1
    total = np.zeros(last, np.uint64)
    for i, place in enumerate(_PLACES):
        total += words[i : i + last] * place
    return np.unique(_mixed(total))
