"""Word shingles as 64-bit hashes, computed with NumPy inside Spark tasks."""

from __future__ import annotations

import string
import zlib

import numpy as np

SHINGLE_WORDS = 5
_PUNCTUATION = string.punctuation.encode()

# Odd multipliers with well-spread bits, for mixing 64-bit values.
_MULTIPLIER_A = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_B = np.uint64(0xBF58476D1CE4E5B9)


def mix(values):
    """Scramble 64-bit values one to one, so that their order looks random."""
    values = values ^ (values >> np.uint64(31))
    values = values * _MULTIPLIER_A
    values = values ^ (values >> np.uint64(29))
    values = values * _MULTIPLIER_B
    return values ^ (values >> np.uint64(32))


def shingle_hashes(text: str | None, n: int = SHINGLE_WORDS, plain: bool = False) -> np.ndarray:
    """Hash every run of ``n`` words of the whole text, in text order.

    Words are separated by ASCII white space. With ``plain``, ASCII letters are
    lower-cased and ASCII punctuation is left out first. A text of fewer than
    ``n`` words has one shingle that holds them all; a null or wordless text
    has none.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if plain:
        data = data.lower().translate(None, delete=_PUNCTUATION)
    words = data.split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = min(n, len(words))
    count = len(words) - n + 1
    out = hashes[:count]
    for k in range(1, n):
        out = mix(out) + hashes[k:k + count]
    return mix(out)
