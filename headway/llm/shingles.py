"""Word hashes and word shingles of whole texts, computed over their bytes with numpy.

Words are separated by ASCII white space, and the letters A to Z count as lower case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time, up to the next white space.
SLICE_BYTES = 1 << 18
#: Which bytes separate words: white space alone, or all ASCII signs too.
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str, between: np.ndarray = SPACE) -> np.ndarray:
    """A 64-bit hash of every word of the text, in order; ``between`` tells which bytes separate words."""
    value = np.where(between, np.uint64(0), _VALUE)
    data = np.frombuffer(text.encode().lower(), np.uint8)
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data) and not between[data[end]]:
            gap = np.flatnonzero(between[data[end:end + SLICE_BYTES]])
            end += int(gap[0]) if len(gap) else SLICE_BYTES
        part = data[start:end]
        seen = ~between[part]
        first = np.flatnonzero(seen & np.r_[True, ~seen[:-1]])
        if len(first):
            powers, inverse = _powers(max(SLICE_BYTES * 2, 1 << len(part).bit_length()))
            found.append(mix(np.add.reduceat(value[part] * powers[:len(part)], first) * inverse[first]))
        start = end
    return np.concatenate(found)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of the text's different ``size``-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)
