"""Vectorised 64-bit hashes of byte ranges, words and word shingles.

A byte range hashes to a polynomial over per-byte random values modulo 2**64, so the hash of every
range of a text follows from one running sum. Equal ranges hash alike wherever they stand.
"""

from __future__ import annotations

import numpy as np

SEPARATORS = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range; one value for each input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    done, step = 1, base
    while done < count:
        more = min(done, count - done)
        out[done:done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step % 2**64
    return out


_UP, _DOWN = _powers(_BASE, 1 << 14), _powers(_INVERSE, 1 << 14)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the base and of its inverse."""
    if count <= len(_UP):
        return _UP[:count], _DOWN[:count]
    return _powers(_BASE, count), _powers(_INVERSE, count)


class RangeHasher:
    """Hashes of byte ranges of one text; ``fold_case`` makes A-Z equal to a-z."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTES)[data] * up[:-1], out=self.sums[1:])

    def ranges(self, start, end) -> np.ndarray:
        """Unscattered hashes of the ranges ``[start, end)``."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def grams(self, size: int) -> np.ndarray:
        """Unscattered hashes of all ``size``-byte strings, by start."""
        count = len(self.sums) - size
        return (self.sums[size:] - self.sums[:count]) * self.down[:count]


def pieces(data: bytes, limit: int = 1 << 20):
    """``data`` in pieces of about ``limit`` bytes, cut at separators only."""
    start = 0
    while len(data) - start > limit:
        cut = max(data.rfind(bytes([c]), start, start + limit) for c in SEPARATORS)
        if cut <= start:
            found = [p for c in SEPARATORS if (p := data.find(bytes([c]), start + limit)) >= 0]
            if not found:
                break
            cut = min(found)
        yield data[start:cut]
        start = cut
    yield data[start:]


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """A hash for each word (run of bytes other than ASCII white space), in text order."""
    out = []
    for data in pieces((text or "").encode("utf-8", "surrogatepass")):
        raw = np.frombuffer(data, np.uint8)
        edge = np.diff(_IS_WORD[raw].view(np.int8), prepend=0, append=0)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        out.append(mix(RangeHasher(raw, fold_case).ranges(start, end)))
    return out[0] if len(out) == 1 else np.concatenate(out)


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; fewer words make one shingle."""
    width = min(size, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return np.unique(mix(total))
