"""Words of whole texts as 64-bit hashes, computed on many texts at once.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Equal words have equal hashes on
every executor, so hashes can be shuffled and joined in place of the words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = np.asarray(x, dtype=np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _letter_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[_SPACE] = 0
    return values


_LETTERS = _letter_values()
_powers = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        with np.errstate(over="ignore"):
            _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, _BASE)]), dtype=np.uint64)
    return _powers


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin.

    Text i has the words ``hashes[offsets[i]:offsets[i + 1]]``. A missing text has none.
    """
    hashes, offsets, _, _ = words(texts)
    return hashes, offsets


def words(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, with the bytes of all texts and the end of each word in them."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + _SLICE, _SLICE)))
    with np.errstate(over="ignore"):
        for i, j in zip(cuts[:-1], cuts[1:]):
            first, last = starts[i], ends[j - 1]
            at = starts[i:j] - first
            place = np.arange(last - first)
            place -= np.repeat(at, np.diff(np.append(at, last - first)))
            values = _LETTERS[data[first:last]] * _powers_to(int(place.max()) + 1)[place]
            hashes[i:j] = mix(np.add.reduceat(values, at))
    offsets = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]) + 1)
    return hashes, offsets, data, ends


def ending_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the last two bytes of words that ``words`` has returned."""
    with np.errstate(over="ignore"):
        return mix(_LETTERS[data[ends - 1]] * np.uint64(3) + _LETTERS[data[ends - 2]])


def shingle_sets(texts: Sequence[bytes | None], size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has an empty set.
    """
    hashes, offsets = word_hashes(texts)
    weights = mix(np.arange(101, 101 + 2 * size, dtype=np.uint64)) | np.uint64(1)
    with np.errstate(over="ignore"):
        runs = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
        for k in range(size):
            runs += hashes[k : k + len(runs)] * weights[k]
        runs = mix(runs)
        sets = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            n = b - a
            if n >= size:
                found = np.sort(runs[a : b - size + 1])
                keep = np.empty(len(found), dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                sets.append(found[keep])
            elif n:
                whole = (hashes[a:b] * weights[:n]).sum(dtype=np.uint64) + weights[size + n]
                sets.append(mix(np.array([whole], dtype=np.uint64)))
            else:
                sets.append(np.empty(0, dtype=np.uint64))
    return sets
