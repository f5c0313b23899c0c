"""Word shingles of texts as 64-bit hashes, and their min-hash signatures."""

from __future__ import annotations

import numpy as np

WORDS = 5
COORDINATES = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in some bytes, and where the word starts; a blank comes first and last.

    Each byte is weighted by a power of the base, so a word's hash is a difference of
    running sums, moved back to the first power.
    """
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    powers = np.cumprod(np.full(len(data), _BASE))
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)
    back = np.cumprod(np.full(len(data), np.uint64(_inverse(int(_BASE)))))
    return _mixed((sums[ends - 1] - sums[starts - 1]) * back[starts]), starts


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and how many words each text has."""
    encoded = [t.encode() + b" " for t in texts]
    hashes, starts = hash_words(np.frombuffer(b" " + b"".join(encoded), np.uint8))
    text_ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))) + 1
    upto = np.searchsorted(starts, text_ends)
    return hashes, np.diff(upto, prepend=0)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, one after the other, and how many each text has.

    A text with fewer words than a shingle has one shingle of all its words, one without words none.
    """
    hashes, counts = word_hashes(texts)
    place = np.arange(len(hashes))
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(WORDS):
        later = np.minimum(place + k, len(hashes) - 1)
        rolled += np.where((place + k < len(hashes)) & (owner[later] == owner), hashes[later], 0) * np.uint64(2 * k + 1) ** np.uint64(9)
    whole = (place - first[owner] <= counts[owner] - WORDS) | (place == first[owner])
    shingles, owner = _mixed(rolled[whole]), owner[whole]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(texts))


def signatures(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every text with shingles: a hash of the whole set, and 16 bits of each of its min-hashes."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros((0, COORDINATES), np.int16)
    whole = _mixed(np.add.reduceat(_mixed(shingles + _BASE), starts)).view(np.int64)
    smallest = [np.minimum.reduceat(_mixed_once(shingles, k), starts) for k in range(COORDINATES)]
    return whole, (np.stack(smallest, axis=1) & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)


def _mixed_once(shingles: np.ndarray, k: int) -> np.ndarray:
    # The shingles are mixed already; an odd factor and a shift deal them anew for each coordinate.
    factor = np.uint64((int(_BASE) * (2 * k + 1) + 2 * k * k * 0x632BE59BD9B4E019) % (1 << 64) | 1)
    x = shingles * factor
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
