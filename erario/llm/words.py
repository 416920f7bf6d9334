"""Word and shingle hashes of many texts at once."""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 22
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = 0x9E3779B97F4A7C15 | 1


def byte_class(separators: str) -> np.ndarray:
    """True for each UTF-8 byte that belongs to a word, given the ASCII separators."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in separators]] = False
    return table


# Words end at white space only, or at everything in ASCII but letters and digits.
SPACED = byte_class(" \t\n\v\f\r")
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _STEP, dtype=np.uint64), dtype=np.uint64)


def hash_runs(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; the runs follow one another in ``letters``."""
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(offsets, sizes)
    weighted = _powers(int(sizes.max()))[place]
    weighted *= letters
    return mix(np.add.reduceat(weighted, offsets) + sizes.astype(np.uint64))


def _hash_block(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and their first bytes' positions."""
    mask = in_word[data]
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    return hash_runs(_LOWER[data[mask]], sizes), starts


def hash_words(texts: list[bytes], in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and each text's first word's index.

    The second array has one more entry than there are texts: the words of text
    ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", dtype=np.uint8)
    hashes, positions, start = [], [], 0
    while start < len(data):
        stop = min(start + _BLOCK, len(data))
        while stop < len(data) and in_word[data[stop - 1]]:  # don't cut a word
            gaps = np.flatnonzero(~in_word[data[stop:stop + _BLOCK]])
            stop = stop + int(gaps[0]) + 1 if len(gaps) else min(stop + _BLOCK, len(data))
        found, at = _hash_block(data[start:stop], in_word)
        hashes.append(found)
        positions.append(at + start)
        start = stop
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), begins)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words count as one run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i, factor in enumerate(_powers(size)):
        runs += words[i:len(words) - size + 1 + i] * factor
    return mix(runs + np.uint64(size))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of white-space separated words, sorted."""
    words, bounds = hash_words(texts, SPACED)
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(bounds, bounds[1:])]
