"""64-bit hashes of the words of many texts at once, without a Python object per word."""

from __future__ import annotations

import functools
import re
import sys

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spelling_hashes(words: list[str]) -> np.ndarray:
    """One hash per word, none of them empty: a polynomial in ODD whose coefficients are the code points plus one."""
    sizes = np.array([len(w) for w in words], np.int64)
    if not len(sizes):
        return np.zeros(0, np.uint64)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(sizes.max() - 1, ODD)]), dtype=np.uint64)
    ends = np.cumsum(sizes)
    return np.add.reduceat(codes * powers[np.repeat(ends, sizes) - 1 - np.arange(len(codes))], ends - sizes)


@functools.cache
def letters_of(pattern: str) -> np.ndarray:
    """For every code point, whether it matches a pattern for one character."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    table = np.zeros(len(every), bool)
    table[[found.start() for found in re.finditer(pattern, every)]] = True
    return table


def word_hashes(texts: list[str], inside: np.ndarray) -> list[np.ndarray]:
    """Per text, the hashes of its words in order; a word is a run of code points that `inside` marks."""
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(t) + 1 for t in texts])
    kept = inside[codes]
    kept[ends[:-1] - 1] = False
    edges = np.flatnonzero(np.diff(kept, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    hashes = mix(np.add.reduceat(mix(codes[kept] * ODD + place.astype(np.uint64)), first))
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))
