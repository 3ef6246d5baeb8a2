"""Sets of word shingles as sorted hashes, and parity sketches of them."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Odd, so that powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i below ``size``, modulo 2**64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word of ``text``, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), dtype=np.uint8)
    blank = np.concatenate(([True], SPACE[data], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(1 << max(12, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words of ``text``, as sorted hashes.

    Fewer words are one run; without words the set is empty.
    """
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(BASE) + words[i : len(words) - width + 1 + i]
    return np.unique(mix(runs))


def most_different(n: int, percent: int) -> int:
    """The most shingles that differ between a set of ``n`` and any set similar by ``percent``."""
    return n * (100 - percent) // percent


def sketch_blocks(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets have one in common if they are similar by ``percent``.

    A parity sketch deals the shingles to blocks and combines those of each block by
    XOR. Sets that differ in d shingles differ in at most d blocks. Sets between two
    powers of two use the same number of blocks; one near the lower power also uses
    that of the band below, where its smaller partners are. Of its blocks a set needs
    only one more than the shingles it may differ in, if all sets prefer the same
    ones: those with most shingles, which are the least likely to agree by chance.
    """
    n = len(shingles)
    spare = most_different(n, percent) + 1
    if spare < 2:  # only an equal set is similar
        return np.zeros(0, np.uint64)
    band = n.bit_length() - 1
    bands = [band] + [band - 1] * (n * percent < (100 << band))
    keys = []
    for b in bands:
        blocks = most_different((200 << b) // percent + 1, percent) + 2
        place = ((shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        first = np.searchsorted(place, np.arange(blocks))  # sorted hashes have sorted places
        count = np.diff(np.append(first, n))
        folded = np.bitwise_xor.accumulate(np.concatenate(([np.uint64(0)], shingles)))
        value = folded[first + count] ^ folded[first]
        key = mix(value + np.uint64(b << 48) + np.arange(blocks, dtype=np.uint64) * np.uint64(BASE))
        keys.append(key[np.lexsort((key, -count))[:spare]])
    return np.concatenate(keys)
