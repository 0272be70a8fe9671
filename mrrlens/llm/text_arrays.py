"""Words of many texts as numpy arrays: places and hashes, without a Python object per word.

Texts are joined into one block of UTF-8 bytes. A word's hash is the polynomial
``sum(value[byte] * BASE ** i)`` modulo 2**64, read from running sums over the
block, so its cost does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
# The inverse of BASE modulo 2**64: it moves a word's running sum to the word's own start.
INVERSE = pow(BASE, -1, 1 << 64)
STEP = 1 << 17


def byte_values(lane: int) -> np.ndarray:
    """A random 64-bit value for each byte; every lane gives hashes independent of the others."""
    return np.array([xxhash.xxh64_intdigest(bytes([i]), seed=lane) for i in range(256)], np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)`` modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


UP, DOWN = powers(BASE, STEP), powers(INVERSE, STEP)


def word_bounds(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    edges = np.flatnonzero(np.diff(is_word.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def word_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray) -> np.ndarray:
    """Hash of every word; running sums are kept for one stretch of the block at a time."""
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    before = np.uint64(0)
    for low in range(0, len(block), STEP):
        part = block[low:low + STEP]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * UP[:len(part)], out=sums[1:])
        sums *= np.uint64(pow(BASE, low, 1 << 64))
        sums += before
        before = sums[-1]
        first, last = np.searchsorted(starts, (low, low + len(part)))
        at_start[first:last] = sums[starts[first:last] - low]
        first, last = np.searchsorted(ends, (low + 1, low + len(part) + 1))
        at_end[first:last] = sums[ends[first:last] - low]
    shift = DOWN[starts % STEP] * powers(pow(INVERSE, STEP, 1 << 64), len(block) // STEP + 1)[starts // STEP]
    return (at_end - at_start) * shift


def blocks_of(texts: Iterable[bytes], separator: bytes,
              most_bytes: int = 2_000_000) -> Iterator[tuple[list[int], np.ndarray, bytes]]:
    """Texts joined by ``separator`` into blocks of about ``most_bytes``.

    Gives the texts' numbers, the place in the block at which each begins, and the block. A longer
    text is cut at separators into blocks of its own; a stretch without a separator stays whole. Texts
    keep their order.
    """
    numbers: list[int] = []
    parts: list[bytes] = []
    size = 0

    def joined():
        lengths = np.fromiter((len(p) + len(separator) for p in parts), np.int64, len(parts))
        return numbers, np.cumsum(lengths) - lengths, separator.join(parts)

    for number, text in enumerate(texts):
        start = 0
        while len(text) - start > most_bytes:
            cut = text.rfind(separator, start, start + most_bytes)
            if cut < 0:
                cut = text.find(separator, start + most_bytes)
            if cut < 0:
                break
            if parts:
                yield joined()
                numbers, parts, size = [], [], 0
            yield [number], np.zeros(1, np.int64), text[start:cut]
            start = cut + len(separator)
        if size and size + len(text) - start > most_bytes:
            yield joined()
            numbers, parts, size = [], [], 0
        numbers.append(number)
        parts.append(text[start:])
        size += len(text) - start
    if parts:
        yield joined()
