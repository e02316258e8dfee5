"""Words of many texts at once: their places and 64-bit hashes, computed on UTF-8 bytes with numpy.

Every character outside ASCII is encoded in bytes of 128 and up, so classes that hold all of those
characters can be read off single bytes.  Hashes of words and of runs of words are differences of
prefix sums, so a hash costs the same for any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Texts are taken in blocks of about this many characters, so memory does not grow with a batch.
BLOCK_CHARS = 200_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything between white space is a word.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[32, *range(9, 14)]] = False
#: Runs of ASCII letters and digits and of all characters outside ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64; kept and grown as needed."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * len(_powers[0]))
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    up = _power_tables(len(values))[0]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums


def run_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return scramble((sums[end] - sums[start]) * _power_tables(len(sums))[1][start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a block of texts; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    text_start: np.ndarray
    sums: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return run_hash(self.sums, self.start, self.end)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Hashes of the first ``n_bytes`` bytes of the words that are longer."""
        start = self.start[self.end - self.start > n_bytes]
        return run_hash(self.sums, start, start + n_bytes) ^ np.uint64(n_bytes)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text(self, first: int, stop: int) -> bytes:
        """Words ``first`` to ``stop`` joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[first:stop], self.end[first:stop]))


def find_words(texts: Sequence[str | None], kind: np.ndarray, lower: bool = False) -> Words:
    """Words of each text; null counts as an empty text."""
    blobs = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*blobs, b""]), np.uint8)
    if lower:
        data = LOWER[data]
    text_start = np.concatenate(([0], np.cumsum([len(b) + 1 for b in blobs], dtype=np.int64)))
    inside = np.concatenate(([False], kind[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(data, start, end, np.searchsorted(start, text_start), text_start, prefix_sums(BYTE_VALUES[data]))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive hashes; runs may cross from one text to the next."""
    start = np.arange(max(0, len(hashes) - size + 1))
    return run_hash(prefix_sums(hashes), start, start + size)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` words that lies in one text."""
    hashes = window_hashes(words.hashes, size)
    left = np.repeat(words.bounds[1:], words.counts()) - np.arange(len(words.start))
    first = np.flatnonzero(left[:len(hashes)] >= size)
    return first, hashes[first]


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    first, hashes = windows(words, size)
    at = np.searchsorted(first, words.bounds)
    out = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < size))
    if len(short):
        whole = run_hash(prefix_sums(words.hashes), words.bounds[short], words.bounds[short + 1])
        for i, h in zip(short, whole):
            out[i] = np.array([h], np.uint64)
    return out


def blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` characters together; a longer text is alone."""
    begin = size = 0
    for i, t in enumerate(texts):
        n = len(t or "") + 1
        if size and size + n > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield slice(begin, len(texts))
