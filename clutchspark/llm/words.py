"""Hashes of all words of many texts at once, with NumPy over Arrow buffers.

Words are runs of characters other than ASCII white space; ASCII letters are
folded to lower case. A prefix sum of a polynomial over the bytes gives each
word's hash by one subtraction, so the cost does not depend on word lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts hashed together; NumPy needs about forty bytes for each byte of text.
GROUP_BYTES = 1 << 20
GROUP_ROWS = 4096

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit touches every output bit."""
    values = values.astype(np.uint64, copy=True)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values ^= values >> np.uint64(33)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[0], starts[0] + 1, ... for each start and length, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@lru_cache(maxsize=4)
def _powers(base: int, power_of_two: int) -> np.ndarray:
    steps = np.full(1 << power_of_two, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: text k has those from first[k] up to first[k + 1].

    ``start`` and ``end`` are byte offsets into ``data``, the texts end to end;
    ``text_start`` says where each text begins there.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text_start: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of a few megabytes; a longer text has a range of its own."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        fits = int(np.searchsorted(offsets, offsets[start] + GROUP_BYTES, side="right")) - 1
        stop = min(max(start + 1, fits), start + GROUP_ROWS, len(texts))
        yield start, stop
        start = stop


def hash_words(texts: pa.Array) -> Words:
    """Find and hash the words of non-null large_string ``texts``."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = b""
    if offsets[-1] > offsets[0]:
        data = bytes(memoryview(texts.buffers()[2])[offsets[0]:offsets[-1]]).lower()
    raw, offsets = np.frombuffer(data, np.uint8), offsets - offsets[0]
    word = ~_BLANK[raw]
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate([[False], word[:-1]]) if len(raw) else word
    start = np.flatnonzero(word & (~before | fresh[:-1]))
    after = np.concatenate([word[1:], [False]]) if len(raw) else word
    end = np.flatnonzero(word & (~after | fresh[1:])) + 1
    bits = max(16, int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(BASE, bits)[:len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(INVERSE, bits)[start])
    return Words(hashes, start, end, np.searchsorted(start, offsets), offsets, raw)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each run.

    A text with fewer words has one run, of all its words; one without a word
    has none.
    """
    counts = words.counts
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    place = ragged(words.first[:-1], runs)
    stop = words.first[text + 1]
    value = np.zeros(len(place), np.uint64)
    for k in range(size):
        inside = place + k < stop
        next_word = words.hashes[np.minimum(place + k, len(words.hashes) - 1)] if len(place) else value
        value = value * np.uint64(BASE) + np.where(inside, next_word, np.uint64(k))
    return mix(value), text
