"""Words of many texts at once, as 64-bit codes, by numpy over an Arrow column.

The bytes of a whole slice of a string column are handled as one array, so no
Python object is made per word. Equal words have equal codes. The codes are sums
of random byte values times powers of a random odd number, which keeps different
words apart to about one in 2**60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEED = 20240229
SLICE_BYTES = 1_000_000
U64 = np.uint64

_random = np.random.default_rng(SEED)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
BASE = int(_random.integers(2**61, 2**62)) * 2 + 1
INVERSE = pow(BASE, -1, 2**64)

# Lower-casing of A-Z only; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_class(is_word) -> np.ndarray:
    return np.array([bool(is_word(b)) for b in range(256)])


# Letters, digits and everything outside ASCII; or everything but white space.
ALPHANUMERIC = byte_class(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
NOT_SPACE = byte_class(lambda b: b != 32 and not 9 <= b <= 13)


@dataclass
class Words:
    """The words of some consecutive texts: their codes, where each text's words
    begin (one entry more than texts), and each word's text. `sums`, `begin` and
    `end` give codes of parts of words."""
    codes: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    sums: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Codes of the first `size` bytes of each word, or of all of a shorter word."""
        return codes_between(self.sums, self.begin, np.minimum(self.end, self.begin + size))


def codes_between(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[begin]) * INVERSES.upto(len(sums))[begin])


def mix(codes: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits, one to one."""
    codes = (codes ^ (codes >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    codes = (codes ^ (codes >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return codes ^ (codes >> U64(33))


class Powers:
    """Powers of a number modulo 2**64, computed once as far as needed."""

    def __init__(self, base: int) -> None:
        self.base, self.values = U64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, SLICE_BYTES), self.base, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


POWERS, INVERSES = Powers(BASE), Powers(INVERSE)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values in them."""
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about `most` text bytes; a longer text is a part of its own."""
    _, offsets = string_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield batch.slice(first, end - first)
        first = end


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of texts lying one after another in `data`, with A-Z lower-cased.
    A word is a longest run of `word_bytes` within one text."""
    data = LOWER[data]
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * POWERS.upto(len(data)), out=sums[1:])
    starts = np.searchsorted(begin, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    return Words(codes_between(sums, begin, end), starts, text, sums, begin, end)
