"""Words of whole Arrow batches of texts, found and hashed with numpy.

Texts are handled as UTF-8 bytes. All functions work on a chunk of texts that
lie one after another in one byte array, so there is no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a single longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_set(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[np.frombuffer(members, np.uint8)] = True
    return found


#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~_byte_set(b" \t\n\x0b\x0c\r")
#: Bytes of words made of lower-case ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _byte_set(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a chunk: word i is ``data[starts[i]:ends[i]]``; text d has words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``size`` bytes; a longer text comes alone."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    total = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts, with the end last; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> Words:
    """Longest runs of the bytes in ``members`` that stay within one text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = members[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    begins = inside & ~before
    stops = before & ~inside
    edges = offsets[1:-1]
    cut = edges[inside[edges] & before[edges]]
    begins[cut] = True
    stops[cut] = True
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops), np.searchsorted(starts, offsets))


def single_spaced(words: Words) -> Words:
    """The same words with one space after each, so that a run of words is one byte string."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    data = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[ends] = False
    source = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(source, words.starts, 1)
    np.add.at(source, words.ends, -1)
    data[inside] = words.data[np.cumsum(source[:-1], dtype=np.int8).astype(bool)]
    return Words(data, starts, ends, words.first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class Substrings:
    """64-bit hashes of any substrings of ``data``, each found in constant time from running sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])
