"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy on the UTF-8 bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Splitting and hashing work on a whole record batch at once, so no Python object is
made per word. Hashes are fixed functions of the bytes: every executor computes the same ones.

The hash of a span is a polynomial in the codes of its elements, read off prefix sums modulo 2**64
and then scrambled. The same two steps hash the bytes of a word and the words of an n-gram, at a
cost that doesn't depend on n.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_CODES = np.random.default_rng(20_240_117).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1024), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span ``codes[start:end]``; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(codes) + 1)[starts])


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of all spans, one span after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: text i has words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # of each word, in bytes of ``data``
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside one text, each run's text and its first word.

        First words count from the batch's start, as in ``hashes``.
        """
        owner = np.repeat(np.arange(len(self.offsets) - 1), self.counts())
        first = np.arange(len(self.hashes))
        first = first[first + n <= self.offsets[1:][owner]]
        return span_hashes(self.hashes, first, first + n), owner[first], first


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offsets in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False) -> Words:
    """Split and hash a text column; with ``lower_ascii``, A-Z count as a-z."""
    data, offsets = utf8(texts)
    inside = ~_IS_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True  # a word never runs from one text into the next
    edge = inside[1:] & ~(inside[:-1] & ~first[1:-1])
    starts = np.flatnonzero(np.concatenate([inside[:1], edge]))
    edge = inside[:-1] & ~(inside[1:] & ~first[1:-1])
    ends = np.flatnonzero(np.concatenate([edge, inside[-1:]])) + 1
    hashes = span_hashes((_LOWER_CODES if lower_ascii else _CODES)[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def give_back_memory() -> None:
    """Return freed memory to the system: Arrow's, and NumPy's where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20):
    """Cut a record batch into runs of rows whose texts hold about ``most_bytes`` together.

    Keeps the NumPy working set bounded whatever the text lengths; a longer text stands alone. In the
    end, memory held for later use is given back, since a worker outlives its task.
    """
    _, offsets = utf8(batch[column])
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(batch))
        yield batch.slice(start, end - start)
        start = end
    give_back_memory()
