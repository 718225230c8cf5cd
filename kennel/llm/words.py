"""Words of Arrow string columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. None of these bytes occurs inside a longer UTF-8 character, so words can be cut from bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; bounds the working arrays, which take a few times as much.
SLICE_BYTES = 1 << 21
# The same for work that needs dozens of bytes for each of text.
SMALL_SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_POWER = np.uint64(_STEP)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _new_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


_kept_powers = lru_cache(maxsize=2)(_new_powers)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers; those that a usual slice needs are kept for the next one."""
    usual = SLICE_BYTES + 1
    return _kept_powers(base, usual)[:n] if n <= usual else _new_powers(base, n)


class Substrings:
    """64-bit hashes of any substrings of some bytes, after one pass over these."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        codes = _BYTE_CODE[_LOWER[data] if lower else data]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_STEP, len(data)))])
        self.back = _powers(_BACK, len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of the texts and their n+1 offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about `size` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    _, ends = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


def run_bounds(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each unbroken run of marked bytes, and the n+1 offsets of the texts' runs among them."""
    gap = np.ones(len(inside) + 1, bool)
    np.logical_not(inside, out=gap[:-1])
    gap[ends] = True  # a run ends where its text does
    stops = np.flatnonzero(inside & gap[1:]) + 1
    gap[1:] = ~inside
    gap[ends] = True
    begins = np.flatnonzero(inside & gap[:-1])
    return begins, stops, np.searchsorted(begins, ends)


def runs(data: np.ndarray, inside: np.ndarray, ends: np.ndarray, kind: pa.DataType,
         cuts: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """The unbroken runs of marked bytes as an Arrow array, and the n+1 offsets of the texts' runs among them.

    Runs are also divided before the bytes at `cuts`.
    """
    begins, stops, _ = run_bounds(inside, ends if cuts is None else np.concatenate([ends, cuts]))
    upto = np.searchsorted(begins, ends)
    offsets = np.zeros(len(begins) + 1, np.int32)
    np.cumsum(stops - begins, out=offsets[1:])
    return pa.Array.from_buffers(kind, len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]), upto


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word of all texts, and the n+1 offsets of the texts' words among them."""
    return run_bounds(~_SPACE[data], ends)


def word_hashes(data: np.ndarray, ends: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, and the n+1 offsets of the texts' words among them."""
    space = _SPACE[data]
    after = np.ones(len(data) + 1, bool)  # a word can start here: after a space or at a text's start
    after[1:] = space
    after[ends] = True
    first = ~space & after[:-1]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    in_word = np.flatnonzero(~space)
    word = np.cumsum(first[in_word]) - 1
    code = _BYTE_CODE[_LOWER[data[in_word]] if lower else data[in_word]]
    place = in_word - begins[word]
    powers = np.cumprod(np.full(int(place.max()) + 1, _POWER))
    hashes = mixed(np.add.reduceat(code * powers[place], np.searchsorted(in_word, begins)))
    return hashes, np.searchsorted(begins, ends)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct hashes, sorted, of every run of `length` words of one text.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    if not len(words):
        return words
    length = min(length, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        runs = mixed(runs + words[k:len(words) - length + 1 + k] * np.uint64(2 * k + 1))
    return np.unique(runs)
