"""Words of whole texts, found a batch at a time.

A batch of texts is one run of UTF-8 bytes. Separators are always ASCII, so
words can be cut on bytes, and every word gets a 64-bit key from its bytes
alone: equal words have equal keys, and two different words share one with a
chance of about 2**-64. Nulls count as empty texts.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = [0x20, *range(0x09, 0x0E)]
NEWLINE = [0x0A]
NOT_ALPHANUMERIC = [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Words of a batch in order: key, byte range, and the span of each text's words."""

    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # words of text i are first[i]:first[i + 1]
    data: np.ndarray   # the bytes, lower-cased if asked

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts (with the end appended)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, separators: list[int], lower: bool = False) -> Words:
    """All maximal runs of bytes that are not separators; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.ones(256, bool)
    inside[separators] = False
    within = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = within[:-1], within[1:]
    start = np.flatnonzero(within & (~before | edge[:-1]))
    end = np.flatnonzero(within & (~after | edge[1:])) + 1
    powers, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=total[1:])
    key = mix((total[end] - total[start]) * inverse[start])
    return Words(key, start, end, np.searchsorted(start, offsets), data)


def window_keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` consecutive words of one text, and their first words."""
    n = len(words.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], np.diff(words.first))  # end of the text of each word
    at = np.flatnonzero(np.arange(n) + size <= last[:n])
    key = np.zeros(len(at), np.uint64)
    for i in range(size):
        key = mix(key * np.uint64(_BASE) + words.key[at + i])
    return key, at


def run_sums(keys: np.ndarray) -> np.ndarray:
    """Running sums of words, by which runs of them can be compared, see :func:`common_length`."""
    total = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * _power_tables(len(keys) + 1)[0][:len(keys)], out=total[1:])
    return total


def common_length(a: np.ndarray, a_start: np.ndarray, b: np.ndarray, b_start: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words agree from each start in ``a`` and in ``b`` on, ``most`` at the utmost; takes their running sums."""
    inverse = _power_tables(max(len(a), len(b)))[1]
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (a[a_start + middle] - a[a_start]) * inverse[a_start] == (b[b_start + middle] - b[b_start]) * inverse[b_start]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def characters(data: np.ndarray) -> np.ndarray:
    """Running count of code points: entry i counts those that start before byte i."""
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=total[1:])
    return total


@functools.cache
def _keep_memory() -> None:
    """Let the process reuse the memory of freed arrays, instead of returning it and asking again for each slab."""
    try:
        set_option = ctypes.CDLL(None).mallopt
    except AttributeError:  # another C library
        return
    trim_threshold, mmap_threshold = -1, -3
    set_option(trim_threshold, 1 << 28)
    set_option(mmap_threshold, 1 << 26)


def slabs(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each.

    A longer text gets a slab of its own, so memory follows the longest text.
    """
    _keep_memory()
    texts = batch.column(batch.schema.get_field_index(column))
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(size):
        before = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to
