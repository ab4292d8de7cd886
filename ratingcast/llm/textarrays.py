"""Texts of an Arrow column as numpy arrays: bytes, words, hashes of spans, sampling.

Everything here works on all texts of a batch at once. A *symbol* is a byte or a word;
``bounds`` holds, for n texts, the n + 1 positions where each text's symbols begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells for each byte whether it lies in one of the ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


SPACE_SEPARATED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and their bounds. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(0x20), data)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, BASE), np.full(length, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Spans:
    """Hashes of any spans of a sequence of 64-bit symbol values, in constant time each."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(1 << max(10, int(len(values)).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, length: int) -> np.ndarray:
        """The hashes of ``length`` symbols from each position; the last ones are cut off."""
        ends = self._sums[length:]
        whole = mix((ends - self._sums[: len(ends)]) * self._down[: len(ends)])
        rest = np.arange(len(ends), len(self._sums) - 1)
        return np.concatenate([whole, self(rest, np.full(len(rest), len(self._sums) - 1))])[: len(self._sums) - 1]


def order_values(hashes: np.ndarray) -> np.ndarray:
    """Shorter, nonzero values to choose samples by; they halve the work of sampling."""
    return (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def split_words(
    data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a longest run of ``word_bytes`` in one text), and
    the bounds of each text in words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    starts[cuts] |= inside[cuts + 1]
    ends[cuts - 1] |= inside[cuts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit value for each word."""
    return Spans(BYTE_VALUES[data])(starts, ends)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each symbol, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` symbols of one text begin at each symbol."""
    sizes = np.diff(bounds)
    fits = np.ones(bounds[-1], bool)
    short = np.minimum(sizes, length - 1)
    tail = np.repeat(bounds[1:] - np.cumsum(short), short) + np.arange(short.sum())
    fits[tail] = False
    return fits


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def window_minima(values: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each start of ``length`` symbols of one text, the lowest of the values of the
    grams inside; 0 where no such window starts. ``values`` holds one for each symbol."""
    lowest = np.zeros(len(values), values.dtype)
    width = length - gram + 1
    if len(values) >= width:
        slid = _slide(values, width, np.minimum)
        lowest[: len(slid)] = slid
    lowest[~window_starts(bounds, length)] = 0
    return lowest


def sampled(values: np.ndarray, lowest: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the lowest value of some window (winnowing).

    Equal windows sample equal positions, so every shared window shares a sample.
    """
    padded = np.concatenate([np.zeros(width - 1, lowest.dtype), lowest])
    return np.flatnonzero(_slide(padded, width, np.maximum) == values)


def range_highest(values: np.ndarray, width: int) -> np.ndarray:
    """The highest of the ``width`` values that begin at each position."""
    return _slide(np.concatenate([values, np.zeros(width - 1, values.dtype)]), width, np.maximum)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a span of ``length`` symbols from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0


def pieces(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``most_bytes`` of text, so that arrays over
    the text stay small; a longer text is a slice of its own."""
    for batch in batches:
        sizes = np.array(pc.fill_null(pc.binary_length(batch["text"]), 0), np.int64)
        part = (np.cumsum(sizes) - 1) // most_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
            yield batch.slice(start, end - start)
