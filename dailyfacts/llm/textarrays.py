"""Whole batches of texts as numpy arrays: their words, and 64-bit hashes of words and of word runs.

Every hash here is a polynomial in an odd base modulo 2**64. The base has an
inverse, so the hash of any stretch comes from two prefix sums, whatever its
length; a final mixing step spreads it over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
BATCH_BYTES = 4 << 20
_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * _STEP, _BASE, np.uint64)])
_INVERSES = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * _STEP, pow(_BASE, -1, 1 << 64), np.uint64)])
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)

_ALL = np.arange(256)
WHITESPACE = (_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D))
#: What separates words made of digits, ASCII letters and everything beyond ASCII.
NOT_ALPHANUMERIC = (_ALL < 0x80) & ~(
    ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A)) | ((_ALL >= 0x61) & (_ALL <= 0x7A))
)
LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)


class Words(NamedTuple):
    """Words of several texts: ``start``/``end`` byte positions in ``data``; text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def portions(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of at most ``most`` bytes of text each, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in one array, and where each text starts; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITESPACE, lower: bool = False) -> Words:
    """Cut each text into the longest runs of bytes that aren't separators."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.r_[False, inside[:-1]] if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.r_[inside[1:], False] if len(data) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        low = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, low + _STEP, "right")))
        high = words.end[to - 1]
        if high - low > 2 * _STEP:  # one endless word
            out[at] = _long_hash(words.data[low:high])
        else:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[words.data[low:high]] * _POWERS[: high - low], out=sums[1:])
            start = words.start[at:to] - low
            out[at:to] = (sums[words.end[at:to] - low] - sums[start]) * _INVERSES[start]
        at = to
    return mixed(out)


def _long_hash(data: np.ndarray) -> np.uint64:
    total = np.uint64(0)
    for part in np.split(data, range(_STEP, len(data), _STEP)):
        total = total * _POWERS[_STEP] + (_BYTE_VALUES[part] * _POWERS[: len(part)]).sum(dtype=np.uint64)
    return total


def hash_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` successive values, by where it starts; also across texts."""
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, _STEP):
        to = min(count, at + _STEP)
        part = values[at : to + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        out[at:to] = (sums[length : length + to - at] - sums[: to - at]) * _INVERSES[: to - at]
    return mixed(out)


def starts_within(first: np.ndarray, length: int) -> np.ndarray:
    """For each position of all texts together, whether a run of ``length`` from there ends within its text."""
    total = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return room >= length


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Mark each value that is the least of some window of ``width`` successive values; equal ones are all marked."""
    marked = np.zeros(len(values), bool)
    if len(values) < width:
        marked[:] = len(values) > 0
        return marked
    least, have = values.copy(), 1
    while have < width:  # minima of windows twice as long each time
        step = min(have, width - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    have = 1  # the largest of the minima of the windows over each position
    spread = np.r_[np.zeros(width - 1, values.dtype), least, np.zeros(width - 1, values.dtype)]
    while have < width:
        step = min(have, width - have)
        spread = np.maximum(spread[: len(spread) - step], spread[step:])
        have += step
    return spread == values


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` successive values, where its least one is; the first of equal ones."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    place, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        a, b = place[: len(place) - step], place[step:]
        place, have = np.where(values[b] < values[a], b, a), have + step
    return place


def hash_stretches(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each stretch start[i]:end[i] of the values; both ascend."""
    out, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + 2 * _STEP, "right")))
        part = values[low : end[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        out[at:to] = (sums[end[at:to] - low] - sums[start[at:to] - low]) * _INVERSES[start[at:to] - low]
        at = to
    return mixed(out)
