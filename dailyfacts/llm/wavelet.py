"""A wavelet matrix: a sequence of small numbers as bit-planes that can be read anywhere, counted and searched.

Plane by plane from the highest bit, the numbers are listed in an order that
puts those with bit 0 before those with bit 1 of the plane above. A table of the
ones before each block of 512 bits makes rank queries take constant time.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 64  # bytes
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1, dtype=np.uint8)
_HEAD = np.dtype([("count", "<i8"), ("planes", "<i8")])


class WaveletMatrix:
    """``planes`` holds each plane's packed bits, ``ranks`` the ones before each block, ``zeros`` the zeros of a plane."""

    def __init__(self, count: int, planes: np.ndarray, ranks: np.ndarray) -> None:
        self.count, self.planes, self.ranks = count, planes, ranks
        self.zeros = count - ranks[:, -1].astype(np.int64)

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        blocks = len(values) // (8 * _BLOCK) + 1
        planes = np.zeros((bits, blocks * _BLOCK), np.uint8)
        for plane in range(bits):
            one = (values >> (bits - 1 - plane) & 1).astype(bool)
            packed = np.packbits(one)
            planes[plane, : len(packed)] = packed
            values = np.concatenate([np.compress(~one, values), np.compress(one, values)])
        return cls(len(values), planes, cls._ranks(planes))

    @staticmethod
    def _ranks(planes: np.ndarray) -> np.ndarray:
        ones = np.bitwise_count(planes.view("<u8")).reshape(len(planes), -1, _BLOCK // 8).sum(2, dtype=np.uint32)
        return np.concatenate([np.zeros((len(planes), 1), np.uint32), np.cumsum(ones, 1, dtype=np.uint32)], 1)

    def to_bytes(self) -> bytes:
        head = np.array([(self.count, len(self.planes))], _HEAD)
        return head.tobytes() + self.ranks.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        count, bits = (int(x) for x in np.frombuffer(data, _HEAD, 1)[0])
        blocks = count // (8 * _BLOCK) + 1
        ranks = np.frombuffer(data, "<u4", bits * (blocks + 1), _HEAD.itemsize).reshape(bits, -1)
        planes = np.frombuffer(data, np.uint8, bits * blocks * _BLOCK, _HEAD.itemsize + ranks.nbytes).reshape(bits, -1)
        return cls(count, planes, ranks)

    def _ones_before(self, plane: int, at: np.ndarray) -> np.ndarray:
        byte, bit = at >> 3, at & 7
        block = byte // _BLOCK
        row = self.planes[plane]
        inside = np.where(np.arange(_BLOCK) < (byte % _BLOCK)[:, None], _ONES[row[np.minimum(block[:, None] * _BLOCK + np.arange(_BLOCK), len(row) - 1)]], 0).sum(1, dtype=np.int64)
        last = _ONES[row[np.minimum(byte, len(row) - 1)] >> (8 - bit)]
        return self.ranks[plane, block].astype(np.int64) + inside + last

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        at = np.asarray(positions, np.int64)
        out = np.zeros(len(at), np.int64)
        for plane in range(len(self.planes)):
            one = self.planes[plane][at >> 3] >> (7 - (at & 7)) & 1
            before = self._ones_before(plane, at)
            at = np.where(one == 1, self.zeros[plane] + before, at - before)
            out = out << 1 | one
        return out

    def rank(self, value: int, position: int) -> int:
        """How often ``value`` occurs before ``position``."""
        return self._range(value, position)[1] - self._range(value, 0)[1]

    def _range(self, value: int, position: int) -> tuple[list[tuple[int, int]], int]:
        at, path = position, []
        for plane in range(len(self.planes)):
            one = value >> (len(self.planes) - 1 - plane) & 1
            ones = int(self._ones_before(plane, np.array([at]))[0])
            at = int(self.zeros[plane]) + ones if one else at - ones
            path.append((plane, one))
        return path, at

    def find(self, value: int) -> np.ndarray:
        """All positions where ``value`` occurs, ascending."""
        path, begin = self._range(value, 0)
        at = np.arange(begin, self._range(value, self.count)[1])
        for plane, one in reversed(path):
            places = np.flatnonzero(np.unpackbits(self.planes[plane], count=self.count) == one)
            at = places[at - (int(self.zeros[plane]) if one else 0)]
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.count, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[plane], count=self.count).view(bool)
            above, zeros = np.empty_like(out), int(self.zeros[plane])
            above[np.flatnonzero(~one)], above[np.flatnonzero(one)] = out[:zeros], out[zeros:] | out.dtype.type(1 << (len(self.planes) - 1 - plane))
            out = above
        return out
