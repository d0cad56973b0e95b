"""Elias-Fano coding of non-decreasing whole numbers.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. A value's
low bits are stored as they are; its high part is the place of the i-th one
in a bit vector, found from a sample of every 256th one (``select``). Any
value is read without decoding the others.
"""

from __future__ import annotations

import numpy as np

_SAMPLE = 256
_BYTE_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.int64)


class EliasFano:
    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits = n, low_bits
        self._low = np.frombuffer(low, dtype=np.uint8)
        self._high = np.frombuffer(high, dtype=np.uint8)
        self._samples = np.frombuffer(samples, dtype="<u8").astype(np.int64)

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        """``values``: non-negative and non-decreasing."""
        v = np.asarray(values, dtype=np.uint64)
        n = len(v)
        if n and (v[1:] < v[:-1]).any():
            raise ValueError("values must not decrease")
        low_bits = max(0, int(v[-1]).bit_length() - n.bit_length()) if n else 0
        low = np.packbits((v[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1) != 0, bitorder="little")
        ones = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) // 8 + 1 if n else 0, dtype=np.uint8)
        np.bitwise_or.at(high, ones >> 3, (1 << (ones & 7)).astype(np.uint8))
        return EliasFano(n, low_bits, low.tobytes(), high.tobytes(), ones[::_SAMPLE].astype("<u8").tobytes())

    def parts(self) -> tuple[bytes, bytes, bytes]:
        return self._low.tobytes(), self._high.tobytes(), self._samples.astype("<u8").tobytes()

    def select(self, i: int) -> int:
        """The place of the i-th one (from 0) in the high bit vector."""
        at = int(self._samples[i // _SAMPLE])
        left = i % _SAMPLE
        byte, skip = at >> 3, at & 7
        left += int(_BYTE_ONES[self._high[byte] & ((1 << skip) - 1)])
        # 256 ones may lie far apart when values jump: look on in growing steps.
        step = 64
        while True:
            counts = np.cumsum(_BYTE_ONES[self._high[byte : byte + step]])
            if counts[-1] > left:
                k = int(np.searchsorted(counts, left, side="right"))
                left -= int(counts[k - 1]) if k else 0
                ones = np.flatnonzero(np.unpackbits(self._high[byte + k : byte + k + 1], bitorder="little"))
                return 8 * (byte + k) + int(ones[left])
            left -= int(counts[-1])
            byte, step = byte + step, 2 * step

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        return ((self.select(i) - i) << self.low_bits) | int(self._lows(i, i + 1)[0])

    def _lows(self, start: int, stop: int) -> np.ndarray:
        b = self.low_bits
        if not b:
            return np.zeros(stop - start, dtype=np.int64)
        first = start * b
        bits = np.unpackbits(self._low[first >> 3 : (stop * b + 7) >> 3], bitorder="little")[first & 7 :]
        return bits[: (stop - start) * b].reshape(-1, b).astype(np.int64) @ (np.int64(1) << np.arange(b, dtype=np.int64))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Values ``start`` .. ``stop - 1`` at once."""
        if start >= stop:
            return np.zeros(0, dtype=np.int64)
        first, last = self.select(start), self.select(stop - 1)
        bits = np.unpackbits(self._high[first >> 3 : (last >> 3) + 1], bitorder="little")
        ones = np.flatnonzero(bits)
        ones = ones[ones >= (first & 7)][: stop - start] + 8 * (first >> 3)
        return ((ones - np.arange(start, stop)) << self.low_bits) | self._lows(start, stop)
