"""Elias-Fano coding of non-decreasing whole numbers, such as document boundaries.

Each of n numbers up to u keeps its low bits as they are; the high parts form a bit vector with one set
bit per number, which takes about 2 + log2(u / n) bits a number in all. A select structure with every
256th set bit's place finds the i-th number without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<qqB")
_SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing int64 values."""
    n, base = len(values), int(values[0]) if len(values) else 0
    rest = (values - base).astype(np.uint64)
    low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
    places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1 if n else 0, bool)
    high[places] = True
    low = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    low = np.packbits(low.astype(bool).ravel(), bitorder="little").tobytes()
    samples = places[::_SAMPLE].astype("<u8").tobytes()
    return _HEADER.pack(n, base, low_bits) + samples + low + np.packbits(high, bitorder="little").tobytes()


class EliasFano:
    """Random access to encoded values."""

    def __init__(self, data: bytes):
        self.n, self.base, self.low_bits = _HEADER.unpack_from(data)
        samples, low = -(-self.n // _SAMPLE), -(-self.n * self.low_bits // 8)
        self.samples = np.frombuffer(data, "<u8", samples, _HEADER.size).astype(np.int64)
        self.low = np.frombuffer(data, np.uint8, low, _HEADER.size + 8 * samples)
        self.high = np.frombuffer(data, np.uint8, offset=_HEADER.size + 8 * samples + low)

    def __len__(self) -> int:
        return self.n

    def _select(self, i: int) -> int:
        """Place of the i-th set bit of the high parts."""
        place, left = int(self.samples[i // _SAMPLE]), i % _SAMPLE
        byte = place // 8
        left += int(np.bitwise_count(self.high[byte] & np.uint8((1 << place % 8) - 1)))
        while True:
            counts = np.cumsum(np.bitwise_count(self.high[byte : byte + 64]), dtype=np.int64)
            if counts[-1] > left:
                k = int(np.searchsorted(counts, left, "right"))
                left -= int(counts[k - 1]) if k else 0
                return 8 * (byte + k) + int(np.flatnonzero(np.unpackbits(self.high[byte + k], bitorder="little"))[left])
            byte, left = byte + 64, left - int(counts[-1])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        first = i * self.low_bits
        low = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little") >> first % 8
        return self.base + ((self._select(i) - i) << self.low_bits | low & (1 << self.low_bits) - 1)

    def decode(self) -> np.ndarray:
        """All values at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(1) if self.low_bits else 0
        return self.base + ((places - np.arange(self.n)) << self.low_bits | low)
