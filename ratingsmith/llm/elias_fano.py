"""Elias-Fano coding of ascending numbers: about 2 + log2(range / count) bits for each.

Every number is split. Its lowest bits are stored as they are; the rest is the number of zeros
before its one in a string of bits. A sample of the ones' places lets `select` read any number
from a few bytes, so no table of 64-bit offsets is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ones between two sampled places.
SAMPLE = 256


@dataclass
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        """`numbers` must be ascending and not negative; equal neighbours are allowed."""
        numbers = np.asarray(numbers, np.int64)
        count = len(numbers)
        low_bits = max(0, int((int(numbers[-1]) // count).bit_length() - 1)) if count else 0
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        ones = (numbers >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, place: int) -> int:
        """The number at `place`."""
        if not 0 <= place < self.count:
            raise IndexError(place)
        samples = np.frombuffer(self.samples, "<u4")
        block = place // SAMPLE
        first = int(samples[block]) // 8
        last = int(samples[block + 1]) // 8 + 1 if block + 1 < len(samples) else len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, last - first, first), bitorder="little")
        bits[: int(samples[block]) % 8] = 0
        one = first * 8 + int(np.flatnonzero(bits)[place - block * SAMPLE])
        return (one - place) << self.low_bits | self._low(place)

    def numbers(self) -> np.ndarray:
        """All numbers, for reading a whole segment."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.low_bits, bitorder="little")
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return ((ones - np.arange(self.count)) << self.low_bits) + low

    def _low(self, place: int) -> int:
        start = place * self.low_bits
        part = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8], "little")
        return part >> start % 8 & (1 << self.low_bits) - 1
