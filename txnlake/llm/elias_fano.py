"""Elias-Fano coding of non-decreasing integers, with a select structure."""

from __future__ import annotations

import numpy as np

#: Every so many values, the place of a value's high bit is stored.
SAMPLE = 256
HEADER = np.dtype([("count", "<u8"), ("first", "<i8"), ("low_bits", "<u8"), ("high_bytes", "<u8")])


def encode(values: np.ndarray) -> bytes:
    """About 2 + log2(range / count) bits a value; ``values`` must not decrease."""
    values = np.asarray(values, np.int64)
    first = int(values[0]) if len(values) else 0
    rest = values.astype(np.uint64) - np.uint64(first % 2**64)
    span = int(rest[-1]) if len(values) else 0
    low_bits = max(0, (span // max(1, len(values))).bit_length() - 1)
    lows = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
    high = np.zeros(int(places[-1]) + 1 if len(values) else 0, np.uint8)
    high[places] = 1
    high = np.packbits(high, bitorder="little")
    header = np.array([(len(values), first, low_bits, len(high))], HEADER)
    samples = places[::SAMPLE].astype("<u8")
    lows = np.packbits(lows.astype(np.uint8).ravel(), bitorder="little")
    return b"".join(part.tobytes() for part in (header, samples, high, lows))


class EliasFano:
    """Reads single values, or all of them, from the coded bytes."""

    def __init__(self, data: bytes, at: int = 0):
        header = np.frombuffer(data, HEADER, 1, at)[0]
        self.count, self.first, self.low_bits, size = (int(x) for x in header)
        at += HEADER.itemsize
        self.samples = np.frombuffer(data, "<u8", -(-self.count // SAMPLE), at)
        self.high = np.frombuffer(data, np.uint8, size, at := at + self.samples.nbytes)
        self.low = np.frombuffer(data, np.uint8, -(-self.count * self.low_bits // 8), at := at + size)
        self.end = at + self.low.nbytes

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """The i-th value, from the nearest stored place before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start, ahead = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, skipped = start // 8, start % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little")[skipped:])
            if ahead < len(ones):
                place = byte * 8 + skipped + int(ones[ahead])
                break
            ahead, byte, skipped = ahead - len(ones), byte + 64, 0
        from_byte = i * self.low_bits // 8
        chunk = int.from_bytes(self.low[from_byte : from_byte + 9].tobytes(), "little")
        low = (chunk >> (i * self.low_bits % 8)) & ((1 << self.low_bits) - 1)
        return self.first + ((place - i) << self.low_bits | low)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        lows = np.zeros(self.count, np.int64)
        for k in range(self.low_bits):
            lows |= bits[k :: self.low_bits].astype(np.int64) << k
        return self.first + (((ones - np.arange(self.count)) << self.low_bits) | lows)
