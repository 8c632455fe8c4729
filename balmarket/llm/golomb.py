"""Golomb-Rice coding of sorted numbers."""

import struct

import numpy as np


def encode(numbers: np.ndarray, start: int, end: int) -> bytes:
    """Codes ascending numbers within ``[start, end)`` by their differences.

    Evenly spread numbers take about two bits more than the logarithm of
    their mean distance. Each difference is a quotient, written as so many
    zeros and a one, and a remainder of a fixed number of bits.
    """
    n = len(numbers)
    if not n:
        return b""
    bits = max((end - start) // n, 1).bit_length() - 1
    steps = np.diff(numbers.astype(np.int64), prepend=np.int64(start))
    ones = np.cumsum((steps >> bits) + 1) - 1
    quotients = np.zeros(int(ones[-1]) + 1, np.uint8)
    quotients[ones] = 1
    places = np.arange(bits, dtype=np.int64)
    remainders = ((steps[:, None] >> places) & 1).astype(np.uint8)
    packed = np.packbits(quotients).tobytes()
    return struct.pack("<qqBq", start, n, bits, len(packed)) + packed + np.packbits(remainders).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The numbers that :func:`encode` was given."""
    if not code:
        return np.zeros(0, np.int64)
    start, n, bits, size = struct.unpack_from("<qqBq", code)
    head = struct.calcsize("<qqBq")
    raw = np.frombuffer(code, np.uint8)
    ones = np.flatnonzero(np.unpackbits(raw[head : head + size]))[:n]
    steps = (np.diff(ones, prepend=-1) - 1) << bits
    if bits:
        remainders = np.unpackbits(raw[head + size :], count=n * bits).reshape(n, bits)
        steps = steps + remainders.astype(np.int64) @ (np.int64(1) << np.arange(bits, dtype=np.int64))
    return start + np.cumsum(steps)
