"""Elias-Fano encoding of non-decreasing integers, with a select index (Vigna, 2013).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits are stored verbatim. Value ``i`` sets bit ``high + i``
of a bit vector, so its high part is the position of the ``i``-th set bit minus ``i``. This takes about
``2 + log2(u / n)`` bits per value. The position of every 256th set bit is sampled, and lookups scan forward from there.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256
MAX_COUNT = 2**30

# Value count, number of low bits and bit vector size in bytes.
_HEADER = struct.Struct("<III")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Its arrays may be views of a memory-mapped file; a lookup reads only a few bytes."""

    count: int
    low_bits: int
    samples: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if len(values) > MAX_COUNT or (values[1:] < values[:-1]).any():
            raise ValueError(f"The numbers must ascend, and be at most {MAX_COUNT}")
        low_bits = (
            max((int(values[-1]) // len(values)).bit_length() - 1, 0)
            if len(values)
            else 0
        )
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        highs = np.zeros(positions.max(initial=-1) + 1, np.uint8)
        highs[positions] = 1
        lows = _unpack_bits(values.astype("<u8").view(np.uint8)).reshape(-1, 64)[
            :, :low_bits
        ]
        packed = (np.packbits(bits, bitorder="little") for bits in (highs, lows))
        return cls(
            len(values), low_bits, positions[::SAMPLE_INTERVAL].astype("<u4"), *packed
        )

    @classmethod
    def read(cls, buffer: np.ndarray) -> tuple["EliasFano", np.ndarray]:
        """Return the sequence at the start of ``buffer`` and the remaining bytes, without copying."""
        count, low_bits, high_bytes = _HEADER.unpack_from(buffer)
        sizes = (
            _HEADER.size,
            4 * -(-count // SAMPLE_INTERVAL),
            high_bytes,
            -(-count * low_bits // 8),
        )
        _, samples, highs, lows, rest = np.split(buffer, np.cumsum(sizes))
        return cls(count, low_bits, samples.view("<u4"), highs, lows), rest

    def to_bytes(self) -> bytes:
        """Serialize the sequence in the format expected by ``read``."""
        header = _HEADER.pack(self.count, self.low_bits, len(self.highs))
        return b"".join(
            (header, self.samples.tobytes(), self.highs.tobytes(), self.lows.tobytes())
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)`` without decoding the rest."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"There are no numbers from {start} to {stop} among {self.count}"
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        first_sample = start // SAMPLE_INTERVAL
        end_sample = -(-stop // SAMPLE_INTERVAL)
        first_bit = int(self.samples[first_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = first_bit + np.flatnonzero(
            _unpack_bit_range(self.highs, first_bit, end_bit)
        )
        highs = positions[start % SAMPLE_INTERVAL :][: stop - start] - np.arange(
            start, stop
        )
        lows = _unpack_bit_range(
            self.lows, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        powers = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return highs.astype(np.uint64) << np.uint64(self.low_bits) | lows @ powers


def _unpack_bits(buffer: np.ndarray) -> np.ndarray:
    return np.unpackbits(buffer, bitorder="little")


def _unpack_bit_range(buffer: np.ndarray, start: int, stop: int) -> np.ndarray:
    return _unpack_bits(buffer[start // 8 : -(-stop // 8)])[start % 8 :][: stop - start]
