"""Static range asymmetric numeral systems (Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` of a block is assigned to lane ``i % lanes``. Each lane has its own 64-bit state and all lanes
share one stream of 32-bit words, so advancing every lane takes only a few vectorized operations.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION = 20
# Enough symbols to amortize the eight-byte state stored for each lane.
SYMBOLS_PER_LANE = 512

# Block header: symbol count, lane count, body CRC-32, symbol CRC-32. The body holds the states, then the words.
_HEADER = struct.Struct("<4I")
_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = 32


class FrequencyTable:
    """Symbol frequencies quantized to a total of ``2 ** PRECISION`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        if self.frequencies.sum() != 1 << PRECISION:
            raise ValueError("The frequencies do not add up")
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate slots in proportion to ``counts``, with at least one for each observed symbol."""
        present = counts > 0
        free_slots = (1 << PRECISION) - int(present.sum())
        if free_slots < 0:
            raise ValueError(f"At most {1 << PRECISION} different symbols can be coded")
        frequencies = present + (counts * (free_slots / max(counts.sum(), 1))).astype(
            np.int64
        )
        frequencies[np.argmax(counts)] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(zlib.decompress(data), "<u4"))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.frequencies.astype("<u4").tobytes())

    @cached_property
    def symbols(self) -> np.ndarray:
        """Lookup table from slot to symbol."""
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"), self.frequencies
        )


def encode(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode symbols into a block. It stores the decoder's initial states, so decoding needs only the table."""
    n_lanes = len(symbols) // SYMBOLS_PER_LANE + 1
    states = np.full(n_lanes, _STATE_LOWER_BOUND, "<i8")
    words = []
    for start in reversed(range(0, len(symbols), n_lanes)):
        lane_symbols = symbols[start : start + n_lanes].astype(np.intp)
        state = states[: len(lane_symbols)]
        frequency = table.frequencies[lane_symbols]
        if not frequency.all():
            raise ValueError("A symbol has no slot in the frequency table")
        renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
        words.append(state[renorm_lanes].astype("<u4").tobytes())
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << PRECISION) + remainder + table.starts[lane_symbols]
    body = states.tobytes() + b"".join(reversed(words))
    return (
        _HEADER.pack(
            len(symbols), n_lanes, zlib.crc32(body), zlib.crc32(symbols.astype("<u4"))
        )
        + body
    )


def decode(block: bytes, table: FrequencyTable) -> np.ndarray:
    """Decode a block into 32-bit symbols. Raises ``ValueError`` if the block is corrupt or the table is wrong."""
    n_symbols, n_lanes, body_checksum, symbol_checksum = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size :]
    if (
        zlib.crc32(body) != body_checksum
        or n_lanes != n_symbols // SYMBOLS_PER_LANE + 1
    ):
        raise ValueError("A block does not match its checksum")
    states = np.frombuffer(body, "<i8", n_lanes).copy()
    words = np.frombuffer(body, "<u4", offset=states.nbytes)
    symbols = np.empty(n_symbols, "<u4")
    for start in range(0, n_symbols, n_lanes):
        state = states[: n_symbols - start]
        slot = state & ((1 << PRECISION) - 1)
        symbols[start : start + n_lanes] = lane_symbols = table.symbols[slot].astype(
            np.intp
        )
        state[:] = (
            table.frequencies[lane_symbols] * (state >> PRECISION)
            + slot
            - table.starts[lane_symbols]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | words[
            : len(renorm_lanes)
        ]
        words = words[len(renorm_lanes) :]
    if zlib.crc32(symbols) != symbol_checksum:
        raise ValueError("A block's symbols do not match their checksum")
    return symbols
