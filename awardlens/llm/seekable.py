"""Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as one stream.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from awardlens.llm.tasks import lengths_to_offsets

# The format's magic numbers, and the descriptor flag indicating that entries include checksums.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frame = bytearray()
        self._entries: list[tuple[int, int, int]] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = _FOOTER.pack(len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        self._file.write(
            _SKIPPABLE_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._file.write(compressed)
            self._entries.append(
                (len(compressed), len(self._frame), _checksum(self._frame))
            )
            self._frame = bytearray()


class SeekableReader:
    """Reads individual frames using the file's seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        n_frames, descriptor, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if (descriptor, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums")
        self._file = file
        self._entries = np.frombuffer(
            file.read_at(
                n_frames * _SEEK_ENTRY_DTYPE.itemsize,
                footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize,
            ),
            _SEEK_ENTRY_DTYPE,
        )
        self._positions = lengths_to_offsets(self._entries["compressed"])
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. Raises ``ValueError`` or ``ZstdError`` if it is corrupt."""
        compressed_size, content_size, checksum = self._entries[index].tolist()
        content = self._decompressor.decompress(
            self._file.read_at(compressed_size, self._positions[index]), content_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {index} does not match its checksum")
        return content
